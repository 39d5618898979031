"""Language identification of mixed texts.

A text is a mixture of languages.  Letter trigrams give each word a likelihood
under every language; expectation-maximisation finds the mixture's
proportions for growing sets of languages, and the set with the best
penalised likelihood decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns, slices, texts_of

UNKNOWN = "und"
BUCKETS = 1 << 18  # trigrams are hashed to so many counters
SMOOTHING = 0.1
STEPS = 8  # of expectation-maximisation


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter, the first letter of each word, and
    the first word of each text (with the total)."""
    joined = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *joined, ""]).encode("utf-32-le", "replace"), np.uint32)
    bounds = np.cumsum([1, *(len(t) + 1 for t in joined)])
    inner = letters[codes]
    codes = np.where(inner, codes, 0).astype(np.uint64)
    at = np.flatnonzero(inner)
    key = (codes[at - 1] * np.uint64(0x9E3779B1) + codes[at]) * np.uint64(0x85EBCA77C2B2AE63) + codes[at + 1]
    grams = (key * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - 18)
    words = np.flatnonzero(~inner[at - 1])
    return grams.astype(np.int64), words, np.searchsorted(at[words], bounds)


def fit(docs: DataFrame, lang: str = "lang", key: str = "doc_id", text: str = "text", rows: int = 3000) -> dict[str, np.ndarray]:
    """Log-probabilities of trigram buckets by language.

    Learned from about ``rows`` documents of each language, chosen by a hash of
    the key; rows without text or language are left out.
    """
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    # One row per language.
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return {}
    share = F.coalesce(*[F.when(F.col(lang) == k, F.lit(min(1.0, rows / n))) for k, n in sizes.items()])
    sample = known.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches):
        letters, total = _letters(), {}
        for batch in (part for whole in batches for part in slices(whole, 1)):
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                chosen = batch.column(1).filter(pa.array(names == name))
                grams, _, _ = _trigrams(texts_of(chosen), letters)
                total[name] = total.get(name, 0) + np.bincount(grams, minlength=BUCKETS)
        for name, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])], names=["l", "g", "n"])

    counts = (
        sample.select(F.col(lang).cast("string"), F.col(text).cast("string"))
        .mapInArrow(count, "l string, g long, n long")
        .groupBy("l", "g")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most BUCKETS rows for each language
    )
    model = {}
    for name, own in counts.groupby("l"):
        n = np.full(BUCKETS, SMOOTHING)
        n[own.g.to_numpy()] += own.n.to_numpy()
        model[str(name)] = np.log(n / n.sum()).astype(np.float32)
    return dict(sorted(model.items()))


def _mixture(like: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of each text (languages x texts) and the likelihood of each word under
    them, all texts at once.

    like: languages x words, so that numpy works along the words; first and size:
    the words of each text.
    """
    weights = np.full((len(like), len(first)), 1 / len(like))
    for _ in range(STEPS):
        part = like * np.repeat(weights, size, axis=1)
        part /= np.maximum(part.sum(axis=0), 1e-300)
        weights = np.add.reduceat(part, first, axis=1) / size
    return weights, (like * np.repeat(weights, size, axis=1)).sum(axis=0)


def proportions(grams: np.ndarray, words: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Texts x languages: the proportions under each text's best language set."""
    result = np.zeros((len(first) - 1, table.shape[1]))
    size = np.diff(first)
    texts = np.flatnonzero(size)
    if not len(texts):
        return result
    like = np.add.reduceat(table[grams], words, axis=0).T.astype(np.float64, order="C")
    size, first = size[texts], first[:-1][texts]
    top = like.max(axis=0)
    like = np.exp(like - top)
    everything = _mixture(like, first, size)
    order = np.argsort(-everything[0], axis=0, kind="stable")
    best = np.full(len(texts), -np.inf)
    for k in range(1, len(like) + 1):
        chosen = np.sort(order[:k], axis=0)
        if k < len(like):
            found, total = _mixture(np.take_along_axis(like, np.repeat(chosen, size, axis=1), axis=0), first, size)
        else:
            found, total = everything
        fit = np.add.reduceat(np.log(np.maximum(total, 1e-300)) + top, first)
        score = fit - (k - 1) / 2 * np.log(size) - k
        better = np.flatnonzero(score > best)
        result[texts[better]] = 0
        result[texts[better], chosen[:, better]] = found[:, better]
        best[better] = score[better]
    return result


def identify(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_shares``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``lang_shares`` maps each language of the chosen set to its share.
    A text that is null or has no letter gives ``und``, 0 and no shares.
    """
    names = list(model)
    table = np.stack(list(model.values()), axis=1) if names else np.zeros((BUCKETS, 0), np.float32)
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def make():
        letters = _letters()

        def work(column: pa.Array) -> list[pa.Array]:
            if not names:
                return [pa.array([UNKNOWN] * len(column)), pa.array([0.0] * len(column)), pa.array([[]] * len(column), pa.map_(pa.string(), pa.float64()))]
            shares = proportions(*_trigrams(texts_of(column), letters), shipped.value)
            top, at = shares.max(axis=1), shares.argmax(axis=1)
            pred = [names[k] if p > 0 else UNKNOWN for k, p in zip(at, top)]
            maps = [[(names[k], float(row[k])) for k in np.flatnonzero(row > 1e-6)] for row in shares]
            return [pa.array(pred), pa.array(np.minimum(top, 1.0)), pa.array(maps, pa.map_(pa.string(), pa.float64()))]

        return work

    return append_columns(docs, text, "lang_pred string, score double, lang_shares map<string,double>", make, keep)


def held_out(key: str = "doc_id", of: int = 4, part: int = 2) -> Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.crc32(F.col(key).cast("string")) % of == part


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(rows, model, keep=["doc_id", "held_out"])
