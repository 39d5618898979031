"""Toxicity scores from a weighted lexicon.

Texts are folded first (accents, look-alike letters and digits standing for
letters), then an Aho-Corasick automaton finds every lexicon entry in one pass.
Entries are whole words or beginnings of words of four letters and more.
Matches inside exception phrases do not count.  The weights are learned from labelled texts, and a logistic curve over
the matched weight and its density in the text gives the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns, texts_of
from roadrisk.llm.language_id import held_out

THRESHOLD = 0.3
# Harmless phrases that contain a word of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "idiot proof", "clown fish", "pond scum", "stupid simple")
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝαβεικνοπρτυχ", "abekmhopctyxijsdqwabeiknonptux"))
# Digits and signs that stand for letters inside a word.
STAND_INS = dict(zip("013457@$", "oieastas"))
SHORTEST, LONGEST = 4, 12  # letters of an entry that begins a word


class _Folding(dict):
    """Translation table filled on demand: letters to plain lower case, the rest to blanks."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code).lower())
        plain = "".join(LOOKALIKES.get(c, c) for c in char if not unicodedata.combining(c))
        if chr(code) in STAND_INS:
            result = chr(code)
        elif unicodedata.category(chr(code)) in ("Cf", "Mn"):
            result = ""  # invisible characters and loose accents split no word
        else:
            result = "".join(c if c.isalpha() else " " for c in plain)
        self[code] = result
        return result


_FOLDING = _Folding()
_DIGITS = str.maketrans(STAND_INS)


def fold(text: str) -> str:
    """``text`` in plain lower-case letters; every word has one blank before it."""
    words = text.translate(_FOLDING).split()
    if any(c in text for c in STAND_INS):
        # Digits without a letter beside them are numbers, not words.
        words = [w.translate(_DIGITS) if any(c.isalpha() for c in w) else "0" for w in words]
    return " " + " ".join(words) + " "


@dataclass
class Lexicon:
    """Entries (with a blank before; a blank after for whole words), their weights, and the curve."""

    weights: dict[str, float]
    curve: tuple[float, float, float] = (-3.0, 1.0, 0.0)
    exceptions: tuple[str, ...] = EXCEPTIONS


class Matcher:
    """Measures folded texts with one automaton."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self._found = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self._found.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            entry = fold(phrase)
            self._found.add_word(entry, (len(entry), None))
        self._found.make_automaton()
        self._any = len(self._found) > 0

    def __call__(self, text: str) -> tuple[float, float]:
        """(weight of the matched words, the same for 100 words)."""
        folded = fold(text)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        if self._any:
            for end, (size, weight) in self._found.iter(folded):
                start = end - size + 1
                if weight is None:
                    excused.append((start, end))
                else:
                    best[start] = max(best.get(start, weight), weight, key=abs)
        if excused:
            best = {s: w for s, w in best.items() if not any(a <= s < b for a, b in excused)}
        total = sum(best.values())
        return total, 100 * total / max(folded.count(" ") - 1, 20)


def _entries(text: str) -> Iterable[str]:
    for word in set(fold(text).split()):
        if word != "0":  # stands for numbers
            yield f" {word} "
        for n in range(SHORTEST, min(len(word), LONGEST) + 1):
            yield f" {word[:n]}"


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 6000, entries: int = 5000
) -> Lexicon:
    """A lexicon of at most ``entries`` entries from about ``rows`` texts of each label.

    ``labels`` has the key and a label of 0 or 1; a key with both counts as 1.
    The texts are chosen by a hash of the key, and only the chosen keys travel
    to the documents, so that no text is shuffled.  An entry needs several toxic
    texts and clearly higher odds in them than in the others; longer entries
    that add nothing to a shorter one are left out.
    """
    texts = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("__key"), F.col(text).cast("string").alias("__text"))
    marks = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("__key")).agg(F.max(label).cast("int").alias("__label"))
    known = texts.select("__key").join(marks, "__key")
    sizes = {r[0]: r[1] for r in known.groupBy("__label").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, (-3.0 if 1 not in sizes else 0.0, 0.0, 0.0))
    share = F.when(F.col("__label") == 1, min(1.0, rows / sizes[1])).otherwise(min(1.0, rows / sizes[0]))
    chosen = marks.filter(F.pmod(F.xxhash64("__key"), F.lit(1 << 20)) < share * (1 << 20))
    sample = texts.join(F.broadcast(chosen), "__key").select("__text", "__label")  # about 2 * rows keys

    def count(batches):
        for batch in batches:
            toxic, other = Counter(), Counter()
            for body, mark in zip(*(c.to_pylist() for c in batch.columns)):
                (toxic if mark else other).update(_entries(body))
            names = list(toxic.keys() | other.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([toxic[x] for x in names], pa.int64()), pa.array([other[x] for x in names], pa.int64())],
                names=["entry", "t", "f"],
            )

    n1, n0 = (min(rows, sizes[k]) for k in (1, 0))
    t, f = F.col("t"), F.col("f")
    weight = F.log((t + 0.1) / (n1 + 0.2)) - F.log((f + 0.1) / (n0 + 0.2))
    # Log-odds in standard errors: how sure the difference is.
    surety = weight / F.sqrt(1 / (t + 0.1) + F.least(1 / (f + 0.1), F.lit(1.0)))
    found = (
        sample.mapInArrow(count, "entry string, t long, f long")
        .groupBy("entry")
        .agg(F.sum("t").alias("t"), F.sum("f").alias("f"))
        .filter((t >= 3) & (weight > 1.0))
        .withColumn("w", weight)
        .withColumn("z", surety)
        .filter("z > 2")
        .orderBy(F.desc("z"), F.length("entry"), "entry")
        .limit(entries)
        .collect()
    )
    weights: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r.entry), r.entry)):
        shorter = [weights[r.entry[:n]] for n in range(2, len(r.entry)) if r.entry[:n] in weights]
        if not shorter or r.w > max(shorter) + 0.7:
            weights[r.entry] = float(r.w)
    return Lexicon(weights, _curve(sample, weights, sizes[1] / (sizes[0] + sizes[1]), n1 / (n1 + n0)))


def _curve(sample: DataFrame, weights: dict[str, float], share: float, sampled: float) -> tuple[float, float, float]:
    """Logistic regression of the label on matched weight and density; ``share`` corrects the sample's balance."""
    lexicon = Lexicon(weights)

    def measured(batches):
        match = Matcher(lexicon)
        for batch in batches:
            total, density = zip(*(match(t) for t in batch.column(0).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.float64()), pa.array(density, pa.float64()), batch.column(1)], names=["a", "b", "y"])

    rows = sample.mapInArrow(measured, "a double, b double, y int").toPandas()  # two numbers for each sampled text
    x = np.column_stack([np.ones(len(rows)), np.log1p(np.maximum(rows.a, 0)), np.log1p(np.maximum(rows.b, 0))])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (rows.y.to_numpy() - p) - 0.1 * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), gradient)
        beta = beta + step
        if abs(step).max() < 1e-6:
            break
    beta[0] += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return tuple(float(b) for b in beta)


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3).

    An empty or null text has no match, so it gets the score of clean texts.
    """

    def make():
        match = Matcher(lexicon)
        a, b, c = lexicon.curve

        def work(column: pa.Array) -> list[pa.Array]:
            found = np.array([match(t) for t in texts_of(column)]).reshape(-1, 2)
            total, density = np.log1p(np.maximum(found, 0)).T
            scores = 1 / (1 + np.exp(-np.clip(a + b * total + c * density, -30, 30)))
            return [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]

        return work

    return append_columns(docs, text, "score double, predicted int", make, keep)


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity labels, without those of the held-out quarter."""
    return spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic").filter(~held_out())


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    lexicon = fit(docs, training_labels(spark, base))
    return score(docs.withColumn("held_out", held_out()), lexicon, keep=["doc_id", "held_out"])
