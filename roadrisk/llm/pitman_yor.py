"""Language-model scores from a hierarchical Pitman-Yor model.

A text is a sequence of words and one end token.  Each token is a customer of
the restaurant of the word before it, whose tables are customers of one
restaurant for all words.  Each table there orders a new word from a model of
spelling, in which each context of up to six bytes is a restaurant whose tables
are customers of the context without its oldest byte.  Gibbs sampling seats the
customers, and predictive probabilities averaged over the samples score the
words, also those never seen.

Words are counted once for the whole corpus.  Pairs of words are seated where all
pairs of the first word meet, and scored there for the documents they come from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import slices
from roadrisk.llm.language_id import held_out
from roadrisk.llm.word_pairs import BURN_IN, END, OFTEN, PAIR_DISCOUNT, PART, SAMPLES, STRENGTH, SWEEPS, count_often, deal, find, score_parts, seat, seat_parts
from roadrisk.llm.words import Words
from roadrisk.sources.sinks import cut_lineage

ORDER = 6  # bytes of the longest context
# A context has a restaurant of its own if it holds this share of all bytes, so
# there are at most so many of each length.
CONTEXTS = 50_000
# Words that make up this share of all tokens are numbered and travel to the
# documents, so there are at most so many.  The others, none of which is frequent,
# are joined.
COMMON = 4_000_000
DISCOUNT = 0.5  # of the spelling restaurants
CHAINS = 3


def count_words(docs: DataFrame, text: str, training: str) -> DataFrame:
    """``h`` (fingerprint), ``word``, ``n`` (its count in training rows) and ``m`` (in all rows)."""

    def count(batches):
        words = Words()
        for batch in (part for whole in batches for part in slices(whole, 0)):
            found, first, starts, ends, data = words(batch.column(0))
            if not len(found):
                continue
            learned = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(first))
            h, at, place, m = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
            n = np.bincount(place, weights=learned, minlength=len(h)).astype(np.int64)
            data = data.tobytes().lower()
            spelled = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(spelled, pa.binary()), pa.array(n), pa.array(m)], names=["h", "word", "n", "m"])

    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")), F.coalesce(F.col(training).cast("int"), F.lit(0)))
    counts = rows.mapInArrow(count, "h long, word binary, n long, m long")
    return counts.groupBy("h", "word").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER bytes before each byte with that byte, as one number, and each word's first."""
    spelled = [w + b" " for w in words.to_pylist()]
    first = np.cumsum([0, *map(len, spelled)])
    data = np.frombuffer(b"".join(spelled), np.uint8).astype(np.uint64)
    at = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    grams = data.copy()
    for k in range(1, ORDER + 1):
        grams[k:] |= np.where(at[k:] >= k, data[:-k] << np.uint64(8 * k), np.uint64(0))
    return grams, first


def count_contexts(vocabulary: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length the (context, byte) numbers in the spelling of known words, and their counts."""

    def count(batches):
        for batch in batches:
            grams, _ = _grams(batch.column(0))
            codes, n = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], names=["gram", "n"])

    deepest = vocabulary.filter("n > 0").select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    deepest = cut_lineage(deepest, "grams")
    total = deepest.agg(F.sum("n")).first()[0] or 0
    levels = []
    for length in range(ORDER + 1):
        suffix = F.col("gram").bitwiseAND((1 << (8 * length + 8)) - 1)
        grams = deepest.groupBy(suffix.alias("gram")).agg(F.sum("n").alias("n"))
        context = F.shiftright("gram", 8)
        large = grams.groupBy(context.alias("context")).agg(F.sum("n").alias("all")).filter(F.col("all") >= total / CONTEXTS)
        kept = grams.join(large, context == F.col("context"), "left_semi").toPandas()  # at most CONTEXTS contexts
        codes, n = kept.gram.to_numpy().astype(np.uint64), kept.n.to_numpy().astype(np.float64)
        order = np.argsort(codes)
        levels.append((codes[order], n[order]))
    return levels


# Of one context length: known (context, byte) numbers, contexts, the averaged
# probability of each number and the weight of each context's parent.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def sample(levels: list[tuple[np.ndarray, np.ndarray]], seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """One Gibbs chain: average probability of each dish and weight of each context's parent."""
    rng = np.random.default_rng(seed)
    contexts, place, parent, own = [], [], [], []
    for length, (grams, n) in enumerate(levels):
        known, index = np.unique(grams >> np.uint64(8), return_inverse=True)
        contexts.append(known)
        place.append(index)
        own.append(n.copy())
        if length:
            up = np.searchsorted(levels[length - 1][0], grams & np.uint64((1 << (8 * length)) - 1))
            parent.append(up)
            # Tokens sit in their longest context only.
            own[length - 1] -= np.bincount(up, weights=n, minlength=len(own[length - 1]))
        else:
            parent.append(None)
    tables = [(n > 0).astype(np.float64) for _, n in levels]
    chance = [np.full(len(g), 1 / 257) for g, _ in levels]
    sums = [(np.zeros(len(g)), np.zeros(len(c))) for (g, _), c in zip(levels, contexts)]
    for sweep in range(SWEEPS):
        customers = [None] * len(levels)
        for length in range(len(levels) - 1, -1, -1):
            customers[length] = np.maximum(own[length], 0)
            if length + 1 < len(levels):
                customers[length] = customers[length] + np.bincount(parent[length + 1], weights=tables[length + 1], minlength=len(own[length]))
            base = chance[length - 1][parent[length]] if length else 1 / 257
            open_tables = np.bincount(place[length], weights=tables[length])[place[length]]
            tables[length] = seat(customers[length], (STRENGTH + DISCOUNT * open_tables) * base, rng, DISCOUNT)
        for length in range(len(levels)):
            base = chance[length - 1][parent[length]] if length else 1 / 257
            total = STRENGTH + np.bincount(place[length], weights=customers[length])
            back_off = (STRENGTH + DISCOUNT * np.bincount(place[length], weights=tables[length])) / total
            chance[length] = (customers[length] - DISCOUNT * tables[length]) / total[place[length]] + back_off[place[length]] * base
            if sweep >= BURN_IN:
                sums[length][0][:] += chance[length]
                sums[length][1][:] += back_off
    return [(a / (SWEEPS - BURN_IN), b / (SWEEPS - BURN_IN)) for a, b in sums]


def fit(spark: SparkSession, levels: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Runs independent chains as parallel tasks and averages their probabilities."""
    shipped = spark.sparkContext.broadcast(levels)

    def run(batches):
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                flat = np.concatenate([x for level in sample(shipped.value, seed) for x in level])
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], names=["p"])

    chains = spark.range(0, CHAINS, 1, CHAINS).mapInArrow(run, "p binary").collect()
    mean = np.mean([np.frombuffer(r.p) for r in chains], axis=0)
    model, at = [], 0
    for grams, _ in levels:
        contexts = np.unique(grams >> np.uint64(8))
        dish, back_off = mean[at : at + len(grams)], mean[at + len(grams) : at + len(grams) + len(contexts)]
        at += len(grams) + len(contexts)
        model.append((grams, contexts, dish, back_off))
    return model


def log_chances(model: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 of the probability of each byte after its context."""
    codes, place = np.unique(grams, return_inverse=True)
    chance = np.full(len(codes), 1 / 257)
    for length, (known_grams, contexts, dishes, back_off) in enumerate(model):
        own = codes & np.uint64((1 << (8 * length + 8)) - 1)
        context, known = find(contexts, own >> np.uint64(8))
        dish, seen = find(known_grams, own)
        chance[known] *= back_off[context[known]]
        chance[seen] = dishes[dish[seen]]
    return np.log10(chance)[place]


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    The boolean column ``training`` marks the rows to learn from.  Scores are
    log10 probabilities of the text's words and its end token: ``base_score``
    under smoothed word counts, ``score`` under the model.  A null text is
    empty and has the end token only.  Without training rows every token is
    unknown and scores are those of the prior.
    """
    spark = docs.sparkSession
    vocabulary = cut_lineage(count_words(docs, text, training), "vocabulary")
    texts, ends = docs.agg(F.count("*"), F.count(F.when(F.col(training), 1))).first()
    times = [F.count(F.when(F.col("n") == k, 1)) for k in (0, 1, 2)]
    n, m, types, unseen, once, twice = vocabulary.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in "nm"], F.count("*"), *times).first()
    tokens, types = n + ends, types - unseen + (ends > 0)
    total = tokens + 0.5 * (types + 1)
    discount = min(0.9, (once + 1) / (once + 2 * twice + 2))

    # The end token has number 0; words follow from the most frequent one down.
    frequent = F.col("m") >= max(1.0, (m + texts) / COMMON)
    common = vocabulary.filter(frequent).select("h", "n", "m").toArrow().sort_by([("m", "descending"), ("h", "ascending")])  # at most COMMON rows
    hashes, learned, found = (np.append(x, common[c].to_numpy()) for c, x in (("h", END), ("n", ends), ("m", texts)))
    order = np.argsort(hashes)
    numbers = spark.sparkContext.broadcast((hashes[order], order))
    spread = np.maximum(1, -(-found[: 1 + np.count_nonzero(found[1:] > OFTEN)] // OFTEN))
    often, often_n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if found.max() > OFTEN:
        often, often_n = count_often(docs, text, training, numbers, len(spread))

    dealt = deal(docs, key, text, training, numbers, spread, often, int((m + texts) // PART) + 1)
    counts = spark.sparkContext.broadcast((hashes, learned))
    seated = cut_lineage(seat_parts(dealt, counts, spread, often, tokens), "seated")
    opened = np.zeros(len(spread), np.int64)
    for r in seated.filter("opened is not null").groupBy("h").agg(F.sum("opened").alias("opened")).toLocalIterator():
        opened[r.h] = r.opened
    # Frequent pairs are few, and seated here.
    first, second = often // len(spread), often % len(spread)
    rng = np.random.default_rng(len(often))
    often_tables = [np.minimum(often_n, 1)]
    for _ in range(SWEEPS):
        pull = STRENGTH + PAIR_DISCOUNT * (opened / len(SAMPLES) + np.bincount(first, weights=often_tables[-1], minlength=len(spread)))
        often_tables.append(seat(often_n, pull[first] * learned[second] / max(tokens, 1), rng, PAIR_DISCOUNT))
    often_tables = np.array(often_tables[1 + BURN_IN :]).astype(np.int64)
    np.add.at(opened, first, often_tables.sum(axis=0))

    # Each table is a customer of the restaurant for all words.
    customers = seated.filter(F.col(SAMPLES[0]).isNotNull()).select("h", *SAMPLES)
    if len(often):
        rows = pa.table([hashes[second], *often_tables], names=["h", *SAMPLES])
        customers = customers.union(spark.createDataFrame(rows))
    customers = cut_lineage(customers.groupBy("h").agg(*[F.sum(t).alias(t) for t in SAMPLES]), "customers")
    guests = [x or 0 for x in customers.agg(*[F.sum(t) for t in SAMPLES]).first()]
    last = customers.filter(F.col("h") == int(END)).select(*SAMPLES).first() or [0] * len(SAMPLES)
    model = spark.sparkContext.broadcast(fit(spark, count_contexts(vocabulary)))
    seats = [f"s{k}" for k in range(len(SAMPLES))]

    def spell(batches):
        levels = model.value
        rng = np.random.default_rng(len(levels[0][0]))
        for batch in batches:
            if batch.num_rows:
                grams, first = _grams(batch.column(1))
                spelling = np.add.reduceat(log_chances(levels, grams), first[:-1])
                pull = (STRENGTH + discount * types) * 10**spelling
                tables = [pa.array(seat(c.to_numpy(), pull, rng, discount)) for c in batch.columns[4:]]
                arrays = [batch.column(0), batch.column(2), batch.column(3), pa.array(spelling), *batch.columns[4:], *tables]
                yield pa.RecordBatch.from_arrays(arrays, names=["h", "n", "m", "p", *SAMPLES, *seats])

    words = vocabulary.join(customers, "h", "left")
    words = words.select("h", "word", "n", "m", *[F.coalesce(t, F.lit(0)).alias(t) for t in SAMPLES])
    schema = "h long, n long, m long, p double, " + ", ".join([*(f"{t} long" for t in SAMPLES), *(f"{s} double" for s in seats)])
    words = cut_lineage(words.mapInArrow(spell, schema), "spelling")
    tables = [(x or 0) + (ends > 0) for x in words.agg(*[F.sum(s) for s in seats]).first()]
    mean = lambda parts: sum(parts) / len(SAMPLES)
    kept = mean([(F.col(c) - discount * F.col(t)) / (STRENGTH + g) for c, t, g in zip(SAMPLES, seats, guests)])
    rest = float(mean([(STRENGTH + discount * t) / (STRENGTH + g) for t, g in zip(tables, guests)]))
    base = F.log10((F.col("n") + 0.5) / F.lit(total)).alias("base")
    words = words.select("h", "n", "m", base, _log_chance(kept, F.lit(rest), F.col("p")).alias("own"))
    last_own = float(np.log10(np.mean([max(c - discount, 0.5) / (STRENGTH + g) for c, g in zip(last, guests)])))

    owns, bases = np.full(len(hashes), last_own), np.log10((learned + 0.5) / total)
    known = words.filter(frequent).select("h", "own").toArrow()  # at most COMMON rows
    owns[order[find(hashes[order], known["h"].to_numpy())[0]]] = known["own"].to_numpy()
    shipped = (owns, bases, (learned > 0).astype(np.float64), learned[: len(spread)], opened, often, often_n, often_tables.sum(axis=0))
    scored = cut_lineage(score_parts(seated, spark.sparkContext.broadcast(shipped)), "scored")
    # Words without a number are rare; each brings its own part of the probability.
    rare = words.filter(~frequent).select("h", (F.col("n") > 0).cast("long").alias("known"), "base", "own")
    others = scored.filter("h is not null").select("row", "h", "kept", "rest").join(rare, "h")
    others = others.select("row", "known", "base", _log_chance(F.col("kept"), F.col("rest"), F.col("own")).alias("score"))
    sums = scored.filter("h is null").select("row", "known", "base", "score").union(others).groupBy("row")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("known", "base", "score")])
    return seated.filter("row is not null").select("key", "row", "size").join(sums, "row").select(
        F.col("key").alias(key),
        F.col("size").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )


def _log_chance(kept: Column, rest: Column, own: Column) -> Column:
    """log10(kept + rest * 10 ** own), also where the power is too small for a double."""
    return F.when(kept > 0, F.log10(kept + rest * F.pow(F.lit(10.0), own))).otherwise(F.log10(rest) + own)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scores = score_texts(docs.withColumn("training", ~held_out(of=5, part=1)), "training")
    return scores.select("doc_id", held_out(of=5, part=1).alias("held_out"), *scores.columns[1:])
