"""Restaurants of word pairs: how likely each word is after the one before it.

One pass over the texts deals every pair of neighbours, with its row, to a part
by the first word, so that each restaurant's customers sit in one task.  Pairs
travel as compressed blocks, in which frequent words are small numbers.  Words
and pairs that are too frequent for one part are dealt over several: their
totals are small tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from roadrisk.llm.batches import slices
from roadrisk.llm.words import Words, mix

STRENGTH, PAIR_DISCOUNT = 1.0, 0.8
SWEEPS, BURN_IN = 6, 2
SAMPLES = [f"t{k}" for k in range(SWEEPS - BURN_IN)]
END = np.iinfo(np.int64).min  # stands for the end token among fingerprints, and sorts first
PART = 1 << 21  # tokens that are seated together
OFTEN = 1 << 17  # words and pairs with more occurrences are dealt over several parts


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator, discount: float) -> np.ndarray:
    """Tables of each dish after its customers have sat down one by one.

    The next customer opens a table with odds pull : (seated - discount * tables),
    so the wait for the next new table has a power-law tail that is drawn directly.
    """
    tables = (customers > 0).astype(np.float64)
    seated = tables.copy()
    busy = np.flatnonzero(customers > 1)
    while len(busy):
        taken = discount * tables[busy]
        wait = -np.log(rng.random(len(busy))) / np.maximum(pull[busy], 1e-9)
        seated[busy] = np.floor(taken + (seated[busy] - taken) * np.exp(np.minimum(wait, 40))) + 1
        busy = busy[seated[busy] <= customers[busy]]
        tables[busy] += 1
    return tables


def below(names: np.ndarray, size: int) -> np.ndarray:
    """Whether names are numbers of the ``size`` most frequent words."""
    return names.view(np.uint64) < np.uint64(size)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed with equal byte places side by side."""
    places = np.stack(columns).astype(np.int64).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def unpack(block: bytes, columns: int, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(block, 8 * columns * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(columns, 8, size).transpose(0, 2, 1)).view(np.int64)[..., 0]


def _pairs(words: Words, texts: pa.Array, numbers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all tokens and of those before them (the end token for the first), and tokens of each text."""
    found, first, *_ = words(texts)
    tokens = np.insert(found.view(np.int64), first[1:], END)
    at, known = find(numbers[0], tokens)
    tokens = np.where(known, numbers[1][at], tokens)
    return np.concatenate(([0], tokens[:-1])), tokens, np.diff(first) + 1


def count_often(docs: DataFrame, text: str, training: str, numbers: Broadcast, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes (first number * size + second) and training counts of the pairs with over OFTEN occurrences.

    Both words of such a pair are among the ``size`` that are as frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in (part for whole in batches for part in slices(whole, 0)):
            before, tokens, sizes = _pairs(words, batch.column(0), numbers.value)
            near = below(before, size) & below(tokens, size)
            learned = np.repeat(batch.column(1).to_numpy(), sizes)[near]
            codes, place, m = np.unique(before[near] * size + tokens[near], return_inverse=True, return_counts=True)
            n = np.bincount(place, weights=learned, minlength=len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (codes, n, m)], names=["code", "n", "m"])

    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")), F.coalesce(F.col(training).cast("int"), F.lit(0)))
    counts = rows.mapInArrow(count, "code long, n long, m long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    often = counts.filter(F.col("m") > OFTEN).toArrow().sort_by("code")  # at most one for each OFTEN tokens
    return often["code"].to_numpy(), often["n"].to_numpy()


def deal(
    docs: DataFrame, key: str, text: str, training: str, numbers: Broadcast, spread: np.ndarray, often: np.ndarray, parts: int
) -> DataFrame:
    """For each ``part`` rows with blocks of pairs, and some of the texts (``key``, ``row``, ``size`` in tokens).

    ``spread`` says over how many parts the pairs of each of the most frequent
    words are dealt; the pairs in ``often`` go to any part.
    """
    fields = [StructField("row", LongType()), StructField("size", LongType()), StructField("part", IntegerType()), StructField("pairs", BinaryType())]
    schema = StructType([StructField("key", docs.schema[key].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in (part for whole in batches for part in slices(whole, 0)):
            if not batch.num_rows:
                continue
            before, tokens, sizes = _pairs(words, batch.column(0), numbers.value)
            home = pa.array((batch.column(2).to_numpy() % parts).astype(np.int32))
            arrays = [batch.column(3), batch.column(2), pa.array(sizes), home, pa.nulls(batch.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
            rows = np.repeat(2 * batch.column(2).to_numpy() + batch.column(1).to_numpy(), sizes)
            salt = np.zeros(len(tokens), np.uint64)
            wide = np.flatnonzero(below(before, len(spread)))
            salt[wide] = mix(tokens[wide].view(np.uint64)) % spread[before[wide]].astype(np.uint64)
            wide = wide[below(tokens[wide], len(spread))]
            wide = wide[find(often, before[wide] * len(spread) + tokens[wide])[1]]
            salt[wide] = wide
            part = (mix(mix(before.view(np.uint64)) + salt) % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((before, part))
            before, tokens, rows, part = before[order], tokens[order], rows[order], part[order]
            first = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(first[1:], len(part))
            blocks = [pack(before[a:b], tokens[a:b], rows[a:b]) for a, b in zip(first, ends)]
            none = [pa.nulls(len(first), t) for t in (batch.column(3).type, pa.int64())]
            arrays = [*none, pa.array(ends - first), pa.array(part[first]), pa.array(blocks, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    learned = F.coalesce(F.col(training).cast("long"), F.lit(0))
    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")), learned, F.monotonically_increasing_id(), F.col(key))
    return rows.mapInArrow(run, schema)


def sample_tables(n: np.ndarray, context: np.ndarray, share: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Samples x pairs: tables of each pair in the restaurant of its context.

    ``share`` is the share of the pair's second word among all tokens.  Of a
    context that is dealt over several parts, the tables here stand for as many more.
    """
    rng = np.random.default_rng(len(n))
    busy = np.flatnonzero(n > 1)
    single = np.bincount(context[n == 1], minlength=len(spread))
    tables, samples = np.ones(len(busy)), np.repeat((n > 0).astype(np.int64)[None], len(SAMPLES), axis=0)
    for sweep in range(SWEEPS):
        opened = (single + np.bincount(context[busy], weights=tables, minlength=len(spread))) * spread
        tables = seat(n[busy], (STRENGTH + PAIR_DISCOUNT * opened[context[busy]]) * share[busy], rng, PAIR_DISCOUNT)
        if sweep >= BURN_IN:
            samples[sweep - BURN_IN, busy] = tables
    return samples


def seat_parts(dealt: DataFrame, counts: Broadcast, spread: np.ndarray, often: np.ndarray, total: int) -> DataFrame:
    """Seats the pairs of each part.  Four kinds of rows come back:

    tables (t0...) that each word ``h`` has in this part; tables ``opened`` after
    a frequent word (number ``h``); blocks of pairs with their rows; and the texts
    (``key``, ``row``, ``size``), which come along so that the pass over them runs once.
    ``counts`` has the fingerprints and training counts of numbered words.  A
    word without a number counts with what the pair alone shows of it: it is too
    rare to open a second table often.
    """
    names = ["h", *SAMPLES, "opened", "row", "size", "held", "pairs", "rows"]
    types = [*[pa.int64()] * (len(names) - 2), pa.binary(), pa.binary()]

    def record(key: pa.DataType, **columns) -> pa.Table:
        size = len(next(iter(columns.values())))
        arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(size, t) for c, t in zip(names, types)]
        return pa.table([pa.nulls(size, key), *arrays], names=["key", *names])

    def run(group: pa.Table) -> pa.Table:
        hashes, learned = counts.value
        texts, group = group.filter(group["row"].is_valid()), group.filter(group["pairs"].is_valid())
        key = texts["key"].type
        texts = record(key, row=texts["row"].to_numpy(), size=texts["size"].to_numpy()).set_column(0, "key", texts["key"])
        if not group.num_rows:
            return texts
        blocks = [unpack(b.as_py(), 3, n.as_py()) for b, n in zip(group["pairs"], group["size"])]
        before, tokens, rows = np.concatenate(blocks, axis=1)
        order = np.lexsort((tokens, before))
        before, tokens, rows = before[order], tokens[order], rows[order]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (before[1:] != before[:-1]) | (tokens[1:] != tokens[:-1])
        at = np.flatnonzero(fresh)
        n, times = np.add.reduceat(rows & 1, at), np.diff(at, append=len(rows))
        before, tokens = before[at], tokens[at]
        wide = np.flatnonzero(below(before, len(spread)) & below(tokens, len(spread)))
        n[wide[find(often, before[wide] * len(spread) + tokens[wide])[1]]] = 0  # these are seated by themselves
        start = np.diff(before, prepend=before[0]) != 0
        context = np.cumsum(start)
        contexts = before[np.append(0, np.flatnonzero(start))]
        frequent = below(contexts, len(spread))
        scale = np.ones(len(contexts))
        scale[frequent] = spread[contexts[frequent]]
        numbered = below(tokens, len(hashes))
        number = np.where(numbered, tokens, 0)
        samples = sample_tables(n, context, np.where(numbered, learned[number], n) / max(total, 1), scale)
        seats = samples.sum(axis=0)
        opened = np.bincount(context, weights=seats).astype(np.int64)
        everyone = np.bincount(context, weights=n).astype(np.int64)
        guests = np.flatnonzero(n)
        words, place = np.unique(np.where(numbered, hashes[number], tokens)[guests], return_inverse=True)
        tables = {t: np.bincount(place, weights=s[guests], minlength=len(words)).astype(np.int64) for t, s in zip(SAMPLES, samples)}
        block = pack(before, tokens, n, seats, times, everyone[context], opened[context])
        return pa.concat_tables([
            texts,
            record(key, h=words, **tables),
            record(key, h=contexts[frequent], opened=opened[frequent]),
            record(key, size=[len(n)], held=[len(rows)], pairs=[block], rows=[pack(rows >> 1)]),
        ])

    fields = [StructField(c, BinaryType() if c in ("pairs", "rows") else LongType()) for c in names]
    return dealt.groupBy("part").applyInArrow(run, StructType([StructField("key", dealt.schema["key"].dataType), *fields]))


def log_chance(kept: np.ndarray, rest: np.ndarray, own: np.ndarray) -> np.ndarray:
    """log10(kept + rest * 10 ** own), also where the power is too small for a double."""
    return np.where(kept > 0, np.log10(np.where(kept > 0, kept + rest * 10**own, 1)), np.log10(rest) + own)


def score_parts(seated: DataFrame, model: Broadcast) -> DataFrame:
    """Sums of each row over its numbered words; one row (``h``, ``kept``, ``rest``) for each other word.

    ``model`` has, by number, log10 probabilities of words and their base,
    whether they were learned, counts and tables of frequent contexts, and codes,
    counts and tables of frequent pairs.
    """
    names = ["row", "known", "base", "score", "h", "kept", "rest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bases, learned, counts, tables, often, often_n, often_seats = model.value
        for batch in batches:
            for pairs, rows, size, held in zip(*batch.columns):
                before, tokens, n, seats, times, everyone, opened = unpack(pairs.as_py(), 7, size.as_py())
                row = unpack(rows.as_py(), 1, held.as_py())[0]
                wide = np.flatnonzero(below(before, len(counts)))
                everyone[wide], opened[wide] = counts[before[wide]], tables[before[wide]]
                wide = wide[below(tokens[wide], len(counts))]
                at, here = find(often, before[wide] * len(counts) + tokens[wide])
                n[wide[here]], seats[wide[here]] = often_n[at[here]], often_seats[at[here]]
                kept = (n - PAIR_DISCOUNT * seats / len(SAMPLES)) / (STRENGTH + everyone)
                rest = (STRENGTH + PAIR_DISCOUNT * opened / len(SAMPLES)) / (STRENGTH + everyone)
                numbered = below(tokens, len(own))
                number = np.where(numbered, tokens, 0)
                score, whole = log_chance(kept, rest, own[number]), np.repeat(numbered, times)
                found, place = np.unique(row[whole], return_inverse=True)
                sums = [np.bincount(place, weights=np.repeat(x, times)[whole], minlength=len(found)) for x in (learned[number], bases[number], score)]
                none = [pa.nulls(len(found), t) for t in (pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]), *none], names=names)
                others = [np.repeat(x, times)[~whole] for x in (tokens, kept, rest)]
                none = [pa.nulls(len(others[0]), t) for t in (pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(row[~whole]), *none, *map(pa.array, others)], names=names)

    blocks = seated.filter("pairs is not null").select("pairs", "rows", "size", "held")
    return blocks.mapInArrow(run, "row long, known long, base double, score double, h long, kept double, rest double")
