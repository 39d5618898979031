"""Removal of passages that occur more than once in the corpus.

Every byte covered by a string of 200 bytes that also starts elsewhere goes.
Texts are named by fingerprints of growing blocks instead of a sorted array of
all suffixes.  Content-defined anchors select which positions must be
compared: equal 200-byte strings contain the same anchor at the same offset.
Only anchors that occur twice send their surroundings to be compared.  Those of
a frequent anchor are compared in blocks, which then exchange the fingerprints
of their strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns
from roadrisk.llm.words import mix
from roadrisk.sources.sinks import cut_lineage

LENGTH = 200  # bytes of a repeated string
GRAM = 32  # bytes of an anchor
WINDOW = LENGTH - GRAM + 1  # anchors a string can have
BLOCK_ROWS = 4000  # surroundings of one anchor compared at once, at some 10 KB of memory each
PIECE = 1 << 20  # strings of a text examined at once, at some 80 bytes of memory each
STEP = 24  # neighbouring strings around an anchor that blocks exchange together
_NONE = np.uint64(np.iinfo(np.uint64).max)
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95


class Names:
    """Fingerprints of all blocks of one length in a byte array."""

    def __init__(self) -> None:
        self._powers = self._inverse = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) <= len(data):
            size = max(2 * len(self._powers), len(data) + 1, 1 << 16)
            steps, back = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            steps[0] = back[0] = 1
            self._powers, self._inverse = np.cumprod(steps), np.cumprod(back)
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * self._powers[: len(data)])))

    def of(self, sums: np.ndarray, length: int) -> np.ndarray:
        n = max(len(sums) - length, 0)
        return mix((sums[length:] - sums[:n]) * self._inverse[:n])


def _window_minima(values: np.ndarray) -> np.ndarray:
    """The smallest of each WINDOW neighbours, by running minima of blocks."""
    n = len(values) - WINDOW + 1
    padded = np.full(-(-len(values) // WINDOW) * WINDOW, _NONE, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[WINDOW - 1 : WINDOW - 1 + n])


def _anchors(grams: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    """Positions of the first smallest gram in each wanted string of one text."""
    minima = _window_minima(grams)
    runs = np.flatnonzero(np.concatenate(([True], minima[1:] != minima[:-1])))
    found: set[int] = set()
    # Strings with one minimum in a row share it as long as it stays inside them.
    for a, b in zip(runs.tolist(), [*runs[1:].tolist(), len(minima)]):
        places = a + np.flatnonzero(grams[a : b + WINDOW - 1] == minima[a])
        if len(places) == 1:
            if wanted is None or wanted[a:b].any():
                found.add(int(places[0]))
        else:
            starts = np.arange(a, b) if wanted is None else a + np.flatnonzero(wanted[a:b])
            found.update(places[np.searchsorted(places, starts)].tolist())
    return np.array(sorted(found), np.int64)


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by strings at the sorted ``starts``."""
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(np.diff(starts) > LENGTH)
    return starts[np.concatenate(([0], gaps + 1))], starts[np.concatenate((gaps, [len(starts) - 1]))] + LENGTH


def inspect(text: bytes, names: Names) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text and their fingerprints; spans repeated within the text itself.

    A long text is examined in pieces, each with the strings that start in it.
    What two pieces share is found later, like what two texts share.
    """
    size = PIECE + LENGTH - 1
    parts = [_inspect(text[a : a + size], names) for a in range(0, max(len(text) - LENGTH + 1, 1), PIECE)]
    if len(parts) == 1:
        return parts[0]
    at, low, high = (np.concatenate([p[k] + n * PIECE for n, p in enumerate(parts)]) for k in (0, 2, 3))
    # Neighbouring pieces can have an anchor in common where they overlap.
    at, first = np.unique(at, return_index=True)
    return at, np.concatenate([p[1] for p in parts])[first], low, high


def _inspect(text: bytes, names: Names) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    none = np.zeros(0, np.int64)
    if len(text) < LENGTH:
        return none, none.astype(np.uint64), none, none
    sums = names.sums(np.frombuffer(text, np.uint8))
    grams = names.of(sums, GRAM)
    at = _anchors(grams, None)
    if len(np.unique(grams[at])) == len(at):
        return at, grams[at], none, none
    whole = names.of(sums, LENGTH)
    _, first, place, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    fresh = np.zeros(len(whole), bool)
    fresh[first] = True
    at = _anchors(grams, fresh)  # one occurrence of each string stands for all
    return at, grams[at], *_spans(np.flatnonzero(counts[place] > 1))


def _contexts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each anchor in ``marks``: its fingerprint, place and surroundings."""
    source = docs.select(key, F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("body"), "marks")

    def cut(batches):
        for batch in batches:
            keys, rows = [], []
            for k, body, marks in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                for m in marks:
                    left = max(0, m["at"] - WINDOW + 1)
                    rows.append((m["gram"], m["block"], m["at"], m["at"] - left, body[left : m["at"] + LENGTH]))
                keys += [k.as_py()] * len(marks)
                if len(rows) > 20_000:
                    yield _context_batch(keys, rows)
                    keys, rows = [], []
            if rows:
                yield _context_batch(keys, rows)

    return source.mapInArrow(cut, "doc long, gram long, block int, at long, before int, around binary")


def _context_batch(keys: list, rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    arrays = [pa.array(keys, pa.int64()), *map(pa.array, zip(*rows), types)]
    return pa.RecordBatch.from_arrays(arrays, names=["doc", "gram", "block", "at", "before", "around"])


def _compare(rows: pa.Table, names: Names) -> pa.RecordBatch:
    """The span around each anchor that strings shared with another row of its fingerprint cover.

    Where an anchor has several blocks, its distinct strings follow in groups of
    neighbours, with their places if no other row here has them.  ``core`` names
    the bytes that all strings of a group have in common.
    """
    gram, at, before = (rows[c].to_numpy() for c in ("gram", "at", "before"))
    around = rows["around"].combine_chunks()
    bounds = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    size = np.diff(bounds)
    count = np.maximum(size - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(size)), count)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    sums = names.sums(data)
    strings = names.of(sums, LENGTH)[bounds[:-1][row] + inner]
    offset = (before[row] - inner).astype(np.uint64)
    strings = mix(strings + mix(gram.view(np.uint64))[row] + offset)
    ordered = np.sort(strings)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        hit = twice[np.minimum(np.searchsorted(twice, strings), len(twice) - 1)] == strings
    else:
        hit = np.zeros(len(strings), bool)
    start = at[row] - before[row] + inner
    doc = rows["doc"].to_numpy()
    split = np.flatnonzero((rows["block"].to_numpy() >= 0)[row])
    groups = []
    if len(split):
        cores = names.of(sums, LENGTH - STEP + 1)
        step = offset[split] // np.uint64(STEP)
        cores = cores[bounds[:-1][row[split]] + before[row[split]] - (step * np.uint64(STEP)).astype(np.int64)]
        cores = mix(cores + mix(gram.view(np.uint64))[row[split]] + step)
        again = hit[split]
        alone, several = split[~again], np.unique(strings[split[again]], return_index=True)[1]
        groups.append(_groups(cores[~again], strings[alone], doc[row[alone]], start[alone]))
        several = several[np.argsort(cores[again][several])]
        groups.append(_groups(cores[again][several], strings[split[again]][several], None, start[split[again]][several]))
    row, start = row[hit], start[hit]
    first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1]))) if len(row) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(row)) - 1 if len(row) else first
    spans = [pa.array(doc[row[first]]), pa.array(start[first]), pa.array(start[last] + LENGTH)]
    spans += [pa.nulls(len(first), t) for t in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(spans, *groups)] if groups else spans, names=_FOUND)


_FOUND = ["doc", "low", "high", "core", "strings", "starts"]


def _groups(cores: np.ndarray, strings: np.ndarray, doc: np.ndarray | None, start: np.ndarray) -> list[pa.Array]:
    """One row for each run of strings with one core (and one text)."""
    fresh = np.diff(cores, prepend=cores[:1] + np.uint64(1)) != 0
    if doc is not None:
        fresh |= np.diff(doc, prepend=doc[:1]) != 0
    first = np.flatnonzero(fresh)
    ends = pa.array(np.append(first, len(cores)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (strings.view(np.int64), start)]
    none = pa.nulls(len(first), pa.int64())
    return [none if doc is None else pa.array(doc[first]), none, none, pa.array(cores[first].view(np.int64)), *lists]


def _shared_spans(contexts: DataFrame) -> DataFrame:
    def compare(batches):
        names, held = Names(), []
        for batch in batches:
            # Rows come sorted by fingerprint; the last group may go on in the next batch.
            held.append(batch)
            rows = pa.Table.from_batches(held)
            gram, block = rows["gram"].to_numpy(), rows["block"].to_numpy()
            end = len(gram) - int(np.count_nonzero((gram == gram[-1:]) & (block == block[-1:])))
            if end:
                yield _compare(rows.slice(0, end).combine_chunks(), names)
                held = rows.slice(end).to_batches()
        if held and sum(map(len, held)):
            yield _compare(pa.Table.from_batches(held).combine_chunks(), names)

    dealt = contexts.repartition("gram", "block").sortWithinPartitions("gram", "block")
    schema = "doc long, low long, high long, core long, strings array<long>, starts array<long>"
    found = cut_lineage(dealt.mapInArrow(compare, schema), "shared")
    # Strings can only be equal where their cores are.
    groups = found.filter("core IS NOT NULL")
    cores = groups.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    strings = groups.join(cores, "core", "left_semi").select("doc", F.inline(F.arrays_zip("strings", "starts")).alias("string", "low"))
    # A block names each of its strings once, so a string has at most as many rows as its anchor has blocks.
    again = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    late = strings.filter("doc IS NOT NULL").join(again, "string", "left_semi")
    return found.filter("core IS NULL").select("doc", "low", "high").union(late.select("doc", "low", F.col("low") + LENGTH))


def _deal(marks: DataFrame) -> DataFrame:
    """The marks whose anchor occurs twice, with the ``block`` they are compared in (-1: the anchor has only one)."""
    counts = marks.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = counts.select("gram", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc", "at"), F.col("blocks"))).otherwise(-1)
    return marks.join(blocks, "gram").select("doc", "at", "gram", block.cast("int").alias("block"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_bytes`` of every row.

    A byte goes if a string of 200 bytes that covers it also starts anywhere
    else, in the same text or another; strings never cross texts and are judged
    on the input.  ``kept_bytes`` is what remains (binary, since a cut can
    split a character), null where nothing was cut.  A null text is empty.
    Keys are integers and distinct.
    """

    def make():
        names = Names()

        def work(column: pa.Array) -> list[pa.Array]:
            bodies = [(t or "").encode() for t in column.to_pylist()]
            found = [inspect(b, names) for b in bodies]
            lists = [pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in range(4)]
            return [pa.array([len(b) for b in bodies], pa.int64()), pa.array([hashlib.sha256(b).hexdigest() for b in bodies]), *lists]

        return work

    added = "n_bytes long, sha string, at array<long>, gram array<long>, low array<long>, high array<long>"
    seen = cut_lineage(append_columns(docs, text, added, make, [key]), "anchors")
    # Of equal texts one takes part; the others are repeated from end to end.
    texts = seen.groupBy("sha", "n_bytes").agg(
        F.min(key).alias("doc"), F.count("*").alias("copies"), F.min_by(F.arrays_zip("at", "gram"), key).alias("marks")
    )
    marks = cut_lineage(texts.select("doc", F.inline("marks")), "marks")
    marks = _deal(marks).groupBy("doc").agg(F.collect_list(F.struct("at", "gram", "block")).alias("marks"))
    marked = docs.select(F.col(key).alias("doc"), F.col(text).alias("body")).join(marks, "doc")
    shared = _shared_spans(_contexts(marked, "doc", "body"))

    own = seen.filter(F.size("low") > 0).select(F.col(key).alias("doc"), F.explode(F.arrays_zip("low", "high")).alias("s")).select("doc", "s.low", "s.high")
    spans = shared.union(own).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))
    body = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("body"))

    def cut(batches):
        for batch in batches:
            rows = []
            for body, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for s in spans:
                    if merged and s["low"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["high"])
                    else:
                        merged.append([s["low"], s["high"]])
                left = b"".join(body[a:b] for a, b in zip([0, *(m[1] for m in merged)], [*(m[0] for m in merged), len(body)]))
                rows.append((len(body) - len(left), len(merged), hashlib.sha256(left).hexdigest(), left))
            n, k, sha, left = zip(*rows) if rows else ((), (), (), ())
            arrays = [batch.column(0), pa.array(n, pa.int64()), pa.array(k, pa.int64()), pa.array(sha, pa.string()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "n", "k", "rest", "left"])

    trimmed = body.join(spans, "doc").mapInArrow(cut, "doc long, n long, k long, rest string, left binary")
    copied = texts.filter((F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)).select("sha", F.lit(True).alias("copied"))
    rows = seen.select(F.col(key).alias("doc"), "n_bytes", "sha").join(copied, "sha", "left").join(trimmed, "doc", "left")
    whole = F.coalesce("copied", F.lit(False))
    return rows.select(
        F.col("doc").alias(key),
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("k", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("rest", "sha")).alias("kept_sha256"),
        F.when(whole, F.lit(b"")).otherwise(F.col("left")).alias("kept_bytes"),
    )


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).drop("kept_bytes")
