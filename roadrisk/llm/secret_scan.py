"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

Candidates are long words of key characters with a digit in them, or very long
ones.  Candidates with next to nothing between them form a chain.  A linear-chain
conditional random field tags each as the beginning of a secret, its
continuation, or neither, from the shape of the word, the words around it and
what the whole text looks like; Viterbi decoding finds the best tags of a chain.
Other words can't be part of a secret, so chains are independent of each other.

Nobody labels secrets by hand here: the model learns from what the patterns find
in a sample of the texts, and from copies of it spelled with other characters.
Half of the time it doesn't see the words around.  So it finds keys that no
pattern covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns, texts_of

# Kinds of the fixed patterns, in the order in which spans with one start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}+")
KINDS = ("assign", "access", "hex", "tagged")

LONG_WORD = re.compile(r"[A-Za-z0-9+/_=~.-]{8,}+")
PLAIN = 20  # characters from which a word without a digit is a candidate
KEY_CHARACTERS = ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
GAP = 4  # characters between two candidates of one chain at most
NEAR = re.compile(r"[A-Za-z_]+")
OUT, BEGIN, INSIDE = range(3)
WEIGHTS = 1 << 15
NEVER = -1e4

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns match, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Chains of candidates, as (start, end) in the text."""
    chain: list[tuple[int, int]] = []
    for match in LONG_WORD.finditer(text):
        word = match.group().rstrip(".-")
        if len(word) < 8 or (len(word) < PLAIN and not any(c.isdigit() for c in word)):
            continue
        if chain and match.start() - chain[-1][1] > GAP:
            yield chain
            chain = []
        chain.append((match.start(), match.start() + len(word)))
    if chain:
        yield chain


def _looks(text: str) -> list[str]:
    """Features of the whole text: assignments, braces and line lengths."""
    size = len(text) + 1
    return [f"file={min(200 * text.count('=') // size, 3)}", f"code={'{' in text and ';' in text}", f"lines={min(2000 * text.count(chr(10)) // size, 4)}"]


def features(text: str, start: int, end: int, looks: list[str], around: bool = True) -> list[int]:
    """Numbers of the features of one candidate; without ``around``, of its shape only."""
    word = text[start:end]
    kinds = re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", word)))
    size, changes = len(word), sum(a != b for a, b in zip(kinds, kinds[1:]))
    names = [
        "any",
        "kinds=" + "".join(sorted(set(kinds))),
        f"size={min(size // 4, 16)}",
        f"changes={10 * changes // size}",
        f"different={10 * len(set(word)) // min(size, 40)}",
        f"hex={not word.lower().strip('0123456789abcdef')}",
        *looks,
    ]
    if around:
        before, after = text[max(start - 40, 0) : start], text[end : end + 20]
        words = ["", "", *NEAR.findall(before.lower())]
        mark = before.rstrip(" ")[-1:]
        names += [f"before={words[-1]}", f"earlier={words[-2]}", f"mark={mark}", f"quoted={before[-1:] in chr(34) + chr(39)}"]
        names += [f"after={(NEAR.findall(after.lower()) or [''])[0]}", f"next={after[:1]}"]
    return [crc32(n.encode()) % WEIGHTS for n in names]


@dataclass
class Tagger:
    """Weights of each feature for each tag, and of each step between tags (the last row: from the start)."""

    weights: np.ndarray = field(default_factory=lambda: np.tile([1.0, 0.0, 0.0], (WEIGHTS, 1)))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((4, 3)))

    def moves(self) -> np.ndarray:
        moves = self.steps.copy()
        moves[[OUT, 3], INSIDE] = NEVER  # only a begun secret goes on
        return moves

    def tags(self, chain: list[list[int]]) -> list[int]:
        """The most probable tags of a chain (Viterbi)."""
        moves = self.moves()
        score, back = moves[3] + self.weights[chain[0]].sum(0), []
        for item in chain[1:]:
            ways = score[:, None] + moves[:3]
            back.append(ways.argmax(0))
            score = ways.max(0) + self.weights[item].sum(0)
        found = [int(score.argmax())]
        for choice in reversed(back):
            found.append(int(choice[found[-1]]))
        return found[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(examples: list[tuple[list[list[int]], list[int]]], rounds: int = 150, penalty: float = 0.01) -> Tagger:
    """Maximum likelihood of the tags of all chains, by gradient ascent over forward-backward sums."""
    tagger = Tagger()
    if not any(BEGIN in tags for _, tags in examples):
        return tagger  # nothing to learn from: tags nothing
    tagger.weights[:] = 0
    sizes = np.array([len(tags) for _, tags in examples])
    longest, many = sizes.max(), len(examples)
    flat = [item for chain, _ in examples for item in chain]
    owner = np.repeat(np.arange(len(flat)), [len(x) for x in flat])
    used, flat = np.unique(np.concatenate(flat), return_inverse=True)
    row = np.repeat(np.arange(many), sizes)
    col = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    true = np.concatenate([tags for _, tags in examples])
    before = np.where(col > 0, np.append(3, true[:-1]), 3)
    inside = np.zeros((many, longest), bool)
    inside[row, col] = True
    weights, steps = np.zeros((len(used), 3)), np.zeros((4, 3))
    speed_w, speed_s = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
    for _ in range(rounds):
        tagger.steps = steps
        moves = tagger.moves()
        emit = np.zeros((many, longest, 3))
        for tag in range(3):
            emit[row, col, tag] = np.bincount(owner, weights[flat, tag], len(row))
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = moves[3] + emit[:, 0]
        for k in range(1, longest):
            on = _log_sum(ahead[:, k - 1, :, None] + moves[:3], 1) + emit[:, k]
            ahead[:, k] = np.where(inside[:, k, None], on, ahead[:, k - 1])
        for k in range(longest - 2, -1, -1):
            on = _log_sum(moves[:3] + (emit[:, k + 1] + behind[:, k + 1])[:, None], 2)
            behind[:, k] = np.where(inside[:, k + 1, None], on, 0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None])[row, col]
        chance[np.arange(len(row)), true] -= 1
        change = np.stack([np.bincount(flat, chance[owner, tag], len(used)) for tag in range(3)], 1) + penalty * weights
        step = np.zeros_like(steps)
        step[3] = np.exp(ahead[:, 0] + behind[:, 0] - total[:, None]).sum(0)
        for k in range(1, longest):
            pair = ahead[:, k - 1, :, None] + moves[:3] + (emit[:, k] + behind[:, k])[:, None] - total[:, None, None]
            step[:3] += np.exp(pair[inside[:, k]]).sum(0)
        np.add.at(step, (before, true), -1)
        step += penalty * steps
        speed_w, speed_s = speed_w + change**2, speed_s + step**2
        weights, steps = weights - 0.5 * change / np.sqrt(speed_w), steps - 0.5 * step / np.sqrt(speed_s)
    tagger.weights[used], tagger.steps = weights, steps
    return tagger


def _tagged(chain: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """Tags that the pattern spans give the candidates of a chain."""
    owners = [next((s for s in spans if s[0] < end and start < s[2]), None) for start, end in chain]
    return [OUT if o is None else INSIDE if k and owners[k - 1] == o else BEGIN for k, o in enumerate(owners)]


def _example(body: str, chain: list[tuple[int, int]], looks: list[str]) -> list[list[int]]:
    around = crc32(body[slice(*chain[0])].encode()) % 2 == 0
    return [features(body, a, b, looks, around) for a, b in chain]


def _respelled(body: str, chain: list[tuple[int, int]]) -> str:
    """``body`` with other random key characters in place of the words of a chain."""
    draw = Random(body[slice(*chain[0])])
    characters = draw.choice(KEY_CHARACTERS)
    for start, end in chain:
        body = body[:start] + "".join(draw.choices(characters, k=end - start)) + body[end:]
    return body


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 40_000, most: int = 10, longest: int = 16) -> Tagger:
    """A tagger that learns from about ``documents`` texts, chosen by a hash of the key.

    Up to ``most`` chains of a text count, cut to ``longest`` candidates.  That is
    a sample to learn from; ``find`` reads every text whole.
    """
    share = min(1.0, documents / max(docs.count(), 1))
    sample = docs.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).select(F.col(text).cast("string"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, tags = [], []
            for body in texts_of(batch.column(0)):
                spans, looks = pattern_spans(body), _looks(body)
                # Spread over the text by hash, those with a secret first.
                known = [(c[:longest], _tagged(c[:longest], spans)) for c in chains(body)]
                known.sort(key=lambda x: (BEGIN not in x[1], crc32(b"%d" % x[0][0][0])))
                for chain, own in known[:most]:
                    items.append(_example(body, chain, looks))
                    tags.append(own)
                    if BEGIN in own and OUT not in own:
                        items.append(_example(_respelled(body, chain), chain, looks))
                        tags.append(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.list_(pa.list_(pa.int32()))), pa.array(tags, pa.list_(pa.int32()))], names=["items", "tags"]
            )

    rows = sample.mapInArrow(examples, "items array<array<int>>, tags array<int>").toArrow()
    return train(sorted(zip(rows["items"].to_pylist(), rows["tags"].to_pylist())))


def spans_of(text: str, tagger: Tagger) -> list[Span]:
    """Pattern spans, and tagged ones that overlap none of them."""
    found = pattern_spans(text)
    looks, added = None, []
    for chain in chains(text):
        looks = looks or _looks(text)
        for (start, end), tag in zip(chain, tagger.tags([features(text, a, b, looks) for a, b in chain])):
            if tag == BEGIN:
                added.append([start, end])
            elif tag == INSIDE:
                added[-1][1] = end
    if added and found:
        starts = np.array([s[0] for s in found])
        ends = np.maximum.accumulate([s[2] for s in found])
        added = [x for x in added if not (k := np.searchsorted(starts, x[1])) or ends[k - 1] <= x[0]]
    return sorted([*found, *((a, 3, b) for a, b in added)])


def find(docs: DataFrame, tagger: Tagger, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive) of each, in characters.

    Sorted by start, then kind.  A null or empty text has none.
    """

    def make():
        def work(column: pa.Array) -> list[pa.Array]:
            rows = [spans_of(t, tagger) for t in texts_of(column)]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            parts = [s for row in rows for s in row]
            columns = [pa.array([KINDS[k] for _, k, _ in parts], pa.string())]
            columns += [pa.array([s[i] for s in parts], pa.int32()) for i in (0, 2)]
            return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names=["kind", "start", "end"]))]

        return work

    return append_columns(docs, text, "secrets array<struct<kind: string, start: int, end: int>>", make, keep)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find(docs, fit(docs), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
