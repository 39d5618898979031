"""BPE encoding with forced boundaries, and decoding.

A merge can only join two bytes that stand side by side inside some token of
the vocabulary.  Wherever a text has a pair that no token contains, every
encoding has a boundary, so that texts can be cut there, and the fragments be
encoded once each and concatenated.

Texts are cut at white space, which is such a boundary in vocabularies of words.
Short words go to the tokenizers library whole, as looking for boundaries inside
them takes longer than encoding them; long ones are cut at every boundary.  With
other vocabularies the library encodes whole texts.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns, texts_of

MEMORY = 200_000  # fragments whose ids a task remembers
LONG = 32  # bytes from which a word is cut at its own forced boundaries


class Encoder:
    """Encodes as the tokenizers library does, without adding special tokens."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._spec = spec
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        rules = json.loads(spec)
        model = rules["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._special = [t["content"] for t in rules["added_tokens"]]
        # White space is a forced boundary if no token joins a white-space byte to
        # another (in the byte-level alphabet: U+0109 to U+010D and U+0120).
        blanks = {chr(256 + c) for c in (9, 10, 11, 12, 13, 32)}
        pre = rules["pre_tokenizer"] or {}
        self._by_word = (
            bool(self._suffix)
            and pre.get("type") == "Sequence"
            and not any(len(core) > 1 and blanks & set(core) for token in model["vocab"] for core in [token.removesuffix(self._suffix)])
            and not any(s.split() != [s] or t["lstrip"] or t["rstrip"] for s, t in zip(self._special, rules["added_tokens"]))
        )

    @cached_property
    def _inside(self) -> set[tuple[str, str]]:
        """Pairs of bytes that stand side by side inside some token."""
        return {pair for token in json.loads(self._spec)["model"]["vocab"] for pair in _pairs(token.removesuffix(self._suffix))}

    @cached_property
    def _inner(self):
        """The model for fragments that do not end a word, and so carry no suffix."""
        from tokenizers import models

        model = json.loads(self._spec)["model"]
        return models.BPE(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])

    def _fragments(self, piece: str) -> list[str]:
        cuts = [i + 1 for i, pair in enumerate(_pairs(piece)) if pair not in self._inside]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _word(self, word: str) -> bytes:
        if any(s in word for s in self._special):
            return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()
        ids: list[int] = []
        for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(word)):
            *inner, last = self._fragments(piece)
            for fragment in inner:
                ids += [t.id for t in self._inner.tokenize(fragment)]
            ids += [t.id for t in self._tokenizer.model.tokenize(last)]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if not self._by_word:
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(x.ids, np.int32).tobytes() for x in found]
        if len(self._known) > MEMORY:
            self._known.clear()
        known = self._known
        split = [text.encode().split() for text in texts]
        new = list({word for words in split for word in words if word not in known})
        short = [word for word in new if len(word) <= LONG]
        found = self._tokenizer.encode_batch_fast([w.decode() for w in short], add_special_tokens=False)
        known.update((w, array("i", x.ids).tobytes()) for w, x in zip(short, found))
        known.update((w, self._word(w.decode())) for w in new if len(w) > LONG)
        return [b"".join(map(known.__getitem__, words)) for words in split]


def decoder(spec: str) -> Callable[[list[int]], str]:
    """Decodes token ids as the tokenizers library does, special tokens included."""
    rules = json.loads(spec)
    if rules.get("decoder") is None:  # tokens are joined by blanks, which needs no library
        tokens = {i: t for t, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
        return lambda ids: " ".join(map(tokens.__getitem__, ids))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def _pairs(token: str) -> zip:
    return zip(token, token[1:])


def _shipped(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) under the tokenizer file; a null text is empty.

    With ``decoded``, ``decoded_text`` is what the ids decode to, from the same
    pass: as ``decode``, but with half the Python workers.
    """
    spec = _shipped(docs.sparkSession, tokenizer)

    def make():
        codec = Encoder(spec.value)
        read = decoder(spec.value) if decoded else None

        def work(column: pa.Array) -> list[pa.Array]:
            rows = codec.encode(texts_of(column))
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            return [ids, pa.array([read(array("i", r)) for r in rows], pa.string())] if decoded else [ids]

        return work

    return append_columns(docs, text, "token_ids array<int>" + ", decoded_text string" * decoded, make, keep)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded_text``, special tokens included; null ids give a null text."""
    spec = _shipped(encoded.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = decoder(spec.value)
        for column in batches:
            # A few hundred texts at a time, so that few exist as Python objects.
            parts = [column.slice(a, 256) for a in range(0, len(column), 256)]
            texts = [pa.array([None if x is None else read(x) for x in _lists(p)], pa.string()) for p in parts]
            yield pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return encoded.withColumn("decoded_text", decoded(F.col(ids)))


def _lists(column: pa.Array):
    for row in column:
        yield None if not row.is_valid else row.values.to_numpy(zero_copy_only=False).tolist()


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = encode(docs, tokenizer, keep=["doc_id"], decoded=True)
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
