"""Token counts with a cache of digests.

Counts live in a catalog table keyed by the digest of a text and the digest of
the tokenizer file.  Texts whose digests are not in it are reduced to distinct
ones, encoded once and appended.
"""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import append_columns, texts_of
from roadrisk.llm.staging import new_name

MEMORY = 300_000  # fragments whose counts a task remembers

# A byte-level tokenizer starts a new piece at a blank before a visible
# character, so the text may be cut there.  The class holds no white space of
# any definition.
_CUT = re.compile(r" (?=[!-~¡-ᙿ])")
# It makes one piece of the letters of a word, with the blank before them as Ġ, and
# one of the punctuation behind them.
_WORD = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")


class TokenCounter:
    """Counts the tokens of texts exactly as the tokenizer's own library does."""

    def __init__(self, data: bytes, kind: str):
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=data)
            self._count = lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
            self._cuts = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(data.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._count = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._cuts = _cuts_at_blanks(tokenizer)
        self._tokenize = tokenizer.model.tokenize
        # Special strings are found before pieces are made; none may be a part of such a word.
        self._words = not any(_WORD.fullmatch(f"a{t.content}") for t in tokenizer.get_added_tokens_decoder().values())
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        if not self._cuts:
            return self._count(texts)
        if len(self._known) > MEMORY:
            self._known.clear()
        known = self._known
        split = [_CUT.split(t) for t in texts]
        # The first fragment of a text has no blank before it.
        heads = self._count([s[0] for s in split])
        others = []  # for the whole tokenizer, which takes several times as long for a word
        for w in set().union(*(s[1:] for s in split)).difference(known):
            if self._words and (word := _WORD.fullmatch(w)):
                letters, marks = word.groups()
                known[w] = len(self._tokenize(f"Ġ{letters}")) + len(self._tokenize(marks))
            else:
                others.append(w)
        known.update(zip(others, self._count([f" {w}" for w in others])))
        return [h + sum(map(known.__getitem__, s[1:])) for h, s in zip(heads, split)]


def _cuts_at_blanks(tokenizer) -> bool:
    """Whether encoding a text equals encoding its fragments: byte-level pieces, no
    normaliser, and no special string that contains a blank."""
    import json

    spec = json.loads(tokenizer.to_str())
    pre = spec["pre_tokenizer"] or {}
    plain = all(" " not in t["content"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    return (
        plain
        and spec["normalizer"] is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre["add_prefix_space"]
        and not spec["model"].get("dropout")
    )


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` under the tokenizer file.

    ``cache`` names the table of known counts, which is created or appended to.
    ``.json`` files are read by the tokenizers library, ``.model`` files by
    sentencepiece; nothing is added, cut or padded, and special strings inside
    a text count as the library counts them.  A null text is empty.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        data = file.read()
    kind = os.path.splitext(tokenizer)[1]
    version = hashlib.sha256(data).hexdigest()
    shipped = spark.sparkContext.broadcast(data)

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(body, 256))
    missing = docs.select(digest.alias("digest"), body.alias("content"))
    if spark.catalog.tableExists(cache):
        missing = missing.join(_counts(spark, cache, version), "digest", "left_anti")
    missing = missing.dropDuplicates(["digest"])

    def make():
        count = TokenCounter(shipped.value, kind)
        return lambda column: [pa.array(count(texts_of(column)), pa.int64())]

    append_columns(missing, "content", "n_tokens long", make, keep=["digest"]).withColumn(
        "version", F.lit(version)
    ).write.mode("append").format("parquet").saveAsTable(cache)
    counts = _counts(spark, cache, version)
    result = docs.drop("n_bytes", "n_tokens").withColumns({"n_bytes": F.octet_length(body).cast("long"), "__digest": digest})
    return result.join(counts, F.col("__digest") == F.col("digest")).drop("__digest", "digest")


def _counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """One row per digest, also when two calls have appended the same text."""
    rows = spark.table(cache).filter(F.col("version") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(docs, tokenizer, new_name("token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
