"""Each stage of the corpus pipeline on a small table with odd rows (all texts are made up)."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, score string, predicted string, kept string, text_sha256 string, taken string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["road", "mile", "parish", "bridge", "signal", "lane", "curve", "shoulder"]) + str(rng.randint(0, 99)) for _ in range(n))
    made = [prose(60) for _ in range(40)]
    toxic = [f"{prose(10)} grobnik {prose(10)} grobnik" for _ in range(20)]
    near = [made[k] + " end" for k in range(5)]
    return [*made, *toxic, *near, made[7], made[7], None, "", "  ", "word"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "a", "b"][k % 3], *["own"] * 5) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rows = [(k, int(40 <= k < 60)) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.fixture(scope="module")
def scratch(tmp_path_factory):
    return str(tmp_path_factory.mktemp("pipeline"))


def kept(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    assert result.schema == docs.schema
    assert stage(spark, docs.limit(0), folder).count() == 0
    rows = result.collect()
    assert all(r.score == r.kept == r.predicted == r.text_sha256 == r.taken == "own" for r in rows)
    return Counter(r.doc_id for r in rows)


def test_toxic_documents_go(spark, docs, texts, folder):
    assert kept(corpus_pipeline.drop_toxic, spark, docs, folder) == Counter(k for k in range(len(texts)) if not 40 <= k < 60)


def test_one_document_of_each_text_stays(spark, docs, texts, folder):
    newest = {t or "": k for k, t in enumerate(texts)}
    assert kept(corpus_pipeline.drop_copies, spark, docs, folder) == Counter(newest.values())


def test_one_document_of_each_group_of_near_copies_stays(spark, docs, texts, folder):
    gone = {*range(60, 65), 65, 66}
    assert kept(corpus_pipeline.drop_near_copies, spark, docs, folder) == Counter(k for k in range(len(texts)) if k not in gone)


def test_the_mix_holds_whole_texts_and_follows_the_weights(spark, docs, texts, folder):
    found = kept(corpus_pipeline.mix, spark, docs, folder)
    assert max(found.values()) <= 3 and not found.keys() & {k for k, t in enumerate(texts) if not (t or "").split()}
    words = [sum(n * len(texts[k].split()) for k, n in found.items() if k % 3 == s) for s in range(3)]
    assert words[1] < words[2] < words[0]  # sources a, b and null weigh 1, 2 and 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_tokens_decode_to_the_text(spark, docs, texts, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.to_tokens(spark, docs, folder).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        letters = "".join(rows[k].decoded_text.replace("</w>", "").split())  # this tokenizer marks the ends of words
        assert letters == "".join((text or "").split())
        assert bool(rows[k].token_ids) == bool((text or "").split())
