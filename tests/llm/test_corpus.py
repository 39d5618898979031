"""Corpus operators against brute force, on small tables built here (all texts are made up)."""

from __future__ import annotations

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from roadrisk.llm import bpe_codec, exact_dedup, language_id, mixing, near_dedup, pitman_yor, quality_rules, repeated_text, token_counts, toxicity, word_pairs
from roadrisk.llm.staging import new_name

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string, lang string, score string, kept string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng, n):
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "el", "un", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, 80) for _ in range(12)]
    near = [b.replace("ta", "TA", 1) + " new" for b in base[:4]]
    passage = sentence(rng, 60)
    odd = [None, "", " \t\n", "word", "a b", "x" * 5000, "ab " * 900, "é ñ 漢字\x1c\x85 ß end", "don't <|endoftext|> stop", "a  b\n\n c ", "€) 'll ~|x9", "€)ñ~|漢x9'll" * 9]
    return dict(enumerate([*base, base[0], base[0], *near, *odd, f"{sentence(rng, 30)} {passage} end", f"{passage} {sentence(rng, 40)}"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns share their names with columns that operators add.
    rows = [(k, t, [None, "a", "b", "c"][k % 4], "xx", "own", "own") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_dedup_keeps_the_largest_key_and_remembers(spark, docs, texts, empty):
    index = new_name("test_digests")
    rows = by_id(exact_dedup.deduplicate(docs, index))
    groups = Counter(t or "" for t in texts.values())
    for k, t in texts.items():
        assert rows[k].keep_id == max(x for x, u in texts.items() if (u or "") == (t or ""))
        assert rows[k].group_size == groups[t or ""] and rows[k].kept == (rows[k].keep_id == k)
    later = spark.createDataFrame([(1000, texts[1]), (1001, "unseen")], "doc_id long, text string")
    assert {k: r.kept for k, r in by_id(exact_dedup.deduplicate(later, index)).items()} == {1000: False, 1001: True}
    assert exact_dedup.deduplicate(empty, new_name("test_digests")).count() == 0


def test_quality_counts_equal_brute_force(docs, texts, empty):
    rows = by_id(quality_rules.apply_rules(docs))
    for k, t in texts.items():
        w = words(t)
        seen = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for j in range(3)}
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        lines = [x for x in (t or "").split("\n") if words(x)]
        assert (rows[k].n_symbols, rows[k].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        assert rows[k].base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (rows[k].base_failed and rows[k].kept)
    assert quality_rules.apply_rules(empty).count() == 0


def test_texts_without_function_words_are_rejected_where_the_list_covers_them(spark):
    keywords = " ".join(f"item{k}" for k in range(90))
    prose = " ".join(f"the {w}" for w in keywords.split())
    rows = [(0, keywords, "en"), (1, prose, "en"), (2, keywords, "fi"), (3, keywords, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {k: r.kept for k, r in by_id(quality_rules.apply_rules(docs, lang="lang")).items()} == {0: False, 1: True, 2: True, 3: True}
    assert all(r.kept for r in quality_rules.apply_rules(docs).collect())


def test_quality_ratios_equal_brute_force(spark):
    # Made-up texts with capitals, symbols and function words of several languages; a null key, and a key that comes twice.
    texts = [None, "", " \t\n\x0b\f\r ", "THE End of It!", "Für dich, für MICH & alle!!", "Été #1 <b> ÇA|LÀ $5\n\n \t\n", "ǅ Ω 𝐀𝐛 漢字 The\x1cthe\u2003OF of", "!\n!\n !\nIS\r\nis"]
    docs = spark.createDataFrame([(k if k > 1 else None if k else 2, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = quality_rules.measure(docs)
    stops = {w for group in quality_rules.STOP_WORDS.values() for w in group.split()}
    expected = []
    for t in texts:
        w = words(t)
        capitals = sum(unicodedata.category(c) == "Lu" for c in t or "")
        counts = (sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), (t or "").count("!"), sum(x.lower() in stops for x in w))
        lines = [x for x in (t or "").split("\n") if words(x)]
        expected.append((t, *(c / max(len(w), 1) for c in counts), capitals / max(counts[0], 1), (len(lines) - len(set(lines))) / max(len(lines), 1)))
    ratios = ["word_length", "symbol_ratio", "shout_ratio", "stop_word_ratio", "capital_ratio", "dup_line_ratio"]
    assert Counter(map(tuple, rows.select("text", *ratios).collect())) == Counter(expected)
    # Function words are looked up in a set, not compared one by one, and characters are counted in what one pass picks out.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains" not in plan and "translate(coalesce" not in plan


def test_only_texts_with_a_repeated_window_are_sorted(spark):
    repeats = {None: 0, "": 0, "a a a": 0, "a a a a": 4, "a b c d": 0, "a b c a b c": 6, "a b c a b d a b": 0, "a b c a b c a": 7, "a b c x A b c": 0, "x a b c y a b c z": 6}
    rows = quality_rules.measure(spark.createDataFrame([(t,) for t in repeats], "text string"))
    assert {r.text: r.n_repeat_words for r in rows.collect()} == repeats
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN (size(array_distinct(__windows") < plan.index("sort_array")


def test_repeats_equal_brute_force(docs, texts, empty):
    rows = by_id(repeated_text.remove_repeats(docs))
    bodies = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(b[i : i + 200] for b in bodies.values() for i in range(len(b) - 199))
    for k, b in bodies.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        left = bytes(x for x, g in zip(b, gone) if not g)
        assert (rows[k].n_removed, rows[k].kept_sha256) == (sum(gone), hashlib.sha256(left).hexdigest())
    assert repeated_text.remove_repeats(empty).count() == 0


def test_long_texts_are_examined_in_pieces(spark, monkeypatch):
    passage = sentence(random.Random(7), 60).encode()
    size = 3 * repeated_text.PIECE
    long = {0: b"x" * size, 1: passage + b"y" * size + passage, 2: b"", 3: None}
    rows = by_id(repeated_text.remove_repeats(spark.createDataFrame([(k, t and t.decode()) for k, t in long.items()], "doc_id long, text string")))
    assert (rows[0].n_removed, rows[0].n_spans) == (size, 1)
    assert (rows[1].n_removed, rows[1].n_spans) == (len(passage) * 2 + size, 1)
    # Anchors and spans of pieces lead to the same strings as those of a whole text.
    monkeypatch.setattr(repeated_text, "PIECE", 150)
    names = repeated_text.Names()
    rng = random.Random(9)
    body = (sentence(rng, 90) + "z" * 700 + sentence(rng, 90)).encode()
    at, grams, low, high = repeated_text.inspect(body, names)
    assert len(set(at.tolist())) == len(at)
    assert (grams == names.of(names.sums(np.frombuffer(body, np.uint8)), repeated_text.GRAM)[at]).all()
    starts = np.arange(len(body) - 199)
    covered = ((at >= starts[:, None]) & (at <= starts[:, None] + 168)).any(axis=1)
    inside = ((low <= starts[:, None]) & (high >= starts[:, None] + 200)).any(axis=1)
    assert (covered | inside).all()


def test_a_passage_in_many_texts_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_ROWS", 4)
    rng = random.Random(8)
    passage, pair = sentence(rng, 60), sentence(rng, 20)
    # Two texts also share what stands before the passage, and two what follows it.
    texts = {k: f"{sentence(rng, 30)} {pair if k in (3, 31) else k} {passage} {pair if k in (8, 22) else k} {sentence(rng, 30)}" for k in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    test_repeats_equal_brute_force(docs, texts, docs.limit(0))
    marks = spark.createDataFrame([(k, 7, 1) for k in range(400)] + [(0, 9, 2), (1, 9, 2), (2, 9, 3)], "doc long, at long, gram long")
    sizes = {(r.gram, r.block): r["count"] for r in repeated_text._deal(marks).groupBy("gram", "block").count().collect()}
    assert sizes.pop((2, -1)) == 2 and sum(sizes.values()) == 400 and max(sizes.values()) < 20


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, empty, length):
    rows = by_id(near_dedup.near_duplicates(docs, length=length))
    sets, group = {}, {k: k for k in texts}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + length]) for i in range(max(len(w) - length + 1, min(len(w), 1)))}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert {k: r.component_id for k, r in rows.items()} == group
    assert all(rows[k].n_shingles == len(sets[k]) for k in texts)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_at_a_lower_similarity(spark):
    # Each pair of texts shares 20 of its 40 words.
    rows = [(2 * k + side, " ".join(f"w{k}x{i}" for i in range(10 * side, 30 + 10 * side))) for k in range(60) for side in (0, 1)]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), length=1, percent=50))
    assert all(r.component_id == k - k % 2 for k, r in found.items())
    assert near_dedup.banding(80) == (36, 5)


def test_mixing_meets_targets_and_limits(docs, texts, empty):
    rows = by_id(mixing.mix_sources(docs))
    for source in (None, "a", "b", "c"):
        own = [r for r in rows.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK
        assert all(0 <= r.taken <= 3 * r.size and r.size == len(words(texts[r.doc_id])) for r in own)
    assert rows == by_id(mixing.mix_sources(docs.repartition(7)))
    assert mixing.take(docs).columns == docs.columns and mixing.take(empty).count() == 0


def test_tokens_equal_the_library(docs, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    whole, cache = Tokenizer.from_file(file), new_name("test_tokens")
    for _ in range(2):  # the second time from the cache alone
        rows = by_id(token_counts.count_tokens(docs, file, cache))
        assert {k: r.n_tokens for k, r in rows.items()} == {k: len(whole.encode(t or "", add_special_tokens=False).ids) for k, t in texts.items()}
    assert docs.sparkSession.table(cache).count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(empty, file, cache).count() == 0


def test_plain_words_are_counted_by_the_model_alone():
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), "rb") as file:
        data = file.read()
    rng = random.Random(10)
    marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
    # Made-up words with punctuation, among them contractions and a special string.
    made = [core + "".join(rng.choices(marks, k=rng.randint(0, 4))) for core in ["don't", "we'll", "S", "ll", "Word", "naïve", "a1", "", "漢"] for _ in range(60)]
    rng.shuffle(made)
    texts = ["", " ", *(" ".join(made[i : i + 9]) for i in range(0, len(made), 9)), "x end. <|endoftext|> word, stop!!"]
    for special in ([], ["!!"], ["nd."]):
        whole = Tokenizer.from_str(data.decode())
        whole.add_special_tokens(special)
        counter = token_counts.TokenCounter(whole.to_str().encode(), ".json")
        library, sent = counter._count, []
        counter._count = lambda words: sent.extend(words) or library(words)
        assert counter(texts) == [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
        assert (" Word" in sent) == bool(special)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_the_library(docs, texts, empty, name):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, name)
    whole = Tokenizer.from_file(file)
    rows = by_id(bpe_codec.decode(bpe_codec.encode(docs, file), file))
    for k, t in texts.items():
        ids = whole.encode(t or "", add_special_tokens=False).ids
        assert (rows[k].token_ids, rows[k].decoded_text) == (ids, whole.decode(ids, skip_special_tokens=False)), t
    assert bpe_codec.encode(empty, file).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(3)
    speech = {"aa": ["lum", "tor", "vesh"], "bb": ["qui", "zan", "oop"]}
    rows = [(k, " ".join("".join(rng.choices(speech[lang], k=3)) for _ in range(20)), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(known.filter("doc_id < 40"))
    found = by_id(language_id.identify(known.filter("doc_id >= 40"), model))
    assert all(r.lang_pred == r.lang for r in found.values())
    assert by_id(language_id.identify(docs, model))[12 + 6].lang_pred == "und"
    assert language_id.fit(empty) == {} and language_id.identify(docs, {}).filter("lang_pred = 'und'").count() == docs.count()


def test_a_text_in_six_languages_has_six_shares(spark):
    rng = random.Random(9)
    speech = {a * 2: [a + b + c for b, c in ("xo", "ue", "iy")] for a in "bdgkmp"}  # made-up languages
    speak = lambda lang, n: " ".join("".join(rng.choices(speech[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(k, speak(lang, 30), lang) for k in range(20) for lang in speech], "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(0, " ".join(speak(lang, 40) for lang in speech))], "doc_id long, text string")
    shares = language_id.identify(mixed, language_id.fit(known)).first().lang_shares
    assert set(shares) == set(speech) and all(abs(s - 1 / 6) < 0.05 for s in shares.values())


def test_language_shares_equal_one_text_at_a_time(monkeypatch):
    rng = np.random.default_rng(11)
    table = np.log(rng.dirichlet(np.ones(50), 4).T).astype(np.float32)
    size = np.array([0, 1, 7, 0, 60, 200, 2, 0])  # words of each text, of three trigrams each
    first = np.concatenate(([0], np.cumsum(size)))
    grams, words = rng.integers(0, 50, 3 * first[-1]), np.arange(first[-1]) * 3

    def estimate(ll, chosen):
        like, weights = np.exp(ll[:, chosen]), np.full(len(chosen), 1 / len(chosen))
        for _ in range(language_id.STEPS):
            part = like * weights
            weights = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
        return weights, np.log((like * weights).sum(axis=1)).sum()

    expected = np.zeros((len(size), 4))
    for k, n in enumerate(size):
        if n:
            ll = table[grams].astype(float).reshape(-1, 3, 4).sum(axis=1)[first[k] : first[k + 1]]
            order = np.argsort(-estimate(ll, range(4))[0], kind="stable")
            sets = [sorted(order[:m]) for m in range(1, 5)]
            scores = [estimate(ll, s)[1] - (len(s) - 1) / 2 * np.log(n) - len(s) for s in sets]
            chosen = sets[int(np.argmax(scores))]
            expected[k, chosen] = estimate(ll, chosen)[0]
    seen, mixture = [], language_id._mixture
    monkeypatch.setattr(language_id, "_mixture", lambda like, *rest: seen.append(len(like)) or mixture(like, *rest))
    assert np.allclose(language_id.proportions(grams, words, first, table), expected, atol=1e-5)
    # Each set is estimated over its own languages, and the whole one once.
    assert seen == [4, 1, 2, 3]
    assert not language_id.proportions(grams[:0], words[:0], np.zeros(3, int), table).any()


def test_toxic_words_are_learned_and_folded(spark, docs, empty):
    rng = random.Random(4)
    rows = [(k, f"{sentence(rng, 20)} {'grubnik' if k % 4 == 0 else ''} {sentence(rng, 20)}", int(k % 4 == 0)) for k in range(400)]
    known = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id long, text string")
    # Also labels of a null text and of a missing document, a null label, and a second label.
    marks = [(r[0], r[2]) for r in rows] + [(900, 1), (901, 1), (1, None), (0, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    lexicon = toxicity.fit(known, labels)
    assert toxicity.fit(known, labels.filter("false")).weights == {}
    tests = spark.createDataFrame([(0, "ta GRUBN1K mori"), (1, "ta mori"), (2, None), (3, "ta grubnіk")], "doc_id long, text string")
    assert {k: r.predicted for k, r in by_id(toxicity.score(tests, lexicon)).items()} == {0: 1, 1: 0, 2: 0, 3: 1}
    excused = toxicity.Lexicon(lexicon.weights, lexicon.curve, ("grubnik soup",))
    assert toxicity.Matcher(excused)("a grubnik soup")[0] == 0 < toxicity.Matcher(excused)("a grubnik")[0]
    assert toxicity.score(empty, lexicon).count() == 0


def test_a_short_insult_is_learned(spark):
    rng = random.Random(12)
    rows = [(k, f"{sentence(rng, 20)} {'zub' if k % 4 == 0 else ''} {sentence(rng, 20)} 7", int(k % 4 == 0)) for k in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    assert lexicon.weights[" zub "] > 3
    tests = spark.createDataFrame([(0, "ta Z\u00fcb! mori"), (1, "ta zubel 7")], "doc_id long, text string")
    assert {k: r.predicted for k, r in by_id(toxicity.score(tests, lexicon)).items()} == {0: 1, 1: 0}


def test_language_model_counts_and_prefers_known_text(spark, docs, texts, empty):
    rows = by_id(pitman_yor.score_texts(docs.selectExpr("*", "doc_id % 5 <> 1 AS training"), "training"))
    counts = Counter(w for k, t in texts.items() if k % 5 != 1 for w in [*(t or "").encode().lower().split(), None])
    for k, t in texts.items():
        own = [*(t or "").encode().lower().split(), None]
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), sum(counts.values()))
    fresh = spark.createDataFrame([(0, "tarimo el", True), (1, "tarimo", False), (2, "zzxqkv", False)], "doc_id long, text string, training boolean")
    scores = by_id(pitman_yor.score_texts(fresh, "training"))
    assert scores[1].score > scores[2].score
    assert pitman_yor.score_texts(empty.selectExpr("*", "true AS training"), "training").count() == 0


@pytest.mark.parametrize("common", [pitman_yor.COMMON, 1])  # with 1, no word counts as frequent
def test_language_model_uses_the_word_before(spark, monkeypatch, common):
    monkeypatch.setattr(pitman_yor, "COMMON", common)
    rng = random.Random(6)
    follows = {"ta": "ri", "ri": "mo", "mo": "el", "el": "ta"}

    def chain():
        found = [rng.choice(list(follows))]
        for _ in range(40):
            found.append(follows[found[-1]] if rng.random() < 0.8 else rng.choice(list(follows)))
        return " ".join(found)

    rows = [(k, chain(), k % 4 != 0) for k in range(80)] + [(100, "ta ri mo el ta ri mo", False), (101, "ta ta mo mo el ri ri", False)]
    scores = by_id(pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "training"))
    assert scores[100].score > scores[101].score + 2
    assert all(scores[k].score > scores[k].base_score for k in range(0, 80, 4))


def test_word_probabilities_after_each_context_add_up():
    n, context = np.array([3, 1, 4, 0, 2, 2]), np.array([0, 1, 1, 1, 2, 2])
    tables = word_pairs.sample_tables(n, context, np.full(6, 0.3), np.ones(3))
    assert tables.shape == (len(word_pairs.SAMPLES), 6) and (tables <= n).all() and (tables[:, n > 0] >= 1).all()
    everyone, opened = np.bincount(context, weights=n), np.bincount(context, weights=tables.mean(axis=0))
    kept = np.bincount(context, weights=n - word_pairs.PAIR_DISCOUNT * tables.mean(axis=0))
    assert np.allclose(kept + word_pairs.STRENGTH + word_pairs.PAIR_DISCOUNT * opened, word_pairs.STRENGTH + everyone)


def test_frequent_words_and_pairs_score_alike_when_dealt_over_parts(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(k, " ".join(["ta ta mo"] * 30 + [sentence(rng, 20)]), k % 5 != 1) for k in range(60)]
    rows += [(60, None, True), (61, "q" * 5000, False), (61, "ta " * 5000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    whole = sorted(pitman_yor.score_texts(table, "training").collect())
    for module in (word_pairs, pitman_yor):
        monkeypatch.setattr(module, "OFTEN", 200)
    monkeypatch.setattr(pitman_yor, "PART", 500)
    dealt = sorted(pitman_yor.score_texts(table, "training").collect())
    counts = Counter(w for _, t, known in rows if known for w in [*words(t), None])
    expected = []
    for k, t, _ in rows:
        own = [*words(t), None]
        bases = [np.log10((counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))) for w in own]
        expected.append((k, len(own), sum(counts[w] > 0 for w in own), sum(counts.values()), sum(bases)))
    for a, b, c in zip(whole, dealt, sorted(expected)):
        assert a[:4] == b[:4] == c[:4]
        assert np.isclose(a.base_score, c[4]) and np.isclose(b.base_score, c[4])
        assert np.isfinite(a.score) and np.isclose(a.score, b.score, rtol=0.03)
