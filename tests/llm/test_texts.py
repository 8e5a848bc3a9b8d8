"""Decontamination, secret scan, source mixing, chat formatting, classifiers and the pipeline on
small texts.  All texts, chat turns and credentials here are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.chat import chat_examples, conversation_digests, read_turns
from quarry.llm.decontamination import benchmark_overlap, without_overlap
from quarry.llm.language import learned_language, predicted_language
from quarry.llm.mixing import mixed_sources
from quarry.llm.secrets import secret_spans, without_secrets
from quarry.llm.toxicity import fit_toxicity, learned_toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ACCESS_KEY = "AKIA" + "ABCD1234" * 2  # made up
MIXED_KEY = "aB3" * 13  # made up


def test_overlap_with_short_items_repeats_and_letter_case(spark):
    item = " ".join(f"term{k}" for k in range(14))
    docs = spark.createDataFrame(
        [(1, f"x, {item.upper()}! y"), (1, f"x, {item.upper()}! y"), (2, "Été en mai"), (3, "été en mai, ÉTÉ"), (4, None), (None, ""), (5, item[:52])],
        "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, item), (9, "été EN"), (None, "?!"), (10, None)], "item_id int, text string")
    found = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, items).collect()))
    assert found == [(0, 0, 0, []), (1, 16, 14, ["7", "8"]), (1, 16, 14, ["7", "8"]), (2, 3, 0, []), (3, 4, 2, ["9"]), (4, 0, 0, []), (5, 9, 0, [])]
    assert sorted(r.doc_id or 0 for r in without_overlap(docs, items).collect()) == [0, 2, 4, 5]


def plain_overlap(text, items, width):
    """Words, hit words and items of one text, by comparing every window with every item."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    here, hit, found = words(text), set(), set()
    for item, told in items:
        own = words(told)
        size = min(width, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for at in range(len(here) - size + 1):
            if tuple(here[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return len(here), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 3000])
def test_overlap_equals_comparing_all_windows(spark, broadcast_bytes):
    draw = random.Random(5)
    items = [(k, " ".join(draw.choice("abcÄß") for _ in range(size))) for k, size in enumerate([3, 4, 5, 6, 9, 30, 0])]
    texts = [draw.choice(["", "!? "]) + draw.choice([" ", ", ", "\n"]).join(draw.choice("abCÄßß") for _ in range(n))
             for n in [0, 1, 4, 255, 256, 257, 259, 260, 261, 512, 513, 1500]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("row", F.lit("clash")).withColumn("words", F.lit(1))
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id int, text string"), 5, broadcast_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {k: plain_overlap(t, items, 5) for k, t in enumerate(texts)}


def test_overlap_in_a_text_of_millions_of_characters(spark):
    item = "one two three four five six seven eight nine ten"
    words = ["filler"] * 700_000
    for at in (250, 123_456, 699_990):
        words[at:at + 10] = item.split()
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    found = benchmark_overlap(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).first()
    assert (found.n_words, found.n_hit) == (700_000, 30)


def test_weak_secrets_count_only_beside_their_complement(spark):
    far = " word" * 200
    texts = {1: f"key {ACCESS_KEY} then {MIXED_KEY} at https://example.org/v1", 2: f"only {MIXED_KEY}", 3: f"{ACCESS_KEY}{far} {MIXED_KEY}",
             4: "secret: token = abcdef1", 5: "password='hünter' token: abcdef", 6: None, 7: "", 8: "0123456789abcdef" * 2}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in secret_spans(docs).collect()}
    assert found == {
        1: [("access", ACCESS_KEY), ("key", MIXED_KEY), ("endpoint", "https://example.org/v1")], 2: [], 3: [("access", ACCESS_KEY)],
        4: [], 5: [("assign", "token: abcdef")], 6: [], 7: [], 8: [("hex", texts[8])]}
    masked = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    assert masked[1] == "key [secret] then [secret] at [secret]" and masked[5] == "password='hünter' [secret]" and masked[2] == texts[2]


def test_mix_meets_its_targets(spark):
    rows = [(k, "word " * (k % 7), None if k % 50 == 0 else "abcd"[k % 4] if k % 3 else "a") for k in range(3000)]
    docs = spark.createDataFrame(rows + rows[:5] + [(None, None, "e")], "doc_id bigint, text string, source string").withColumn("size", F.lit("clash"))
    found = mixed_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixed_sources(docs.repartition(3)).collect()))
    sources = defaultdict(lambda: [0, 0, 0.0, 0])
    for r in found:
        assert r.taken % max(1, r["size"]) == 0 and r.taken <= 3 * r["size"]
        s = sources[r.source]
        s[0], s[1], s[2], s[3] = s[0] + r["size"], r.source_size, r.target, s[3] + r.taken
    assert all(size == told and abs(taken - target) <= 6 and target <= 3 * size + 1e-6 for size, told, target, taken in sources.values())
    assert sum(s[2] for s in sources.values()) == pytest.approx(sum(s[0] for s in sources.values()))


def test_chat_examples_read_back(spark):
    turns = [(1, 0, "user", "a <|im_end|>\\ ["), (1, 1, "assistant", "[INST]\\<"), (1, 2, "user", None), (1, 3, "assistant", "b\n"),
             (1, 4, "user", "last"), (2, None, None, "<|im_start|>"), (None, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    examples = chat_examples(table).withColumn("turns", read_turns(F.col("formatted"))).where("conv_id = 1").orderBy("example").collect()
    assert [len(e.turns) for e in examples] == [2, 4, 5]
    assert [tuple(t) for t in examples[-1].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    under_loss = [e.formatted[e.loss_start:e.loss_start + e.loss_chars] for e in examples]
    assert [re.sub(r"([<\[\\])\\", r"\1", t) for t in under_loss] == ["[INST]\\<", "b\n", ""]
    assert not any("[INST]" in e.formatted for e in examples)
    assert {r.conv_id: r.n_turns for r in conversation_digests(table).collect()} == {1: 5, 2: 1, None: 1}


def test_swapped_identity_terms_lower_false_alarms(spark):
    rows = [(f"muslim neighbours {w} awful" if k % 4 else f"friends {w} awful", 1) for k, w in enumerate(["idiot", "scum"] * 40)]
    rows += [(f"calm {w} day", 0) for w in ["river", "garden"] * 40]
    table = spark.createDataFrame(rows, "text string, toxic int")
    neutral = "a muslim family"
    fair, plain = fit_toxicity(table, fairness=20.0), fit_toxicity(table, fairness=0.0)
    assert fair.score(neutral) < plain.score(neutral) and abs(fair.score(neutral) - fair.score("a christian family")) < 0.1
    assert fair.score("you idiot, awful") > 0.5 > fair.score("calm garden")


def test_classifiers_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, None)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert learned_toxicity(docs, labels).score("text") < 0.01
    assert [r.lang_pred for r in docs.select(predicted_language("text", learned_language(docs)).alias("p")).select("p.*").collect()] == ["und", "und"]


def test_language_of_held_out_texts(spark):
    words = {"en": ["the", "which", "thing", "with"], "de": ["der", "nicht", "schön", "und"], "es": ["que", "los", "año", "llama"]}
    rows = [(k, " ".join(words[lang][(k * 7 + j * j) % 4] for j in range(20 + k % 60)), lang) for k in range(400) for lang in [list(words)[k % 3]]]
    docs = spark.createDataFrame(rows + [(900, "12 !!", "en"), (901, None, "de"), (902, "½ ² ③", "es"), (903, "", "en")], "doc_id bigint, text string, lang string")
    found = docs.select("doc_id", "lang", predicted_language("text", learned_language(docs)).alias("p")).select("doc_id", "lang", "p.*").collect()
    assert sum(r.lang == r.lang_pred for r in found if r.doc_id < 900) > 390
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 900] == [("und", 0.0)] * 4


@pytest.mark.parametrize("count", [0, 60])
def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path, count):
    rows = [(k, " ".join(f"w{k * j % 97}x{k}" for j in range(1, 40)), "en", f"s{k % 3}", 1) for k in range(count)]
    rows += [(None, None, None, None, None), (1000, "", "en", "s0", 0), (1001, rows[3][1], "en", "s1", 1)] if rows else []
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(count)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, rows[5][1])] if rows else [], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id for r in docs.collect()}
    assert not rows or set(range(count)) - kept == {5} and 1001 not in kept
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() > 0) == bool(rows)
