"""Near-duplicate and repeated-passage operators against brute force on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import embeddings
from quarry.llm.components import connected_components
from quarry.llm.embeddings import embedding_groups
from quarry.llm.repeated_bytes import without_repeated_bytes
from quarry.llm.repeated_words import without_repeated_words
from quarry.llm.simhash import fingerprint, one_of_each_group, simhash_groups

DOCS = "doc_id bigint, text string, tag int, fingerprint int"  # the last two only get in the way


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{k}é" if k % 9 == 0 else f"w{k}" for k in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(12)]
    texts += [f"{a}  {passage}\n{b}" for a, b in zip(texts[:4], texts[4:8])] + [passage, passage, texts[0]]
    texts += ["a" * 700, "ab " * 300, "", None, "one", "one two", " \n\t "]
    rows = [(k, text, 1, 1) for k, text in enumerate(texts)]
    return rows + [rows[12], (None, texts[1], 1, 1), (None, None, 1, 1)]


def roots(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(k, k + 1) for k in range(300, 340)] + [(5, 5), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == roots({n for pair in real for n in pair}, real)


def test_simhash_groups_match_brute_force(spark):
    rows = made_up_texts()
    base = [w for r in rows[:12] for w in r[1].split()] * 3
    rows += [(100 + k, " ".join(base[:-1 - k]), 1, 1) for k in range(30)]
    found = simhash_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r[0]: fingerprint((r[1] or "").encode(), 3) & (1 << 64) - 1 for r in rows if r[0] is not None}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert len(found) == len(rows)
    named = [r for r in found if r.doc_id is not None]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in named} == {
        k: (f"{prints[k]:016x}", root) for k, root in roots(prints, linked).items()}


def test_one_of_each_group_keeps_columns_and_first_ids(spark):
    docs = spark.createDataFrame([(3, "x y z", "s"), (1, "x y z", "s"), (1, "x y z", "s"), (2, "p q r", "s")], "doc_id bigint, text string, source string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


@pytest.mark.parametrize("width", [14, 20])
def test_repeated_words_match_brute_force(spark, width):
    rows = made_up_texts()
    seen, expected = set(), Counter()
    order = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    results = {}
    for row in order:
        words = (row[1] or "").encode().split()
        gone = set()
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            gone |= set(range(k, k + width)) if window in seen else set()
            seen.add(window)
        results[row] = (row[0], len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    expected = Counter(results[row] for row in rows)
    assert Counter(map(tuple, without_repeated_words(spark.createDataFrame(rows, DOCS), width).collect())) == expected


@pytest.mark.parametrize("width", [60, 400])
def test_repeated_bytes_match_brute_force(spark, width):
    rows = made_up_texts()
    texts = {row: (row[1] or "").encode() for row in rows}
    counts = Counter(t[k:k + width] for t in texts.values() for k in range(len(t) - width + 1))
    expected = Counter()
    for row in rows:
        text = texts[row]
        gone = {k for s in range(len(text) - width + 1) if counts[text[s:s + width]] > 1 for k in range(s, s + width)}
        spans = sum(k - 1 not in gone for k in gone)
        expected[row[0], len(text), len(gone), spans, bytes(b for k, b in enumerate(text) if k not in gone)] += 1
    found = without_repeated_bytes(spark.createDataFrame(rows, DOCS), width).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(k, [float(x) for x in centres[k % 40] + rng.normal(scale=0.04, size=16)], k % 2) for k in range(400)]
    rows += [(500 + k, rows[0][1], 0) for k in range(50)] + [(600, [2 * x for x in rows[1][1]], 1)]
    odd = [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1), (704, rows[0][1], None), (705, [1.0], 1)]
    found = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(same, False)
    assert [found[r[0]].n_links for r in rows] == same.sum(axis=1).tolist()
    ids = [r[0] for r in rows]
    assert {k: found[k].component_id for k in ids} == roots(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(same)) if a < b])
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_close_vectors_are_all_linked_beyond_the_size_of_a_shard(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 20)
    rng = np.random.default_rng(5)
    close = rng.normal(size=16) + rng.normal(scale=0.02, size=(900, 16))
    rows = [(k, [float(x) for x in v], 0) for k, v in enumerate(np.concatenate((close, rng.normal(size=(300, 16)))))]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    unit = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))
    assert {r.component_id for r in found if r.vec_id < 900} == {0}


def test_recall_tells_of_links_missed_in_a_rare_group_with_a_hot_vector(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate((rng.normal(size=(4000, 32)), rng.normal(size=32) + rng.normal(scale=0.01, size=(3, 32))))
    rows = [(0, 32, k, 10**6 if k == 4000 else 1, [float(x) for x in v]) for k, v in enumerate(vectors)]
    distinct = spark.createDataFrame(rows, "label int, size int, node bigint, copies bigint, embedding array<float>")
    links = {4000: 1, 4001: 10**6, 4002: 10**6}  # one of two partners each
    found = spark.createDataFrame([(k, links.get(k, 0), int(k in links)) for k in range(4003)], "node bigint, links bigint, partners bigint")
    assert embeddings._recall(distinct, found, 0.98) == 0.5


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    for result in (simhash_groups(docs), without_repeated_words(docs), without_repeated_bytes(docs), embedding_groups(vectors)):
        assert result.count() == 0
