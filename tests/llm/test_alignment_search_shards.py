"""Token alignment, ranked search and sharding against plain restatements on small texts, all made up."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from quarry.llm.lexical_search import ranked_search
from quarry.llm.sharding import balanced_bins, best_fit_decreasing, shard_slots, with_shard, write_shards
from quarry.llm.token_alignment import BYTE_FILE, PIECE_FILE, token_alignment

# Extra columns carry the names that the operators use themselves.
DOCS = "doc_id bigint, text string, pair string, shard string, terms string"
LONG = "weit länger als ein Stück " * 50_000  # above a million characters
TEXTS = [
    (1, "The quick brown fox, naïve café"), (2, "The quick brown fox, naïve café"), (2, "The quick brown fox, naïve café"),
    (3, None), (4, ""), (None, "a  b\n\tc \x1c d"), (5, "ends in a space "), (6, "日本語 テキスト 😀"), (7, "a ▁ mark"),
    (8, "</s> <0x41> <|endoftext|> fox fox FOX"), (9, " "), (10, LONG)]


def table(spark, rows):
    return spark.createDataFrame([(*row, "p", "s", "t") for row in rows], DOCS)


def plain_alignment(texts):
    folder = Path(os.environ["TOKENIZER_DIR"])
    a = tokenizers.Tokenizer.from_file(str(folder / BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=str(folder / PIECE_FILE))
    rows = []
    for doc_id, text in texts:
        whole = (" " + (text or "")).encode()
        encoded = a.encode(whole.decode(), add_special_tokens=False)
        pieces = b.encode(text or "", out_type=str)
        piece_bytes = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        rows.append((doc_id, text, whole, encoded.ids, b.encode(text or ""), piece_bytes))
    return a, rows


def test_alignment_matches_all_overlapping_tokens(spark):
    a, rows = plain_alignment([row for row in TEXTS if row[1] != LONG])
    character = {chr(v): v for v in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    character |= {chr(256 + k): v for k, v in enumerate(v for v in range(256) if chr(v) not in character)}
    linked, held = [], Counter()
    for doc_id, text, whole, ids_a, ids_b, bytes_b in rows:
        sizes_a = [len(bytes(character[c] for c in a.id_to_token(k))) for k in ids_a]
        if not text or b"".join(bytes_b) != whole:
            linked.append((doc_id, [], [], []))
            continue
        spans = []
        for sizes in (sizes_a, map(len, bytes_b)):
            at, found = 0, []
            for size in sizes:
                found.append((at, at + size))
                at += size
            spans.append(found)
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(k) for k, (s, _) in zip(ids, span) if start <= s < cut)
                                   for ids, span in ((ids_a, spans[0]), (ids_b, spans[1]))))
            start = cut
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        held.update(set(pairs))
        linked.append((doc_id, pairs, [len(ids_a), len(ids_b)], groups))
    best = defaultdict(int)
    for (first, _), count in held.items():
        best[first] = max(best[first], count)
    expected = [
        (doc_id or -1, *(sizes or [0, 0]), len(groups), len(pairs), sum(held[p] == best[p[0]] for p in pairs),
         sum(held[p] for p in pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if pairs else "")
        for doc_id, pairs, sizes, groups in linked]
    found = token_alignment(table(spark, [row for row in TEXTS if row[1] != LONG]), *models())
    assert sorted((r.doc_id or -1, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
                  for r in found.collect()) == sorted(expected)
    assert any(e[3] < min(e[1], e[2]) for e in expected)  # some groups are irregular


def models():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / BYTE_FILE).read_bytes(), (folder / PIECE_FILE).read_bytes()


def test_alignment_of_a_very_long_text_and_of_no_text(spark):
    _, rows = plain_alignment([(10, LONG)])
    row = token_alignment(table(spark, [(10, LONG)]), *models()).first()
    assert (row.n_a, row.n_b) == (len(rows[0][3]), len(rows[0][4]))
    assert row.n_links == row.n_a + row.n_b - row.n_groups == row.n_best == row.count_sum
    assert token_alignment(table(spark, []), *models()).count() == 0


def plain_search(docs, items, k):
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    texts, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    found = []
    for item_id, query in wanted.items():
        scores = []
        for doc_id, c in counts:
            part = 50 + (50 * c.total() * texts) // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[t] + 1)))
                        * ((10**9 * c[t]) // (1000 * c[t] + 20 * part)) for t in query if t in c)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id or -1, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_ranks_like_scoring_every_document(spark):
    words = ["fox", "Fox", "été", "x1", "quick", "brown", "the", "naïve", "日本", "of"]
    docs = [(k % 290, " ".join(words[(k * j) % (2 + k % 9)] for j in range(k % 37)) + "!") for k in range(300)]  # ids repeat
    docs += TEXTS
    items = [(1, "the FOX, the fox"), (2, "été of x1"), (2, "brown"), (3, None), (None, "quick 日本"), (4, "unseen"), (5, "?!")]
    found = ranked_search(table(spark, docs), spark.createDataFrame(
        [(*item, "r") for item in items], "item_id int, text string, rank string"), k=20)
    assert sorted((r.item_id or -1, r.rank, r.doc_id or 0, r.score) for r in found.collect()) == plain_search(docs, items, 20)


@pytest.mark.parametrize("docs, items", [([], [(1, "fox")]), (TEXTS, []), ([(1, None)], [(1, "fox")])])
def test_search_without_documents_or_items_is_empty(spark, docs, items):
    assert ranked_search(table(spark, docs), spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)
    sizes = sorted((zlib.crc32(str(k).encode()) % 97 + 1 for k in range(400)), reverse=True)
    room, expected = [], []
    for size in sizes:
        fitting = [(left, k) for k, left in enumerate(room) if left >= size]
        if not fitting:
            room.append(150)
        k = min(fitting)[1] if fitting else len(room) - 1
        room[k] -= size
        expected.append(k)
    assert best_fit_decreasing(sizes, 150) == (expected, len(room))
    assert balanced_bins([100, 3, 2, 1], 3) == [0, 1, 2, 2]
    assert balanced_bins([], 3) == []


def test_shards_are_even_whole_and_gapless(spark, tmp_path):
    docs = [(k, "copy" if k % 3 == 0 else f"{k} " * (k % 23)) for k in range(3000)] + TEXTS + [(None, None)] * 5
    rows = shard_slots(table(spark, docs), 4).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (doc_id or 0, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for doc_id, text in docs)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(r.slot for r in members) == list(range(len(members))) for members in shards.values())
    assert len({r.shard for r in rows if r.text_crc32 == zlib.crc32(b"copy")}) == 1
    sums = sorted(sum(r.size for r in members) for members in shards.values())
    assert sums[-1] > 1_000_000 and sums[2] - sums[0] <= 40  # the long text fills a shard, the others are even
    placed = with_shard(table(spark, docs), 4)
    assert placed.columns == ["doc_id", "text", "pair", "terms", "shard"] and placed.count() == len(docs)
    write_shards(table(spark, docs), 4, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4
    assert shard_slots(table(spark, []), 4).count() == 0
