"""Near duplicates, repeated passages and benchmark items against brute force."""

import hashlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest

from seatlake.llm import decontamination, linking, neardup, repeats
from tests.conftest import data_dir
from tests.llm.conftest import passage


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    # A chain of variants, each a few words from the next, so that its ends are linked only through the middle.
    words = passage(5, 200).split()
    texts = [" ".join(["new"] * i + words[i:]) for i in range(0, 60, 4)] + [passage(i) for i in range(20)] + ["two words", "Two  WORDS", "", None]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = {100 - i: shingles(t) for i, t in enumerate(texts)}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.link_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), least[i], i == least[i]) for i in sets}


def test_the_share_decides_what_counts_as_a_copy(spark):
    # Each text and its copy have 80 to 85 percent of their shingles in common.
    random, rows = np.random.default_rng(3), []
    for i in range(40):
        words = [f"w{n}" for n in random.integers(0, 1 << 30, 200)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: 179 + i % 4] + [f"new{n}" for n in range(21 - i % 4)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(0.8 <= len(a & b) / len(a | b) < 0.85 for a, b in zip(*[[shingles(t) for _, t in rows[k::2]] for k in (0, 1)]))
    assert neardup.drop_near_duplicates(docs).count() == 80
    assert {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()} == set(range(0, 80, 2))


def test_tables_of_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, passage(i // 2)) for i in range(40)], "doc_id long, text string")
    for found in (neardup.link_near_duplicates(docs), neardup.drop_near_duplicates(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 4)
    docs = spark.createDataFrame([(i, passage(5, 200) + f" tail{i}") for i in range(30)], "doc_id long, text string")
    assert {r.component_id for r in neardup.link_near_duplicates(docs).collect()} == {0}


def test_odd_sketches_estimate_similarity():
    random = np.random.default_rng(1)
    base = random.integers(0, 1 << 63, 2000, dtype=np.uint64)
    for share in (0.8, 0.9, 1.0):
        same = int(2000 * 2 * share / (1 + share))
        other = np.concatenate([base[:same], random.integers(0, 1 << 63, 2000 - same, dtype=np.uint64)])
        one, two = neardup.odd_sketches(np.stack([neardup.min_hashes(base), neardup.min_hashes(other)]))
        assert neardup.similarity(one, two[None])[0] == pytest.approx(share, abs=0.1)


def test_one_row_of_each_group_stays(spark, odd_docs):
    kept = neardup.drop_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 8, 9]
    assert neardup.drop_near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeats_match_every_string(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").where("doc_id < 300")
    rows, first = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()], {}
    for doc_id, text in sorted(rows):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc_id)
    expected = []
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc_id, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.repeat_digest(docs).collect())) == sorted(expected)


def test_repeats_of_odd_rows(spark, odd_docs):
    got = {r.doc_id: r for r in repeats.remove_repeats(odd_docs).collect()}
    assert got[1].n_removed == got[None].n_removed == got[3].n_bytes == 0
    assert got[2].kept_text == b"" and got[2].n_spans == 1
    assert got[7].kept_text == b" end"[-len(got[7].kept_text):] and got[7].n_removed >= len(passage(1))
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_reordered_items_are_found(spark, odd_docs):
    sentences = [passage(i, 12) for i in range(30, 34)]
    items = spark.createDataFrame([(1, ". ".join(sentences)), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    texts = [passage(8) + " " + "! ".join(reversed(sentences)), passage(8) + sentences[0], passage(9), None, "A SHORT, item here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contaminated(docs, items).collect()} == {(0, 1), (4, 2)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 2, 3}
    assert decontamination.find_contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.drop_contaminated(odd_docs, items).count() == odd_docs.count()


def test_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, passage(30, 12)), (None, None), (7, passage(31, 12))], "item_id long, text string")
    docs = spark.createDataFrame([(0, passage(8) + " " + passage(30, 12)), (1, passage(31, 12)), (2, passage(9))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contaminated(docs, items).collect()} == {(0, None), (1, 7)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [2]


def test_tiles_take_the_longest_run_first():
    text, item = np.array([1, 2, 3, 9, 1, 2, 3, 4], np.uint64), np.array([1, 2, 3, 4, 7, 1, 2, 3], np.uint64)
    assert decontamination.tile(text, item, 3) == (7, 4)


def greedy_tiles(text, item, least):
    """Words covered and longest tile, trying every length down from the shorter sequence."""
    free_text, free_item, longest = [True] * len(text), [True] * len(item), 0
    for length in range(min(len(text), len(item)), least - 1, -1):
        for j in range(len(item) - length + 1):
            for i in range(len(text) - length + 1):
                if item[j : j + length] == text[i : i + length] and all(free_item[j : j + length]) and all(free_text[i : i + length]):
                    free_text[i : i + length] = free_item[j : j + length] = [False] * length
                    longest = max(longest, length)
    return free_item.count(False), longest


def test_tiles_match_a_search_of_all_lengths():
    random = np.random.default_rng(9)
    for _ in range(60):
        text, item = (random.integers(1, 4, random.integers(1, 40)).astype(np.uint64) for _ in range(2))
        assert decontamination.tile(text, item, 3) == greedy_tiles(text.tolist(), item.tolist(), 3)


def test_long_texts_have_the_same_anchors_in_pieces(monkeypatch):
    random = np.random.default_rng(6)
    texts = [bytes(random.integers(97, 101, size, dtype=np.uint8)) for size in (700, 0, 49, 50, 1234)]
    batch = pa.record_batch({"text": pa.array(texts, pa.binary()), "text_key": pa.array(range(5), pa.int64())})

    def anchors():
        rows = [row for found in repeats._emit_runs(iter([batch])) for row in found.to_pylist()]
        return sorted((row["text_key"], row["first"] + i, row["anchor"]) for row in rows for i in range(row["count"]))

    whole = anchors()
    monkeypatch.setattr(repeats, "PIECE", 90)
    assert anchors() == whole and len(whole) == sum(max(len(text) - 49, 0) for text in texts)


def test_a_common_passage_is_not_decided_in_one_task():
    anchors, keys = np.array([7, 5, 7, 7, 9, 7, 9, 9], np.uint64), np.array([1, 1, 2, 2, 3, 3, 3, 3])
    # Texts 1 and 3 show that anchor 7 is shared; 9 is in one text only, so all of its places stay together.
    assert repeats.settled(anchors, keys).tolist() == [False, False, True, True, False, False, False, False]
    batch = pa.record_batch({"text_key": pa.array(range(500)), "text": pa.array([f"{i} {passage(3)} {i}".encode() for i in range(500)])})
    rows = pa.Table.from_batches(repeats._emit_runs(iter([batch]))).to_pandas()
    assert rows.groupby("anchor").size().max() == 500
    assert rows[rows["apart"].isna()].groupby("anchor").size().max() == 2
