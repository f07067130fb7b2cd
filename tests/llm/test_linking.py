"""Fingerprint links and components against all pairs, odd rows included."""

import re

import numpy as np
import pytest
import xxhash
from pyspark import TaskContext

from seatlake.llm import linking, simhash
from tests.llm.conftest import passage


def least_reached(links, nodes):
    least = {node: node for node in nodes}
    while True:
        before = dict(least)
        for one, two in links:
            least[one] = least[two] = min(least[one], least[two])
        if least == before:
            return least


def shingle_votes(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "two  WORDS", "\tÉcole d'été Ünd so\x0bweiter und so weiter", passage(3), "a b c " * 50])
def test_fingerprint_counts_the_bits_of_all_shingles(text, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert simhash.fingerprint(text and text.encode()) == shingle_votes(text)


@pytest.mark.parametrize("block, task", [(1000, 2_000_000), (6, 20)])
def test_links_match_all_pairs(spark, monkeypatch, block, task):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block)
    monkeypatch.setattr(linking, "TASK_LINKS", task)
    random = np.random.default_rng(7)
    prints = set(random.integers(0, 1 << 63, 200, dtype=np.uint64).tolist())
    for start in list(prints)[:60]:
        # Walks of up to four steps of one to four bits, so that some links are missing and some ends meet only through others.
        for _ in range(random.integers(0, 5)):
            start ^= sum(1 << int(bit) for bit in random.choice(64, random.integers(1, 5), replace=False))
            prints.add(start)
    prints |= {sum(1 << int(bit) for bit in random.choice(64, 2, replace=False)) for _ in range(40)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    expected = least_reached(links, {node for link in links for node in link})
    got = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    assert sorted(tuple(row) for row in got.collect()) == sorted(expected.items())


@pytest.mark.parametrize("task", [3, 2_000_000])
def test_components_of_long_chains(spark, monkeypatch, task):
    monkeypatch.setattr(linking, "TASK_LINKS", task)
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(20)] + [(7, 7), (200, 201), (201, 200), (300, 300)]
    got = linking.components(spark.createDataFrame(links, "node long, hub long").repartition(4))
    assert sorted(tuple(row) for row in got.collect()) == sorted(least_reached(links[:-1], {n for link in links[:-1] for n in link}).items())


def test_groups_of_odd_documents(spark, odd_docs):
    rows = [tuple(row) for row in simhash.simhash_groups(odd_docs).collect()]
    texts = [(row.doc_id, row.text) for row in odd_docs.collect()]
    prints = {text: shingle_votes(text) for _, text in texts}
    links = [(a, b) for a in prints.values() for b in prints.values() if (a ^ b).bit_count() <= 3]
    least = least_reached(links, set(prints.values()))
    ids = {}
    for doc_id, text in texts:
        if doc_id is not None:
            ids[least[prints[text]]] = min(doc_id, ids.get(least[prints[text]], doc_id))
    expected = [(doc_id, f"{prints[text]:016x}", ids.get(least[prints[text]])) for doc_id, text in texts]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert simhash.simhash_groups(odd_docs.limit(0)).collect() == []


def test_cells_of_one_group_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 50)
    rows = spark.range(500).selectExpr("id AS doc_id", "1L AS band")
    cells = linking.block_cells(rows, "band", "doc_id").groupBy("cell").applyInPandas(
        lambda group: group.assign(task=TaskContext.get().partitionId(), others=len(group))[["task", "cell", "others"]].head(1), "task int, cell long, others int"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = cells.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == 55 and len({row.task for row in found}) > 1 and max(row.others for row in found) < 200
