from __future__ import annotations

import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from millrace.llm import simhash
from millrace.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text: str) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_groups_equal_those_of_all_pairs(odd_docs):
    docs = odd_docs.where("doc_id is not null")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    assert {k: r["fingerprint"] % 2**64 for k, r in found.items()} == prints
    assert {k: r["component_id"] for k, r in found.items()} == plain_groups(prints, simhash.MAX_BITS)


def test_every_close_pair_meets_in_a_table():
    masks, rng = [m % 2**64 for m in simhash.covering_masks()], random.Random(1)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(difference & m == 0 for m in masks)


def test_links_join_dense_groups(spark):
    rng, values = random.Random(4), set()
    for _ in range(4):
        value = rng.getrandbits(64)
        for _ in range(60):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
    values = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected(links).collect()}
    expected = plain_groups({v: v % 2**64 for v in values}, simhash.MAX_BITS)
    assert {v: found.get(v, v) for v in values} == expected


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.one_of_each(odd_docs)
    groups = simhash.near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == groups.select("component_id").distinct().count()
    assert simhash.near_duplicates(kept).groupBy("component_id").count().where("count > 1").isEmpty()


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.one_of_each(no_docs).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert connected(links).groupBy("component").count().collect() == [(0, 200)]
