from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from millrace.llm import sketches
from millrace.llm.arrow_text import utf8

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str) -> set:
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def sketch(text: str) -> np.ndarray:
    return sketches.sketch_texts(*utf8(pa.array([text])))[0]


def test_each_row_is_compared_with_its_edit_and_the_next_row(odd_docs, monkeypatch):
    monkeypatch.setattr("millrace.llm.neighbours.ROWS_PER_RANGE", 4)
    rows = {r["doc_id"]: r for r in sketches.compare_with_edits(odd_docs).collect()}
    order = odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert len(order) == odd_docs.count() == sketches.compare_with_edits(odd_docs).count()
    for row, after in zip(order, order[1:] + order[:1]):
        if row["doc_id"] == after["doc_id"] or row["doc_id"] == 8:
            continue
        found, half = rows[row["doc_id"]], len(row["text"]) // 2
        edited = row["text"][:len(row["text"]) - half] + after["text"][:half]
        assert found["edited"] == edited and found["n_chars"] == len(row["text"])
        for other, near in ((edited, found["near_edited"]), (after["text"], found["near_next"])):
            a, b = shingle_set(row["text"]), shingle_set(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.12


def test_estimates_follow_the_sets():
    words = [f"w{i}" for i in range(9000)]
    a, b = sketch(" ".join(words[:6000])), sketch(" ".join(words[3000:]))
    assert abs(sketches.resemblance(a, b) - 1 / 3) < 0.1
    assert abs(sketches.containment(a, b) - 1 / 2) < 0.12
    assert abs(sketches.distinct_shingles(a) / 5996 - 1) < 0.2
    assert (sketches.from_text(sketches.to_text(a)) == a).all()


def test_merged_fingerprint_is_that_of_all_texts(odd_docs):
    prints = sketches.fingerprint_documents(odd_docs.where("doc_id < 8")).withColumn("part", F.col("doc_id") % 2)
    merged = {r["part"]: r["fingerprint"] for r in sketches.merge_fingerprints(prints, ["part"]).collect()}
    for part in (0, 1):
        own = [sketches.from_text(r["fingerprint"]) for r in prints.where(F.col("part") == part).collect()]
        assert (sketches.from_text(merged[part]) == np.unique(np.concatenate(own))[:sketches.SKETCH_SIZE]).all()
    assert sketches.merge_fingerprints(prints, []).count() == 1


def test_no_documents(no_docs):
    assert sketches.compare_with_edits(no_docs).count() == 0
