"""Resampled documents against a plain computation over all texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from millrace.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text: str | None, runs: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


def plain(docs: list[tuple], target: list[str], runs: int, percent: int) -> dict:
    corpus = Counter(b for _, text in docs for b in features(text, runs)[1])
    wanted = Counter(b for text in target for b in features(text, runs)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
    out, long = {}, []
    for name, text in docs:
        words, own = features(text, runs)
        weight = sum(map(gain, own))
        h = int(sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[name] = [len(own), weight, score, None]
        if words >= 20:
            long.append((-score, name))
    for rank, (_, name) in enumerate(sorted(long)[:len(long) * percent // 100]):
        out[name][3] = rank + 1
    return {name: tuple(row) for name, row in out.items()}


@pytest.mark.parametrize("runs", [1, 2, 3])
@pytest.mark.parametrize("frequent", [5, 50_000])
def test_same_draw_as_a_plain_computation(spark, odd_texts, runs, frequent, monkeypatch):
    """Whatever words are looked up, the result is the same."""
    monkeypatch.setattr(resampling, "FREQUENT", frequent)
    monkeypatch.setattr(resampling, "COUNTED", 4 * frequent)
    texts = odd_texts + [f"{t} {i % 3} target words" for i, t in enumerate(odd_texts) if t and len(t) < 5000] * 3
    docs = list(enumerate(texts))
    target = ["target words and é", None, odd_texts[8]]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, runs=runs)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain(docs, target, runs, 30)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    found = resampling.resample(odd_docs, no_docs, percent=50)
    assert found.count() == odd_docs.count()
    ranks = sorted(r["rank"] for r in found.where("rank is not null").collect())
    assert ranks == list(range(1, len(ranks) + 1)) and ranks
    assert resampling.resample(no_docs, odd_docs).count() == 0
