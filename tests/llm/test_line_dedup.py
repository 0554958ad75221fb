"""Repeated lines against a plain count, and documents added and removed again."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm import line_dedup
from millrace.llm.line_dedup import CuckooFilter, add_documents, build_index, drop_repeated_lines, remove_documents

BLANK = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(texts: list[str | None], indexed: list[str | None], min_docs: int) -> list[tuple]:
    """The lines kept, by counting every line of every document."""
    keys = lambda t: [line.strip(BLANK).translate(LOWER) for line in (t or "").split("\n")]
    counts: dict[str, int] = {}
    for text in indexed:
        for key in set(keys(text)) - {""}:
            counts[key] = counts.get(key, 0) + 1
    out = []
    for text in texts:
        kept = [line for line, key in zip((text or "").split("\n"), keys(text)) if counts.get(key, 0) < min_docs]
        n = len(keys(text))
        out.append(("\n".join(kept), n, n - len(kept)))
    return sorted(out)


def found(docs, index) -> list[tuple]:
    return sorted((r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs, index).collect())


@pytest.fixture(scope="module")
def texts(odd_texts) -> list[str | None]:
    shared = [f"shared {i}" for i in range(40)]
    made = ["\n".join([*shared[i % 7:i % 7 + i % 5], f"own {i}", " SHARED 3\t", "", "漢字 é", *shared[i:i + 2]]) for i in range(60)]
    return [*odd_texts, *made]


def table(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("min_docs", [1, 3, 10])
def test_lines_of_many_documents_go(spark, texts, min_docs):
    docs = table(spark, texts)
    assert found(docs, build_index(docs, min_docs)) == plain(texts, texts, min_docs)


def test_lines_too_rare_for_the_filters_go_too(spark, texts, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_FILTERED", 4)
    docs = table(spark, texts)
    index = build_index(docs, 3)
    assert index.limit > 3
    assert found(docs, index) == plain(texts, texts, 3)


def test_removing_documents_undoes_adding_them(spark, texts):
    first, second, third = texts[::3], texts[1::3], texts[2::3]
    docs = table(spark, texts)
    index = build_index(table(spark, first), 4)
    more = add_documents(index, table(spark, second))
    assert found(docs, more) == plain(texts, [*first, *second], 4)
    assert found(docs, remove_documents(more, table(spark, second))) == found(docs, index) == plain(texts, first, 4)
    assert found(docs, remove_documents(add_documents(more, table(spark, third)), table(spark, first))) == plain(texts, [*second, *third], 4)


def test_no_documents(spark, no_docs, odd_docs):
    index = build_index(no_docs)
    assert drop_repeated_lines(no_docs, index).count() == 0
    assert drop_repeated_lines(odd_docs, index).where("n_dropped > 0").count() == 0
    assert found(odd_docs, add_documents(index, odd_docs)) == found(odd_docs, build_index(odd_docs))


def test_filter_holds_what_was_inserted():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, (50_000, 2), np.uint64)
    held = CuckooFilter.holding(keys[:30_000])
    assert held.holds(keys[:30_000]).all() and held.holds(keys[30_000:]).sum() == 0
    held.delete(keys[:10_000])
    assert held.insert(keys[30_000:40_000])
    assert held.holds(keys[10_000:40_000]).all() and held.holds(np.delete(keys, slice(10_000, 40_000), 0)).sum() == 0
