"""Proofs from stored levels against trees that are kept whole."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from millrace.llm.manifest import build_manifest, row_digest, verify_copies


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def proof(level: list[str], at: int) -> tuple[str, str]:
    """The root of these nodes, and the siblings of one of them on all levels."""
    siblings = ""
    while len(level) > 1:
        start = at - at % 8
        siblings += "".join(level[start:at] + level[at + 1:start + 8])
        level, at = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)], at // 8
    return level[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_proofs_of_groups_of_all_sizes(spark, levels):
    sizes = {None: 9, "a": 1, "b": 8, "c": 65, "d": 700, **{f"x{i:02}": 2 for i in range(20)}}
    rows = [(tree, i, digest(f"{tree} {i}"), digest("wrong" if i == 5 else f"{tree} {i}")) for tree, n in sizes.items() for i in range(n)]
    groups, top = build_manifest(spark.createDataFrame(rows, "tree string, id long, digest string, copy string").repartition(5), levels)
    assert len(groups.stored) == {1: 5, 2: 3, 3: 3}[levels]
    found = {(r["tree"], r["id"]): r for r in verify_copies(groups, top).collect()}
    assert len(found) == len(rows)
    leaves = {tree: [r[2] for r in rows if r[0] == tree] for tree in sizes}
    subroots = [proof(own, 0)[0] for own in leaves.values()]
    for (tree, i), row in found.items():
        (subroot, below), (root, above) = proof(leaves[tree], i), proof(subroots, list(sizes).index(tree))
        assert (row["leaf"], row["subroot"], row["root"]) == (leaves[tree][i], subroot, root)
        assert row["proof_sha256"] == digest(below + above)
        assert row["verified"] == (i != 5) == (row["folded_root"] == root)


def test_odd_rows_are_proved(odd_docs, no_docs):
    """Repeated rows and rows without an id are leaves like any other."""
    leaf = row_digest(*(F.col(c) for c in odd_docs.columns))
    leaves = lambda docs: docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf.alias("digest"), leaf.alias("copy"))
    found = verify_copies(*build_manifest(leaves(odd_docs)))
    assert found.where("verified").count() == odd_docs.count()
    assert verify_copies(*build_manifest(leaves(no_docs))).count() == 0


def test_a_digest_tells_null_from_empty_and_values_apart(spark):
    rows = spark.createDataFrame([("é", None, 12), ("", "-", None)], "a string, b string, c int")
    found = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("2:é-2:12"), digest("0:1:--")]
