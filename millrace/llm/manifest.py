"""A Merkle tree over a dataset: one digest that proves which rows it holds.

Every row is a leaf. Within each group of rows, runs of ``FANOUT`` nodes become one node, level
by level, up to the group's subroot; the subroots form a tree of their own up to the root.

Only every third level is stored. To prove rows, each stored node's subtree is computed again
from the stored nodes below it, gives the siblings of its rows, and is forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.numbering import number_rows
from millrace.session import written

FANOUT = 8
LEVELS = 3  # from one stored level to the next
# The digests before and after a node in its run, for each level up to the root.
PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as text with its length in bytes before it, null as a
    dash."""
    value = lambda c: F.concat_ws(":", F.octet_length(c.cast("string")), c.cast("string"))
    return F.sha2(F.concat(*(F.coalesce(F.when(c.isNotNull(), value(c)), F.lit("-")) for c in columns)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes and the levels above them: as many as given, else up to a single node."""
    out = [nodes]
    while len(out) <= levels if levels else len(out[-1]) > 1:
        below = out[-1]
        out.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return out


def paths_below(levels: list[list[str]], path: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The path of each node of the lowest level, given that of the top one."""
    paths = [path]
    for level in reversed(levels[:-1]):
        below = []
        for i in range(len(level)):
            start = i - i % FANOUT
            below.append([("".join(level[start:i]), "".join(level[i + 1:start + FANOUT])), *paths[i // FANOUT]])
        paths = below
    return paths


def folded(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


@dataclass(frozen=True)
class Trees:
    """Trees side by side. ``stored`` has every ``levels``-th level from the leaves up to the
    roots: rows ``(tree, at, size, digest)`` with a node's place in its level and that level's
    size. Leaves also have an ``id`` and a ``copy``, the digest of the row's copy to verify."""

    stored: list[DataFrame]
    levels: int


def blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes below each node of the next stored level, as arrays in order. ``up`` is how
    many levels that is; null, up to the root, if all of the tree's nodes are in one block."""
    size = FANOUT**levels
    row = F.struct("at", *(c for c in nodes.columns if c not in ("tree", "at", "size")))
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / size).alias("block")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(row)).alias("nodes"))
    return grouped.withColumn("up", F.when(F.col("size") > size, levels))


def build_trees(leaves: DataFrame, order: list[str], levels: int) -> Trees:
    """Trees of the leaves ``(tree, digest, ...)``, those of a tree in the given order."""
    # Finding the ranges reads the leaves twice, so their digests are computed before.
    numbered = number_rows(written(leaves, "leaves"), ["tree", *order], "at", within=("tree",), total="size")
    nodes = written(numbered.withColumn("at", F.col("at") - 1), "manifest")
    stored = [nodes]

    @F.udf("string")
    def top(digests, up):
        return levels_above(digests, up)[-1][0]

    while (nodes.agg(F.max("size")).first()[0] or 1) > 1:
        size = F.ceil(F.col("size") / FANOUT**levels).alias("size")
        nodes = written(blocks(nodes, levels).select("tree", F.col("block").alias("at"), size, top("nodes.digest", "up").alias("digest")), "manifest")
        stored.append(nodes)
    return Trees(stored, levels)


def node_paths(trees: Trees, roots: DataFrame, level: int) -> DataFrame:
    """The path of every node of a stored level: rows ``(tree, path, at, ...)``. ``roots`` has
    a row ``(tree, path, ...)`` for each tree; its other columns are passed on."""
    @F.udf(f"array<{PATH}>")
    def below(digests, up, path):
        return paths_below(levels_above(digests, up), path)

    known = roots.withColumn("at", F.lit(0).cast("long"))
    more = [c for c in roots.columns if c != "path"]
    for number in range(len(trees.stored) - 2, level - 1, -1):
        found = with_blocks(known, trees.stored[number], trees.levels)
        paths = F.arrays_zip(below("nodes.digest", "up", "path").alias("path"), F.col("nodes.at").alias("at"))
        known = found.select(*more, F.inline(paths))
    return known


def with_blocks(paths: DataFrame, nodes: DataFrame, levels: int) -> DataFrame:
    """Give the nodes of a stored level, with their siblings, the path of the node above."""
    found = blocks(nodes, levels).withColumnRenamed("tree", "_tree")
    return paths.join(found, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("block"))).drop("_tree", "at")


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> tuple[Trees, Trees]:
    """Trees of the rows ``(tree, id, digest, copy)``, one for each value of ``tree`` in the
    order of ``id``, and the tree of their subroots in the order of ``tree`` (null first)."""
    groups = build_trees(leaves, ["id", "digest", "copy"], levels)
    subroots = groups.stored[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("id"), "digest")
    return groups, build_trees(subroots, ["id"], levels)


def verify_copies(groups: Trees, top: Trees) -> DataFrame:
    """Prove every row and verify its copy.

    Returns ``id``, ``tree``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all
    siblings, from the leaf's up to the root's), ``folded_root`` (what the copy and these
    siblings give) and ``verified`` (whether that is the root), one row per leaf.
    """
    @F.udf("array<struct<proof_sha256: string, folded_root: string>>")
    def verify(digests, copies, up, path):
        paths = paths_below(levels_above(digests, up), path)
        return [(digest("".join(b + a for b, a in p)), folded(c, p)) for c, p in zip(copies, paths)]

    root = F.broadcast(top.stored[-1].select(F.col("digest").alias("root")))  # one row
    start = root.select(F.lit(0).alias("tree"), "root", F.array().cast(f"{PATH}").alias("path"))
    above = node_paths(top, start, 0).drop("tree").withColumnRenamed("at", "_at")
    subroots = top.stored[0].join(above, F.col("at") == F.col("_at")).select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = with_blocks(node_paths(groups, subroots, 1), groups.stored[0], groups.levels)
    columns = [F.col("nodes.id").alias("id"), F.col("nodes.digest").alias("leaf"), verify("nodes.digest", "nodes.copy", "up", "path").alias("found")]
    rows = found.select("tree", "subroot", "root", F.inline(F.arrays_zip(*columns)))
    return rows.select("id", "tree", "leaf", "subroot", "root", "found.*", (F.col("found.folded_root") == F.col("root")).alias("verified"))
