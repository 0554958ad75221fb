"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Pairs are found with covering masks. Each bit position gets a random vector of
``MAX_BITS + 1`` bits, and each non-zero vector of that length defines a table that
compares the positions whose vectors have an odd overlap with it. For any ``MAX_BITS``
positions some non-zero vector overlaps evenly with all of theirs, so two fingerprints
within ``MAX_BITS`` of each other agree in all compared positions of at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import Words, blocks, utf8
from millrace.llm.components import connected
from millrace.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def majority(hashes: list[int]) -> int:
    """A number with the bits that are set in over half of the 64-bit hashes."""
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    chosen = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(chosen).view(">u8")[0])


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """SimHash of each UTF-8 text over its shingles of lower-cased (A-Z) words, repeats
    included. A text with fewer words has one shingle; without words the result is 0."""
    words = Words(data, offsets, lower=True)
    digest, out = xxhash.xxh64_intdigest, []
    text, solid = words.data.tobytes(), words.end - words.start
    for a, b in zip(words.first, words.first[1:]):
        if a == b:
            out.append(0)
            continue
        # The row's words, joined by one space each, and where each begins and ends there.
        joined = b" ".join(text[words.start[a]:words.end[b - 1]].split())
        ends = np.cumsum(solid[a:b] + 1) - 1
        starts = ends - solid[a:b]
        width = min(SHINGLE_WORDS, b - a)
        runs = zip(starts[:b - a - width + 1].tolist(), ends[width - 1:].tolist())
        out.append(majority([digest(joined[i:j], SEED) for i, j in runs]))
    return out


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the 64-bit fingerprint (long) of every whole text, one row per input row.
    A null text counts as empty."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = np.array(fingerprints(*utf8(block.column("text"))), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found)], names=["id", "fingerprint"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint long")


def covering_masks(max_bits: int = MAX_BITS, seed: int = SEED) -> list[int]:
    """One 64-bit mask per table, as a signed number."""
    vectors = np.random.default_rng(seed).integers(0, 2 ** (max_bits + 1), 64).tolist()
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & a).bit_count() % 2) for a in range(1, 2 ** (max_bits + 1))]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of several distinct fingerprints, the least one that it is linked to through
    pairs within ``max_bits``.

    Searches outward from one fingerprint at a time and drops what it reaches from the rest,
    so a dense group costs a few passes, not one for each pair.
    """
    leader = prints.copy()
    rest = np.arange(len(prints))
    while len(rest):
        group, front, rest = [rest[:1]], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for one in prints[front]:
                left = np.flatnonzero(~near)
                near[left] = np.bitwise_count((prints[rest[left]] ^ one).view(np.uint64)) <= max_bits
            front, rest = rest[near], rest[~near]
            group.append(front)
        members = np.concatenate(group)
        leader[members] = prints[members].min()
    return leader


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect every pair within
    ``max_bits``, directly or through others.

    ``prints`` has distinct values in ``fingerprint``. Every table groups them by their
    compared bits, and each group gives a star around the least member of each linked set,
    at most one link for each member.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(covering_masks(max_bits))])
    keyed = prints.select("fingerprint", F.explode(tables).alias("t")).select(
        F.xxhash64(F.col("t.table"), F.col("fingerprint").bitwiseAND(F.col("t.mask"))).alias("key"), "fingerprint"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def stars(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            ends = np.append(starts[1:], len(keys))
            several = ends - starts > 1
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip(starts[several], ends[several]):
                leader = near_groups(values[a:b], max_bits)
                far = leader != values[a:b]
                found.append(np.stack([values[a:b][far], leader[far]], axis=1))
            links = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield stars(keys[:whole], held[:whole])
                keys, held = keys[whole:], held[whole:]
        if len(keys):
            yield stars(keys, held)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's fingerprint and the least id of its group of near duplicates.

    Rows belong to one group if a chain of fingerprints, each within ``max_bits`` of the
    last, leads from one to the other. Returns the id, ``fingerprint`` (long) and
    ``component_id``; one row per input row. Empty and null texts share fingerprint 0. Rows
    with a null id take part but do not name a group unless all of its ids are null.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprint_documents(docs, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected(near_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """The input without near duplicates: of each group the row with the least id stays,
    one of them if several have it. Columns are those of the input."""
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("copy"))
    rows = docs.withColumn("_row", row)
    groups = near_duplicates(rows, "_row", text_col, max_bits)
    first = groups.select(F.col("component_id").alias("_row")).distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
