"""Drop lines that many documents repeat, and take documents in or out at any time.

An index in a shared folder counts, for every distinct line, the documents that hold it. The
counts are exact and append-only: a batch of documents adds one row for each of its lines,
with a minus sign when the documents are removed, so removing a batch undoes adding it.

Cuckoo filters, one for each shard of the lines' hashes, hold the lines that enough documents
repeat. They are small enough to be sent to every task, and lines can be deleted from them
again. Where a filter takes an infrequent line for a frequent one, the exact counts say so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millrace.llm.arrow_text import LOWER, blocks
from millrace.session import run_folder, written

SHARDS = 256
# Lines in all filters together, at most: 5 to 10 bytes each are sent to every task.
MAX_FILTERED = 8_000_000
MAX_BYTES = 16 * MAX_FILTERED
SLOTS = 4
MAX_KICKS = 500
BLANK = b" \t\n\v\f\r"
COUNT_TABLE = "key binary, n long"
FILTER_TABLE = "shard int, buckets binary"


def line_keys(text: bytes) -> list[bytes]:
    """What makes lines equal, for each line of a UTF-8 text: blanks at both ends and the case
    of A-Z don't count."""
    return [line.strip(BLANK) for line in text.translate(LOWER.tobytes()).split(b"\n")]


def texts_of(block: pa.RecordBatch) -> list[bytes]:
    """UTF-8 texts; null reads as the empty text."""
    return pc.fill_null(block.column("text"), "").cast(pa.binary()).to_pylist()


class CuckooFilter:
    """A set of 128-bit hashes that keeps 32 bits of each, in one of two buckets. It never
    denies a hash that it holds; others it takes for held about once in 500 million."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @staticmethod
    def holding(hashes: np.ndarray) -> CuckooFilter:
        """A filter of these hashes (rows of two 64-bit halves)."""
        size = 1 << max(4, int(np.ceil(np.log2(max(1, len(hashes)) / SLOTS / 0.85))))
        while True:
            made = CuckooFilter(np.zeros((size, SLOTS), np.uint32))
            if made.insert(hashes):
                return made
            size *= 2

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = np.maximum((hashes[:, 1] >> np.uint64(32)).astype(np.uint32), 1)
        first = (hashes[:, 1] & np.uint64(len(self.buckets) - 1)).astype(np.int64)
        return marks, first, self.other(first, marks)

    def other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The second bucket of each mark; of the second, the first."""
        return bucket ^ ((marks * np.uint32(0x5BD1E995)) & np.uint32(len(self.buckets) - 1)).astype(np.int64)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes that aren't held; false if there is no room for all."""
        marks, at, _ = self.places(hashes)
        for kick in range(MAX_KICKS):
            if not len(marks):
                return True
            # One mark for each bucket at a time; it takes a free slot or another's.
            _, one = np.unique(at, return_index=True)
            row = self.buckets[at[one]]
            free = row == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), kick % SLOTS)
            out = row[np.arange(len(one)), slot]
            self.buckets[at[one], slot] = marks[one]
            rest = np.ones(len(marks), bool)
            rest[one] = False
            moved = out != 0
            marks, at = np.append(marks[rest], out[moved]), np.append(self.other(at[rest], marks[rest]), self.other(at[one][moved], out[moved]))
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that are held."""
        for mark, a, b in zip(*(x.tolist() for x in self.places(hashes))):
            bucket = a if mark in self.buckets[a] else b
            self.buckets[bucket, self.buckets[bucket].tolist().index(mark)] = 0

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(hashes)
        return (self.buckets[first] == marks[:, None]).any(axis=1) | (self.buckets[second] == marks[:, None]).any(axis=1)

    @staticmethod
    def of(data: bytes) -> CuckooFilter:
        return CuckooFilter(np.frombuffer(data, np.uint32).reshape(-1, SLOTS).copy())


NOTHING = np.zeros((0, 2), np.uint64)


def halves(hashes: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(hashes if isinstance(hashes, list) else hashes.to_pylist()), np.uint64).reshape(-1, 2)


def shard_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, 0] & np.uint64(SHARDS - 1)).astype(np.int64)


class FilterSet:
    """The filters of all shards as one set."""

    def __init__(self, filters: dict[int, CuckooFilter], mistaken: frozenset[bytes]):
        self.filters, self.mistaken = filters, mistaken

    def holds(self, hashes: list[bytes]) -> np.ndarray:
        found, keys = np.zeros(len(hashes), bool), halves(hashes)
        order = np.argsort(shard_of(keys), kind="stable")
        cuts = np.searchsorted(shard_of(keys)[order], np.arange(SHARDS + 1))
        for shard, held in self.filters.items():
            own = order[cuts[shard]:cuts[shard + 1]]
            if len(own):
                found[own] = held.holds(keys[own])
        for i in np.flatnonzero(found) if self.mistaken else ():
            found[i] = hashes[i] not in self.mistaken
        return found


@dataclass(frozen=True)
class LineIndex:
    """``counts`` is a folder of ``(key binary, n long)`` rows, one sub-folder for each batch;
    ``filters`` holds the lines found in ``limit`` documents or more. ``limit`` is ``min_docs``
    unless so many lines reach it that the filters would outgrow ``MAX_FILTERED``."""

    counts: tuple[str, ...]
    filters: str
    min_docs: int
    limit: int


def document_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(key, n)``: how many documents hold each line, by the hash of the line's key. Lines
    without a key don't count. Each task adds up its own documents first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for block in blocks(batches):
            for text in texts_of(block):
                for key in map(xxh3_128_digest, set(line_keys(text)) - {b""}):
                    held[key] = held.get(key, 0) + 1
            if len(held) > 500_000:
                yield counted(held)
                held = {}
        yield counted(held)

    lines = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, COUNT_TABLE)
    return lines.groupBy("key").agg(F.sum("n").alias("n"))


def counted(held: dict[bytes, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["key", "n"])


def shard_column() -> Column:
    """The first byte of the hash, as ``shard_of`` takes it."""
    return F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int").alias("shard")


def build_index(docs: DataFrame, min_docs: int = 10, text_col: str = "text") -> LineIndex:
    """Index a table of documents."""
    folder = run_folder(docs.sparkSession, "lines")
    document_lines(docs, text_col).write.parquet(f"{folder}/counts")
    return with_new_filters(docs.sparkSession, (f"{folder}/counts",), min_docs)


def with_new_filters(spark: SparkSession, counts: tuple[str, ...], min_docs: int) -> LineIndex:
    """Fill the filters from the counts."""
    totals = line_counts(spark, counts).where(F.col("n") >= min_docs)
    # Counts within a sixteenth of each other share a size, so there are few sizes.
    size = F.floor(F.log2(F.col("n")) * 16)
    limit, many = min_docs, 0
    sizes = totals.groupBy(size.alias("size")).agg(F.count("*").alias("keys"), F.max("n").alias("most"))
    for row in sizes.orderBy(F.desc("size")).collect():
        many += row["keys"]
        if many > MAX_FILTERED:
            limit = row["most"] + 1
            break

    def fill(key: tuple, group: pa.Table) -> pa.Table:
        return filter_row(key[0].as_py(), CuckooFilter.holding(halves(group.column("key"))))

    frequent = totals.where(F.col("n") >= limit).select(shard_column(), "key")
    path = run_folder(spark, "line-filters")
    frequent.groupBy("shard").applyInArrow(fill, FILTER_TABLE).write.parquet(path)
    return LineIndex(counts, path, min_docs, limit)


def filter_row(shard: int, held: CuckooFilter | None) -> pa.Table:
    """A shard's filter, or null if it had no room."""
    return pa.table({"shard": pa.array([shard], pa.int32()), "buckets": pa.array([held and held.buckets.tobytes()], pa.binary())})


def line_counts(spark: SparkSession, counts: tuple[str, ...]) -> DataFrame:
    rows = spark.read.schema(COUNT_TABLE).parquet(*counts)
    return rows if len(counts) == 1 else rows.groupBy("key").agg(F.sum("n").alias("n"))


def add_documents(index: LineIndex, docs: DataFrame, text_col: str = "text") -> LineIndex:
    """The index with more documents."""
    return changed(index, docs, text_col, 1)


def remove_documents(index: LineIndex, docs: DataFrame, text_col: str = "text") -> LineIndex:
    """The index without documents that it holds; it then answers as if they had never been
    added."""
    return changed(index, docs, text_col, -1)


def changed(index: LineIndex, docs: DataFrame, text_col: str, sign: int) -> LineIndex:
    """Append the batch's counts, then insert into the filters the lines that reached the
    limit and delete those that fell below it. The index given stays as it is."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    document_lines(docs, text_col).withColumn("n", F.col("n") * sign).write.parquet(f"{folder}/counts")
    counts = (*index.counts, f"{folder}/counts")
    before = F.coalesce("before", F.lit(0))
    earlier = line_counts(spark, index.counts).withColumnRenamed("n", "before")
    moved = line_counts(spark, counts[-1:]).join(earlier, "key", "left").select(
        shard_column(), "key", (before + F.col("n") >= index.limit).alias("add"), (before >= index.limit).alias("held"))

    def change(key: tuple, filters: pa.Table, keys: pa.Table) -> pa.Table:
        old, add = filters.column("buckets").to_pylist(), keys.column("add")
        held = CuckooFilter.of(old[0]) if old else CuckooFilter.holding(NOTHING)
        held.delete(halves(keys.column("key").filter(pc.invert(add))))
        room = held.insert(halves(keys.column("key").filter(add)))
        return filter_row(key[0].as_py(), held if room else None)

    old = spark.read.schema(FILTER_TABLE).parquet(index.filters)
    new = old.groupBy("shard").cogroup(moved.where("add <> held").groupBy("shard")).applyInArrow(change, FILTER_TABLE)
    new.write.parquet(f"{folder}/filters")
    found = spark.read.schema(FILTER_TABLE).parquet(f"{folder}/filters")
    size, full = found.agg(F.sum(F.octet_length("buckets")), F.count_if(F.col("buckets").isNull())).first()
    if full or (size or 0) > MAX_BYTES:
        return with_new_filters(spark, counts, index.min_docs)
    return LineIndex(counts, f"{folder}/filters", index.min_docs, index.limit)


def load_filters(spark: SparkSession, index: LineIndex) -> FilterSet:
    """All filters, with the indexed lines that they would take for frequent ones by mistake."""
    rows = spark.read.schema(FILTER_TABLE).parquet(index.filters).collect()
    filters = FilterSet({r["shard"]: CuckooFilter.of(r["buckets"]) for r in rows}, frozenset())
    shared = spark.sparkContext.broadcast(filters)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(batch.column("key").to_pylist())))

    found = spark.read.schema(COUNT_TABLE).parquet(*index.counts).mapInArrow(held, COUNT_TABLE)
    rare = found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") < index.limit)
    return FilterSet(filters.filters, frozenset(bytes(r["key"]) for r in rare.collect()))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop all lines that ``min_docs`` or more of the indexed documents hold.

    Returns the id, ``text`` (the other lines, as they were), ``n_lines`` (before dropping)
    and ``n_dropped``, one row per input row; other columns are dropped. Null and empty texts
    have one empty line, and lines of blanks only are never dropped. A document repeated in
    the index counts each time. Texts outside the index may lose an infrequent line about
    once in 500 million lines.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_filters(spark, index))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if index.limit > index.min_docs:
        source = with_rarer_lines(source, index)
    else:
        source = source.withColumn("more", F.lit(None).cast("array<binary>"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = texts_of(block)
            keys = [line_keys(text) for text in texts]
            frequent = held_keys(shared.value, keys)
            kept, dropped = [], []
            for text, own, more in zip(texts, keys, block.column("more").to_pylist()):
                out = frequent.intersection(own)
                if more:
                    more = set(more)
                    out |= {key for key in own if key and xxh3_128_digest(key) in more}
                if out:
                    lines = [line for line, key in zip(text.split(b"\n"), own) if key not in out]
                    text = b"\n".join(lines)
                kept.append(text)
                dropped.append(len(own) - len(lines) if out else 0)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(map(len, keys), pa.int64()), pa.array(dropped, pa.int64())],
                names=["id", "text", "n_lines", "n_dropped"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(drop, f"id {kind}, text string, n_lines long, n_dropped long").withColumnRenamed("id", id_col)


def held_keys(filters: FilterSet, keys: list[list[bytes]]) -> set[bytes]:
    """Those of the texts' line keys that the filters hold."""
    distinct = list(set().union(*keys) - {b""})
    found = filters.holds([xxh3_128_digest(key) for key in distinct])
    return {distinct[i] for i in np.flatnonzero(found)}


def with_rarer_lines(source: DataFrame, index: LineIndex) -> DataFrame:
    """Add ``more``: hashes of the text's lines that are frequent, but too rare for the
    filters. As ``MAX_FILTERED`` lines are more frequent, none of these is in many texts."""
    rows = written(source.withColumn("row", F.monotonically_increasing_id()), "line-texts")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for row, text in zip(block.column("row").to_pylist(), texts_of(block)):
                own = [xxh3_128_digest(key) for key in set(line_keys(text)) - {b""}]
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(own), pa.int64()), pa.array(own, pa.binary())], names=["row", "key"])

    rarer = line_counts(source.sparkSession, index.counts).where(F.col("n").between(index.min_docs, index.limit - 1)).select("key")
    found = rows.select("row", "text").mapInArrow(keys, "row long, key binary").join(rarer, "key")
    return rows.join(found.groupBy("row").agg(F.collect_list("key").alias("more")), "row", "left").drop("row")
