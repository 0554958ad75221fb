"""Document fingerprints: the smallest shingle hashes of a text.

The ``SKETCH_SIZE`` smallest distinct hashes of a text's five-word shingles are a uniform
sample of its shingles. Two such samples merge into that of both texts together, and give
estimates of how much the texts have in common and of how many shingles they hold.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import Words, blocks, shingles, utf8
from millrace.llm.neighbours import in_id_order

SHINGLE_WORDS = 5
SKETCH_SIZE = 256


def smallest(hashes: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes, ascending."""
    take = 2 * size
    while len(hashes) > take:
        found = np.unique(np.partition(hashes, take)[:take])
        if len(found) >= size:
            return found[:size]
        take *= 4
    return np.unique(hashes)[:size]


def sketch_texts(data: np.ndarray, offsets: np.ndarray, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of each UTF-8 text; a text without words has an empty one."""
    words = Words(data, offsets)
    hashes, begins = shingles(words.hashes(), words.first, SHINGLE_WORDS)
    return [smallest(hashes[a:b], size) for a, b in zip(begins, begins[1:])]


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two texts (or parts of a corpus) together."""
    return np.union1d(a, b)[:size]


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among those of either text; 1 for two texts
    without words."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    limit = both[-1]
    common = np.intersect1d(a[a <= limit], b[b <= limit], assume_unique=True)
    return len(common) / len(both)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size))


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and fingerprint of every whole text, one row per input row. A null text counts
    as empty and has an empty fingerprint; other columns are dropped."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            prints = [to_text(s) for s in sketch_texts(*utf8(block.column("text")))]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(prints, pa.string())], names=["id", "fingerprint"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def merge_fingerprints(prints: DataFrame, by: list[str], fingerprint_col: str = "fingerprint") -> DataFrame:
    """One fingerprint for each combination of the ``by`` columns, with the estimated number
    of distinct shingles of all its texts together. Each task first merges what it holds."""
    schema = prints.select(*by, F.col(fingerprint_col).alias("fingerprint")).schema

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *key, fingerprint in batch.itertuples(index=False, name=None):
                key = tuple(None if pd.isna(k) else k for k in key)
                held[key] = merge(held.get(key, np.zeros(0, np.uint64)), from_text(fingerprint or ""))
            if len(held) > 20_000:
                last = {key: held.pop(key)}  # more of it may follow
                yield pd.DataFrame([[*k, to_text(s)] for k, s in held.items()], columns=schema.names)
                held = last
        yield pd.DataFrame([[*k, to_text(s)] for k, s in held.items()], columns=schema.names)

    source = prints.select(*by, F.col(fingerprint_col).alias("fingerprint"))
    spread = source.mapInPandas(partial, schema)
    merged = spread.repartition(*by).sortWithinPartitions(*by).mapInPandas(partial, schema) if by else spread.coalesce(1).mapInPandas(partial, schema)

    @F.pandas_udf("double")
    def count(fingerprint: pd.Series) -> pd.Series:
        return fingerprint.map(lambda x: distinct_shingles(from_text(x))).astype(float)

    return merged.withColumn("distinct_shingles", count("fingerprint"))


def half_replaced(text: str, other: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and a half-replaced version of it, to see how the likeness of
    fingerprints follows the likeness of texts.

    The edited text is the text with its last half replaced by the start of the next
    document in id order (the last document takes the first). Returns the id, ``n_chars``,
    ``edited`` (the edited text), both fingerprints, ``near_edited`` and ``near_next`` (their
    resemblance, and that with the next document's). Null texts count as empty.
    """
    ordered = in_id_order(docs, id_col, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    first = docs.select(F.col(id_col).alias("id"), text)
    first = first.orderBy(F.col("id").asc_nulls_first(), F.xxhash64("text")).select("text").first()
    first_text = first["text"] if first else ""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sketch = sketch_texts(*utf8(pa.array([first_text])))[0]
        waiting = None  # the last row, until its successor comes
        for block in blocks(batches):
            pairs = []
            sketches = sketch_texts(*utf8(block.column("text")))
            columns = (block.column(c).to_pylist() for c in ("range", "peek", "id", "text"))
            for part, peek, name, text, sketch in zip(*columns, sketches):
                row = (part, name, text or "", sketch)
                if waiting:
                    pairs.append((waiting, row if waiting[0] == part else (part, None, first_text, first_sketch)))
                waiting = None if peek else row
            if pairs:
                yield compared(pairs, block.schema.field("id").type)
        if waiting:
            last = (None, None, first_text, first_sketch)
            yield compared([(waiting, last)], block.schema.field("id").type)

    kind = ordered.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(compare, schema).withColumnRenamed("id", id_col)


def compared(pairs: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    """Results of rows ``(range, id, text, sketch)``, each with the row after it."""
    edited = pa.array([half_replaced(row[2], after[2]) for row, after in pairs], pa.string())
    own, others = [row[3] for row, _ in pairs], sketch_texts(*utf8(edited))
    columns = {
        "id": pa.array([row[1] for row, _ in pairs], id_type),
        "n_chars": pa.array([len(row[2]) for row, _ in pairs], pa.int64()),
        "edited": edited,
        "fingerprint": pa.array(map(to_text, own), pa.string()),
        "edited_fingerprint": pa.array(map(to_text, others), pa.string()),
        "near_edited": pa.array(map(resemblance, own, others), pa.float64()),
        "near_next": pa.array([resemblance(row[3], after[3]) for row, after in pairs], pa.float64()),
    }
    return pa.RecordBatch.from_pydict(columns)
