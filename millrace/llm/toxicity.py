"""Toxicity scores by a factorization machine over hashed terms.

Each term has a weight and a short vector, and two terms of one text add the product of
their vectors. So the model can learn that an insult beside the mention of a group counts
for more than either alone, which a sum of weights can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import IS_SPACE, Words, blocks, utf8

BUCKET_BITS = 20
FACTORS = 4
# Labelled texts that the model learns from, at most, and how many of them must have a term.
MAX_TRAINING_TEXTS = 12_000
MIN_TEXTS = 3
EPOCHS = 60
RATE = 0.1
EVIDENCE = 0.05

# Terms end at white space and at ASCII punctuation.
TERM_GAPS = IS_SPACE.copy()
TERM_GAPS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


@dataclass
class Model:
    """``column`` maps a bucket to a row of ``weights`` and ``factors``; row 0 is all zero
    and stands for every term not learned."""

    bias: float
    column: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of the label for rows of distinct buckets."""
        columns = self.column[terms]
        known = columns > 0
        first = np.concatenate([[0], np.cumsum(known)])[first]
        return sigmoid(self.bias + margins(columns[known], first, self.weights, self.factors)[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for a row without any."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full])
    return out


def margins(columns: np.ndarray, first: np.ndarray, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sum of weights and of products of factor pairs; each row's factor sums."""
    each = factors[columns]
    total = sums(each, first)
    pairs = (np.square(total) - sums(np.square(each), first)).sum(axis=1) / 2
    return sums(weights[columns], first) + pairs, total


def row_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's terms, and where each row's begin."""
    words = Words(data, offsets, lower=True, gaps=TERM_GAPS)
    bucket = (words.hashes() >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    both = np.unique((words.row << BUCKET_BITS) | bucket)
    first = np.searchsorted(both, np.arange(len(offsets)) << BUCKET_BITS)
    return both & ((1 << BUCKET_BITS) - 1), first


def descend(rows: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, table: np.ndarray, bias: float, sparsity: float) -> float:
    """Fit ``table`` (a weight and factors for each column) in place by Adam on the logistic
    loss, where ``weights`` are the rows' shares, with a proximal step that keeps what the labels don't support at zero. Returns the
    new bias."""
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    columns = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), np.diff(first))
    speed, square = np.zeros_like(table), np.zeros_like(table)
    for epoch in range(1, EPOCHS + 1):
        margin, total = margins(columns, first, table[:, 0], table[:, 1:])
        error = ((sigmoid(bias + margin) - labels) * weights).astype(np.float32)
        bias -= float(error.sum())
        slope = np.empty_like(table)
        slope[:, 0] = np.bincount(columns, error[row], len(table))
        for k in range(table.shape[1] - 1):
            slope[:, 1 + k] = np.bincount(columns, error[row] * total[row, k], len(table)) - slope[:, 0] * table[:, 1 + k]
        speed += 0.1 * (slope - speed)
        square += 0.02 * (np.square(slope) - square)
        step = RATE / (np.sqrt(square / (1 - 0.98**epoch)) + 1e-5)
        table -= step * speed / (1 - 0.9**epoch)
        table[:] = np.sign(table) * np.maximum(np.abs(table) - step * sparsity, 0)
        table[0] = 0
    return bias


def fit(terms: list[np.ndarray], labels: np.ndarray, copies: np.ndarray | None = None, seed: int = 0) -> Model:
    """Fit on different texts given as their distinct buckets, which count by their copies.

    A first pass with weights alone picks the terms that tell the labels apart; how much
    evidence that takes falls with the number of texts. The second pass fits the weights and
    factors of those terms almost freely.
    """
    size = 1 << BUCKET_BITS
    copies = np.ones(len(labels)) if copies is None else copies
    rate = ((labels * copies).sum() + 0.5) / (copies.sum() + 1)
    bias = float(np.log(rate / (1 - rate)))
    seen = np.bincount(np.concatenate([*terms, np.zeros(0, np.int64)]), minlength=size)
    known = np.flatnonzero(seen >= MIN_TEXTS)
    table = np.zeros((len(known) + 1, 1), np.float32)
    for width, share in ((0, 1.0), (FACTORS, 0.02)):
        column = np.zeros(size, np.int32)
        column[known] = np.arange(1, len(known) + 1)
        rows = [column[t][column[t] > 0] for t in terms]
        noise = np.random.default_rng(seed).normal(0, 0.01, (len(known) + 1, width))
        table = np.concatenate([table[:, :1], noise], axis=1).astype(np.float32)
        if sum(map(len, rows)):
            bias = descend(rows, labels, copies / copies.sum(), table, bias, share * EVIDENCE / np.sqrt(len(labels)))
        if not width:
            used = table[1:, 0] != 0
            known, table = known[used], np.concatenate([table[:1], table[1:][used]])
    table[0] = 0
    return Model(bias, column, table[:, 0], table[:, 1:])


def text_labels(texts: DataFrame, text_col: str, label_col: str, labels: DataFrame | None, id_col: str) -> DataFrame:
    """``(code, label)`` of every labelled text, where ``code`` is the text's hash. Labels in a
    table of their own are joined to the hashes, so that no text is shuffled."""
    code, label = text_code(text_col).alias("code"), F.col(label_col).cast("int").alias("label")
    if labels is None:
        found = texts.select(code, label)
    else:
        found = texts.select(F.col(id_col).alias("id"), code).join(labels.select(F.col(id_col).alias("id"), label), "id")
    return found.where(F.col("label").isNotNull()).select("code", "label")


def whole_text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_code(text_col: str) -> Column:
    return F.xxhash64(whole_text(text_col))


def train(texts: DataFrame, text_col: str = "text", label_col: str = "label", labels: DataFrame | None = None, id_col: str = "doc_id") -> Model:
    """Fit on labelled texts (0 or 1). The labels are a column of ``texts`` or, by ``id_col``, of
    ``labels``. Of more than about ``MAX_TRAINING_TEXTS`` different texts, those with the least
    hashes are used; each comes once, with its number of copies. Only their hashed terms reach
    the driver."""
    known = text_labels(texts, text_col, label_col, labels, id_col)
    place = F.pmod("code", F.lit(1 << 30))
    share = MAX_TRAINING_TEXTS / max(1, known.agg(F.approx_count_distinct(place)).first()[0])
    if share < 1:
        known = known.where(place < int(share * (1 << 30)))
    copies = known.groupBy("code", "label").agg(F.count("*").alias("copies"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            terms, first = row_terms(*utf8(block.column("text")))
            packed = [terms[a:b].astype("<i4").tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), block.column("label"), block.column("copies")], names=["terms", "label", "copies"])

    # The sample's hashes are few, so they go to the texts.
    sampled = texts.select(whole_text(text_col).alias("text"), text_code(text_col).alias("code")).join(F.broadcast(copies), "code")
    different = sampled.select("text", "label", "copies").distinct()
    rows = different.mapInArrow(read, "terms binary, label int, copies long").toPandas().sort_values(["terms", "label", "copies"])
    return fit([np.frombuffer(t, "<i4") for t in rows["terms"]], rows["label"].to_numpy(np.float32), rows["copies"].to_numpy(float))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every whole text, one row per input row. Empty and
    null texts get the share of the label among the training texts or near it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = shared.value.scores(*row_terms(*utf8(block.column("text"))))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
