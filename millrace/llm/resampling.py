"""Draw the documents of a corpus that look most like a target collection.

Words and short runs of words are hashed into buckets. A bucket's gain is the logarithm of how
much more often it occurs in the target than in the corpus; a document's weight is the sum of
its gains. Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement, in proportion to how likely the target makes them.

A bucket is a CRC-32, which goes on from where it stood after the first words of a run. For the
frequent words (and pairs, if runs have two words at most), which make up most of a text, it is
looked up in tables that every task receives; the others are computed. Both ways give the same bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import LOWER, blocks
from millrace.operators.numbering import number_rows
from millrace.session import written

BUCKETS = 10_000
# Words, and pairs of words, that are sent to every task.
FREQUENT = 50_000
# Different words (and pairs) that a task counts before it forgets the rare ones.
COUNTED = 4 * FREQUENT
MILLI = 1000
# A-Z become lower-case, and ASCII characters other than letters and digits become blanks.
CLEAN = LOWER.copy()
CLEAN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def word_lists(block: pa.RecordBatch) -> list[list[bytes]]:
    """The words of each text: runs of ASCII letters and digits and of all other characters
    above ASCII. A null text has none."""
    table = CLEAN.tobytes()
    return [text.translate(table).split() for text in pc.fill_null(block.column("text"), "").cast(pa.binary()).to_pylist()]


class Vocabulary:
    """Buckets of runs of words. ``states`` has the CRC-32 of frequent words, ``pairs`` the
    bucket of frequent pairs."""

    def __init__(self, words: list[bytes], pairs: list[bytes], buckets: int):
        self.states = {word: crc32(word) for word in words}
        self.pairs = {tuple(pair.split(b" ")): crc32(pair) % buckets for pair in pairs}
        self.size = buckets

    def buckets(self, words: list[bytes], runs: int) -> np.ndarray:
        """The bucket of every run of 1 to ``runs`` words."""
        known = self.states.get
        states = [crc32(word) if state is None else state for word, state in zip(words, map(known, words))]
        found = [np.array(states, np.int64) % self.size]
        for length in range(2, min(runs, len(words)) + 1):
            last = words[length - 1:]
            if runs == 2:
                pairs = map(self.pairs.get, zip(words, last))
                found.append(np.array([crc32(b" " + word, s) % self.size if at is None else at for word, s, at in zip(last, states, pairs)], np.int64))
            else:
                states = [crc32(b" " + word, state) for word, state in zip(last, states)]
                found.append(np.array(states, np.int64) % self.size)
        return np.concatenate(found)


def frequent_runs(texts: DataFrame, length: int) -> list[bytes]:
    """The most frequent runs of this many words, joined by a blank. Rare ones that a task
    forgets may be missing; that costs time only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for block in blocks(batches):
            for words in word_lists(block):
                held.update(words if length == 1 else zip(*(words[i:] for i in range(length))))
            if len(held) > COUNTED:
                held = Counter(dict(held.most_common(FREQUENT)))
        top = held.most_common(FREQUENT)
        runs = [run if length == 1 else b" ".join(run) for run, _ in top]
        yield pa.RecordBatch.from_arrays([pa.array(runs, pa.binary()), pa.array([n for _, n in top], pa.int64())], names=["run", "n"])

    found = texts.mapInArrow(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n")).where("n > 1")
    return [bytes(r["run"]) for r in found.orderBy(F.desc("n"), "run").limit(FREQUENT).collect()]


def bucket_totals(texts: DataFrame, vocabulary, runs: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``vocabulary`` is a broadcast one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = vocabulary.value
        total = np.zeros(held.size, np.int64)
        for block in blocks(batches):
            for words in word_lists(block):
                total += np.bincount(held.buckets(words, runs), minlength=held.size) if words else 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(vocabulary.value.size, np.int64)
    for row in texts.mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of the buckets' smoothed shares in the target over those
    in the corpus, rounded down."""
    n, t, s = len(corpus), float(target.sum()), float(corpus.sum())
    return np.array([math.floor(MILLI * math.log((a + 1) * (s + n) / ((b + 1) * (t + n)))) for a, b in zip(target.tolist(), corpus.tolist())])


def noise(seed: int, name: str) -> int:
    """Thousandths of a Gumbel-distributed number that follows from the seed and an id."""
    h = int(sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-MILLI * math.log(-math.log((h + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, runs: int = 2, min_words: int = 20, seed: int = 2024,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by their likeness
    to the ``text`` column of ``target``.

    Returns the id, ``n_features`` (runs of 1 to ``runs`` words), ``weight``, ``score`` (weight
    and noise) and ``rank`` (1 for the highest score, ties by id; null if not drawn), one row
    per input row; other columns are dropped. Null and empty texts have no features. Rows with
    equal ids get equal noise.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = source.select("text")
    frequent = frequent_runs(texts, 1), frequent_runs(texts, 2) if runs == 2 else []
    vocabulary = spark.sparkContext.broadcast(Vocabulary(*frequent, buckets))
    gain = gains(*(bucket_totals(t, vocabulary, runs) for t in (target.select(F.col("text").cast("string")), texts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            lists = word_lists(block)
            found = [vocabulary.value.buckets(words, runs) if words else () for words in lists]
            weight = np.array([gain[at].sum() if len(at) else 0 for at in found], np.int64)
            names = ["" if i is None else str(i) for i in block.column("id").to_pylist()]
            total = weight + np.array([noise(seed, name) for name in names], np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(map(len, lists), pa.int64()), pa.array(map(len, found), pa.int64()), pa.array(weight), pa.array(total)],
                names=["id", "n_words", "n_features", "weight", "score"])

    kind = source.schema["id"].dataType.simpleString()
    # Finding the ranges of scores reads them twice.
    scored = written(source.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long, score long"), "scores")
    scored = scored.withColumn("short", F.col("n_words") < min_words)
    placed = number_rows(scored, ["short", F.desc("score"), "id"], "rank", within=("short",), total="many")
    drawn = ~F.col("short") & (F.col("rank") <= F.floor(F.col("many") * percent / 100))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))
