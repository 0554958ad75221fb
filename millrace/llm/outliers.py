"""Quality rules: documents whose text statistics are far from those of their kind.

For each language and source, the centre and scatter of the statistics come from the
minimum covariance determinant method: the estimate that the most tightly packed three
quarters of the documents give, so that junk cannot hide itself by shifting the average.
A document is rejected when its Mahalanobis distance from that centre is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from millrace.llm.arrow_text import IS_SPACE, Words, blocks, shingles, utf8
from millrace.session import checkpoint_root

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
# Share of a group's documents that its estimate rests on, and rounds of refining it.
CORE = 0.75
ROUNDS = 4
# Groups of fewer documents use the estimate of their language, or else of all documents.
MIN_GROUP = 200
# Parts into which the rows of a group may be divided among tasks.
SHARES = 32
# Least standard deviation of each feature: most clean texts have no symbols or repeats at
# all, and without a floor the first one would be infinitely far away.
FLOORS = [0.5, 0.12, 0.05, 0.25, 0.2]
MAX_DISTANCE = 5.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(SYMBOLS)] = True


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's stretch."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def repeated_words(words: Words) -> np.ndarray:
    """Per row, the words that lie in a run of ``WINDOW_WORDS`` words found twice or more in
    that row."""
    n = np.diff(words.first)
    runs, begins = shingles(words.hashes(), words.first, WINDOW_WORDS)
    row = np.repeat(np.arange(len(n)), np.diff(begins))
    order = np.lexsort((runs, row))
    same = (runs[order][1:] == runs[order][:-1]) & (row[order][1:] == row[order][:-1])
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    at = at - begins[row[at]] + words.first[row[at]]
    covered = np.zeros(len(words) + 1, np.int8)
    for k in range(WINDOW_WORDS):
        covered[at + k] = 1
    return row_sums(covered[:-1].astype(bool), words.first)


def line_counts(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier one."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input without its text, with the counts of ``COUNTS`` for every whole text, which
    replace columns of the same names. A null text has no words."""
    keep = [c for c in docs.columns if c != text_col and c not in COUNTS]
    source = docs.select(F.struct(*keep).alias("rest"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            words, text = Words(data, offsets), data.tobytes()
            lines = np.array([line_counts(text[a:b]) for a, b in zip(offsets, offsets[1:])])
            counts = {
                "n_words": np.diff(words.first),
                "word_chars": row_sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                "n_symbols": row_sums(IS_SYMBOL[data], offsets),
                "n_dup_lines": lines[:, 1],
                "n_lines": lines[:, 0],
                "n_repeat_words": repeated_words(words),
            }
            columns = [block.column("rest"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", *COUNTS])

    kind = source.schema["rest"].dataType.simpleString()
    return source.mapInArrow(count, f"rest {kind}, " + ", ".join(f"{c} long" for c in COUNTS)).select("rest.*", *COUNTS)


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> list[Column]:
    """Statistics transformed so that clean documents are spread about evenly around their
    centre: logarithms of sizes, square roots of shares."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log1p("n_words"), F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_repeat_words") / words),
    ]


SIZE = len(FLOORS)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def squared_distance(x: Column, model: Column) -> Column:
    """``model`` holds the centre, then the upper triangle of the inverse scatter."""
    off = [x[i] - model[i] for i in range(SIZE)]
    terms = [(1 if i == j else 2) * model[SIZE + k] * off[i] * off[j] for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def fitted(means: pd.Series, products: pd.Series) -> pd.Series:
    """Model from the mean features and the mean products of feature pairs."""
    def fit(mean: np.ndarray, product: np.ndarray) -> np.ndarray:
        scatter = np.zeros((SIZE, SIZE))
        for (i, j), p in zip(PAIRS, product):
            scatter[i, j] = scatter[j, i] = p - mean[i] * mean[j]
        inverse = np.linalg.inv(scatter + np.diag(np.square(FLOORS)))
        return np.concatenate([mean, [inverse[i, j] for i, j in PAIRS]])
    return pd.Series([fit(m, p) for m, p in zip(means, products)])


def with_group_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join ``values``, one row per group, to all rows of the groups. A group may hold a large
    part of all rows, so each of its shares gets a copy of the values and may go to a task of
    its own. The many joins of small values would fill the session's memory as broadcasts; here
    the tasks hold them."""
    copies = values.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.join(copies.hint("shuffle_hash"), [key, "share"])


def robust_models(rows: DataFrame) -> DataFrame:
    """``(group, model)`` from rows ``(group, share, x)`` by the minimum covariance determinant.

    Starts at the medians, then repeatedly keeps the closest ``CORE`` of each group and
    estimates again from those, which never increases the determinant. Each round is a query of
    its own, as the plan of all rounds together is made anew after each of its many stages.
    """
    fit = F.pandas_udf(fitted, "array<double>")
    median = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(SIZE)])
    start = [F.lit(1 / f**2 if i == j else 0.0) for i, j in PAIRS for f in [FLOORS[i]]]
    models = rows.groupBy("group").agg(median.alias("m")).select("group", F.concat("m", F.array(*start)).alias("model"))
    for _ in range(ROUNDS):
        near = with_group_values(rows, models, "group").withColumn("d", squared_distance(F.col("x"), F.col("model")))
        models = near.groupBy("group").agg(F.first("model").alias("model"), F.percentile_approx("d", CORE, 1000).alias("limit"))
        core = with_group_values(rows, models, "group").where(squared_distance(F.col("x"), F.col("model")) <= F.col("limit") + 1e-9)
        means = F.array(*[F.sum(F.col("x")[i]) / F.count("*") for i in range(SIZE)])
        products = F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) / F.count("*") for i, j in PAIRS])
        models = core.groupBy("group").agg(means.alias("m"), products.alias("p")).select("group", fit("m", "p").alias("model")).checkpoint()
    return models


def levels_of(values: list[Column]) -> list[Column]:
    """The groups of a row, from that of all ``values`` to that of none."""
    part = lambda i, n: F.when(F.lit(i < n), values[i]).alias(f"part{i}")
    return [F.struct(*[part(i, n) for i in range(len(values))], F.lit(n).alias("depth")) for n in range(len(values), -1, -1)]


def grouped(rows: DataFrame, by: list[str]) -> DataFrame:
    """Adds to rows ``(row, share, x)`` the ``group`` that judges them: the values that ``row``
    has in ``by``, without the last ones where a group would have fewer than ``MIN_GROUP`` rows.
    ``groups`` has all groups that a row belongs to and that judge any row, so that a row judged
    by its language is compared with the whole language.

    Only the sizes are worked on for this, one row for each combination of values, and the
    rows are joined to the outcome once.
    """
    key = levels_of([F.col("row")[c] for c in by])[0]
    sizes = rows.groupBy(key.alias("key")).agg(F.count("*").alias("n"))
    levels = levels_of([F.col("key")[f"part{i}"] for i in range(len(by))])
    # Rows of the groups at each depth; the last level takes all that is left.
    whole = {len(by) - i: W.partitionBy(level) for i, level in enumerate(levels[1:-1], 1)}
    group = levels[-1]
    for depth, level in reversed(list(zip(range(len(by), 0, -1), levels))):
        size = F.sum("n").over(whole[depth]) if depth in whole else F.col("n")
        group = F.when(size >= MIN_GROUP, level).otherwise(group)
    sizes = sizes.withColumn("group", group)
    judges = lambda depth: F.max(F.col("group.depth") == depth).over(whole[depth]) if depth in whole else F.col("group.depth") == depth
    some = [F.when(judges(depth), level) for depth, level in zip(range(len(by), 0, -1), levels)]
    sizes = sizes.withColumn("groups", F.array_compact(F.array(*some, F.lit(None)))).checkpoint()
    if not sizes.where("group.depth = 0").isEmpty():
        sizes = sizes.withColumn("groups", F.concat("groups", F.array(levels[-1])))
    return with_group_values(rows.withColumn("key", key), sizes, "key").select("row", "share", "x", "group", "groups")


def judge_documents(docs: DataFrame, by: tuple[str, ...] = ("lang", "source"), text_col: str = "text") -> DataFrame:
    """The input without its text, with its text counts, ``base_failed``, ``distance`` (null
    if ``base_failed``) and ``kept``, one row per input row.

    ``by`` names the columns whose combinations are judged separately; null is a value of
    its own. Texts under ten words, empty and null ones among them, fail at once.
    """
    checkpoint_root(docs.sparkSession)
    counted = text_statistics(docs, text_col).withColumn("base_failed", base_failed())
    share = F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)).cast("int")
    rows = counted.select(F.struct("*").alias("row"), share.alias("share"), F.array(*features()).alias("x")).checkpoint()
    judged = grouped(rows.where(~F.col("row.base_failed")), list(by)).checkpoint()
    models = robust_models(judged.select(F.explode("groups").alias("group"), "share", "x"))
    distance = F.sqrt(squared_distance(F.col("x"), F.col("model")))
    judged = with_group_values(judged, models, "group").select("row", distance.alias("distance"))
    failed = rows.where("row.base_failed").select("row", F.lit(None).cast("double").alias("distance"))
    kept = F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False))
    own = [F.col("row")[c].alias(c) for c in counted.columns if c not in ("distance", "kept")]
    return judged.unionByName(failed).select(*own, "distance", kept.alias("kept"))
