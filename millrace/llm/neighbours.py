"""Give each row the text of the next row in id order, at any size of table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Bound of the table of range starts that is broadcast: 16 bytes for each range.
MAX_RANGES = 20_000
ROWS_PER_RANGE = 400


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``(range, id, text, peek)`` partitioned by range and sorted, so that within a
    partition each row is followed by the next one in id order.

    The rows of a range come together; after them come copies of the first rows of the next
    range, with ``peek`` true. Null ids come first, and rows with equal ids are ordered by
    a hash of their text. Range limits are quantiles of the ids, so gaps in the ids do no harm.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    key = F.coalesce(F.col("id").cast("long"), F.lit(-(2**63)))
    count = docs.count()
    n = max(1, min(MAX_RANGES, count // ROWS_PER_RANGE))
    shares = [i / n for i in range(1, n)]
    limits = docs.select(F.percentile_approx(key, shares, max(10_000, 5 * n))).first()[0] if shares and count else []
    limits = np.unique(np.array(limits or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids.to_numpy(), side="right").astype(np.int32))

    ranges = docs.select(key.alias("key")).withColumn("range", range_of("key"))
    starts = ranges.groupBy("range").agg(F.min("key").alias("key"))
    starts = starts.select("key", F.lag("range").over(W.orderBy("range")).alias("before")).dropna()
    placed = docs.withColumn("key", key).join(F.broadcast(starts), "key", "left").withColumn("range", range_of("key"))
    own = F.struct("range", F.lit(False).alias("peek"))
    ahead = F.struct(F.col("before").alias("range"), F.lit(True).alias("peek"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, ahead))
    return (
        placed.select("id", "key", "text", F.explode(places).alias("place"))
        .select("place.range", "place.peek", "id", "key", "text")
        .repartition("range")
        .sortWithinPartitions("range", "peek", "key", F.xxhash64("text"))
        .select("range", "peek", "id", "text")
    )
