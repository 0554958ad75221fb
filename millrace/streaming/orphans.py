"""Child rows whose parent never arrives, told apart from those that only come first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphans_after_wait(children: DataFrame, parents: DataFrame, ref: str, parent_key: str, arrival: str = "arrival",
                       wait: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Streamed rows of ``children`` whose ``ref`` has no row in the stream ``parents`` that
    came earlier or up to ``wait`` later. Null references are no orphans.

    Both streams have an ``arrival`` time and may be read up to ``delay`` out of its order. A
    row is reported once, when the arrivals read are past its wait and the delay. Until then
    it is kept as state; of the parents, keys and times stay, as any later row may need them.

    Parent tables change rarely, so time has to go on with the children alone: the later of
    both watermarks counts. The setting is the session's and holds for queries started later.
    """
    spark = children.sparkSession
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    known = parents.select(F.col(parent_key).alias("_parent"), F.col(arrival).alias("_came")).withWatermark("_came", delay)
    waiting = children.where(F.col(ref).isNotNull()).withWatermark(arrival, delay)
    in_time = (F.col(ref) == F.col("_parent")) & (F.col("_came") <= F.col(arrival) + F.expr(f"INTERVAL {wait}"))
    return waiting.join(known, in_time, "left_outer").where("_parent IS NULL").select(*children.columns)
