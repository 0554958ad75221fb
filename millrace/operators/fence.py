"""Keep costly expressions from being re-evaluated by later filters.

The optimizer pushes a filter below the projections that define its columns and
substitutes their expressions, so a filter on a field decoded from JSON would parse the
JSON again, once per reference. Passing the rows through a generator (``inline`` of a
one-element array) ends the pushdown: the decoded columns are computed once, and the
filter runs on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, evaluated before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
