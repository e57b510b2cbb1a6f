"""Session roll-ups in parts that can be merged, such as one per week or per batch of a stream.

Merging the parts of a session gives what rolling up all its actions at once would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.sessions import FIRST_VALUE_COLUMNS, PAGE_COLUMNS, STATUS_COLUMNS, first_value_key, rollup_aggregates

#: How the measures of two parts combine; the first values are the smallest of their keys.
MERGED = {"itemInSession": F.max, "length": F.sum, "numberOfSongs": F.sum, "ts": F.min, "_paid": F.max}


def session_parts(actions: DataFrame, keys: list[str], counts: bool = True) -> DataFrame:
    """Roll distinct, cleaned ``actions`` up per ``keys``, keeping what a later merge needs.

    ``counts`` adds the page and status counts.
    """
    firsts = [F.min(first_value_key(c)).alias(c) for c in FIRST_VALUE_COLUMNS]
    measures = rollup_aggregates(page_counts=counts, status_counts=counts)
    plain = measures[:4] + measures[4 + len(FIRST_VALUE_COLUMNS) :]
    return actions.groupBy(*keys).agg(*plain, *firsts, F.max((F.col("level") == "paid").cast("int")).alias("_paid"))


def merge_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One part per ``keys`` from several."""

    def merged(column: str) -> Column:
        how = F.min if column in FIRST_VALUE_COLUMNS else MERGED.get(column, F.sum)
        return how(column).alias(column)

    known = [*MERGED, *FIRST_VALUE_COLUMNS, *PAGE_COLUMNS, *STATUS_COLUMNS]
    return parts.groupBy(*keys).agg(*[merged(c) for c in parts.columns if c in known and c not in keys])


def as_sessions(parts: DataFrame) -> DataFrame:
    """Sessions with plain values from fully merged parts."""
    return parts.withColumns({c: F.col(c).getField("v") for c in FIRST_VALUE_COLUMNS})
