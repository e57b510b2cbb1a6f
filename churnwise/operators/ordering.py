"""Running totals in a global sort order without a single-task window.

A window ordered over a whole partition key (for example every score of one
model version) runs in one task. ``running_totals`` instead cuts the order
into ranges at approximate quantiles of the ordering column, sums inside each
(key, range) with a bounded window, and adds the totals of all earlier ranges
from a small per-(key, range) table. The result is exact; the quantiles only
decide how evenly the work is spread.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most ranges per ordering; the offset table holds (keys x ranges) rows.
DEFAULT_RANGES = 1024
# Target rows per range. An input this small is summed in one window per key.
ROWS_PER_RANGE = 100_000
# Narrow tables (keys and a few numbers, under ~100 bytes a row) up to this
# many rows are broadcast; beyond it they are joined with a shuffle.
BROADCAST_ROWS = 1_000_000
# The same limit for wide rows such as whole log actions (~0.5 KB a row).
WIDE_BROADCAST_ROWS = 100_000


def range_ids(df: DataFrame, order_col: str, ranges: int = DEFAULT_RANGES, target: str = "_range") -> DataFrame:
    """Tag each row with the index of its quantile range of ``order_col``."""
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted({q for q in df.approxQuantile(order_col, probs, 1.0 / (4 * ranges)) if q is not None})
    splits = [float("-inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol=target, handleInvalid="keep")
    return bucketizer.transform(df)


def running_totals(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_cols: list[str],
    ranges: int = DEFAULT_RANGES,
    rows_per_range: int = ROWS_PER_RANGE,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``keys`` whose
    ``order_col`` is at most this row's (ascending, inclusive).

    Rows must be unique per (keys, order_col, *tiebreak); ``tiebreak`` columns
    order rows with equal ``order_col`` (equal values always share a range).
    Also adds ``cum_rows``, the
    1-based position of the row in that order. The number of ranges follows
    the input size (one range per ``ROWS_PER_RANGE`` rows, at most
    ``ranges``), so every window partition stays bounded; pass a
    materialized ``df``, since its size is counted first.
    """
    n_ranges = min(ranges, max(1, -(-df.count() // rows_per_range)))
    base = df.withColumn("_one", F.lit(1))
    if n_ranges == 1:
        tagged = base.withColumn("_range", F.lit(0.0))
    else:
        tagged = range_ids(base, order_col, n_ranges)
    sums = value_cols + ["_one"]
    inside = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_col, *(tiebreak or []))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = tagged.withColumns({f"_run_{c}": F.sum(c).over(inside) for c in sums})
    totals = tagged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    if offsets.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, [*keys, "_range"])
    out = joined.withColumns({f"cum_{c}": F.col(f"_run_{c}") + F.col(f"_off_{c}") for c in value_cols})
    out = out.withColumn("cum_rows", F.col("_run__one") + F.col("_off__one"))
    return out.drop("_one", "_range", *[f"_run_{c}" for c in sums], *[f"_off_{c}" for c in sums])
