"""Value of retention offers sent to predicted churners.

All inputs are confusion counts per (model version, recall target); the money
model is plain column arithmetic, with the prices as parameters:

* short-term benefit: a retained true churner pays the discounted price next
  month; each false positive costs the offer.
* lifetime benefit: a retained churner is worth ``price * months`` discounted
  by one month's share of the annual rate (the whole lifetime is discounted by
  a single month's factor); true positives bear no offer cost in this formula.
* revenue scenarios: offer spend and next-month revenue with and without
  offers; churners who get no offer bring nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE = 15.0
OFFER = 10.0
MONTHS = 12
ANNUAL_RATE = 0.05


def lifetime_value(price: float = PRICE, months: int = MONTHS, annual_rate: float = ANNUAL_RATE) -> float:
    return price * months / (1 + annual_rate) ** (1 / 12)


def short_term_benefit(counts: DataFrame, price: float = PRICE, offer: float = OFFER) -> DataFrame:
    value = F.col("tp") * (price - offer) - F.col("fp") * offer
    return counts.withColumn("short_term_benefit", value.cast("double"))


def lifetime_benefit(
    counts: DataFrame,
    price: float = PRICE,
    offer: float = OFFER,
    months: int = MONTHS,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    ltv = F.lit(lifetime_value(price, months, annual_rate))
    return counts.withColumns(
        {"ltv": ltv, "lifetime_benefit": (F.col("tp") * ltv - F.col("fp") * offer).cast("double")}
    )


def revenue_scenarios(
    counts: DataFrame, price: float = PRICE, offer: float = OFFER, group: str = "modelVersion"
) -> DataFrame:
    """Add offer spend, revenue with and without offers, and ``best``: the one
    target per group with the highest revenue with offers, ties to the lowest
    target. The window holds one row per target, so it is small."""
    offered = F.col("tp") + F.col("fp")
    out = counts.withColumns(
        {
            "offer_spend": (offered * offer).cast("double"),
            "revenue_with_offers": (F.col("tn") * price + offered * (price - offer)).cast("double"),
            "revenue_without_offers": ((F.col("tn") + F.col("fp")) * price).cast("double"),
        }
    )
    order = Window.partitionBy(group).orderBy(F.col("revenue_with_offers").desc(), F.col("target").asc())
    return out.withColumn("best", F.row_number().over(order) == 1)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named scored_sessions.


def _economics_sql() -> str:
    from churnwise.operators.metrics import EVAL_ROWS_CTE

    return EVAL_ROWS_CTE


SHORT_TERM_BENEFIT_SQL = f"""{_economics_sql()}
SELECT modelVersion, target, tp, fp, CAST(tp * (15 - 10) - fp * 10 AS DOUBLE) AS short_term_benefit
FROM metrics_f1
"""

LIFETIME_BENEFIT_SQL = f"""{_economics_sql()}
SELECT modelVersion, target, tp, fp, 15 * 12 / pow(1.05, 1.0 / 12) AS ltv,
       tp * (15 * 12 / pow(1.05, 1.0 / 12)) - fp * 10 AS lifetime_benefit
FROM metrics_f1
"""

REVENUE_SCENARIOS_SQL = f"""{_economics_sql()},
money AS (
  SELECT modelVersion, target,
    CAST(10 * (tp + fp) AS DOUBLE) AS offer_spend,
    CAST(15 * tn + (15 - 10) * (tp + fp) AS DOUBLE) AS revenue_with_offers,
    CAST(15 * (tn + fp) AS DOUBLE) AS revenue_without_offers
  FROM metrics_f1
)
SELECT *, row_number() OVER (PARTITION BY modelVersion ORDER BY revenue_with_offers DESC, target ASC) = 1 AS best
FROM money
"""

RETENTION_OFFER_REPORT_SQL = f"""{_economics_sql()},
money AS (
  SELECT *,
    CAST(tp * (15 - 10) - fp * 10 AS DOUBLE) AS short_term_benefit,
    tp * (15 * 12 / pow(1.05, 1.0 / 12)) - fp * 10 AS lifetime_benefit,
    CAST(10 * (tp + fp) AS DOUBLE) AS offer_spend,
    CAST(15 * tn + (15 - 10) * (tp + fp) AS DOUBLE) AS revenue_with_offers,
    CAST(15 * (tn + fp) AS DOUBLE) AS revenue_without_offers
  FROM report_metrics_f1
)
SELECT modelVersion, target, threshold, tp, fp, tn, fn, precision, recall, f1, short_term_benefit,
  lifetime_benefit, offer_spend, revenue_with_offers, revenue_without_offers,
  row_number() OVER (PARTITION BY modelVersion ORDER BY revenue_with_offers DESC, target ASC) = 1 AS best
FROM money
"""
