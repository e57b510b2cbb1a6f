"""A retention offer of its own for every scored account.

The offer depends on how likely the account is to leave and on what it is still worth. Both
are taken as of the account's latest score: the tier and tenure it had then, the churn rate
that such scores turned out to mean, and the months that subscribers of its tenure still stay.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.economics import ANNUAL_RATE, MONTHS, PRICE
from churnwise.operators.monitoring import score_calibration
from churnwise.operators.subscriptions import MONTH_DAYS, MS_PER_DAY, subscriber_survival, subscription_periods

#: Discount that keeps half of the accounts that would leave; each further one of this size
#: halves the rest. Offers differ in how they persuade, so set it from own trials.
HALF_KEPT = 5.0


def remaining_values(
    survival: list[tuple[int, float, int]], price: float = PRICE, months: int = MONTHS, annual_rate: float = ANNUAL_RATE
) -> list[float]:
    """What an account is worth from each month of tenure on, over the next ``months``.

    ``survival`` has month, observed days and cancellations. Months without observations,
    and all after the last one, take the mean rate of cancellation; the final value is for those.
    """
    observed = sum(days for _, days, _ in survival)
    usual = MONTH_DAYS * sum(cancelled for *_, cancelled in survival) / observed if observed else 0.0
    rates = {month: MONTH_DAYS * cancelled / days for month, days, cancelled in survival}
    values = []
    for start in range(max(rates, default=-1) + 2):
        stays, value = 1.0, 0.0
        for k in range(months):
            value += price * stays / (1 + annual_rate) ** (k / 12)
            stays *= math.exp(-rates.get(start + k, usual))
        values.append(value)
    return values


def account_states(latest: DataFrame, events: DataFrame) -> DataFrame:
    """``latest`` (userId, scoredAt) with the tier that the account was on at that time and its tenure.

    ``level`` is null for an account that the log did not know yet, and 'none' after a cancellation.
    """
    periods = subscription_periods(events).join(latest.select("userId", "scoredAt"), "userId").where("started_at <= scoredAt")
    ended = (F.col("end_reason") == "cancelled") & (F.col("ended_at") <= F.col("scoredAt"))
    then = periods.groupBy("userId").agg(F.max_by(F.when(ended, "none").otherwise(F.col("level")), "period").alias("level"))
    registered = events.groupBy("userId").agg(F.min("registration").alias("registration"))
    days = (F.unix_millis("scoredAt") - F.col("registration")) / MS_PER_DAY
    tenure = F.greatest(F.coalesce(F.floor(days / MONTH_DAYS), F.lit(0)), F.lit(0)).cast("int")
    return latest.join(then, "userId", "left").join(registered, "userId", "left").withColumn("tenure_month", tenure).drop("registration")


def priced(states: DataFrame, values: list[float], price: float = PRICE, half_kept: float = HALF_KEPT) -> DataFrame:
    """``states`` with the offer, in whole currency units up to ``price``, that has the highest expected gain.

    An offer of x keeps a leaving account with probability 1 - 0.5 ** (x / half_kept) and then
    costs x, as it does for an account that would have stayed. Without a gain, or a paid
    subscription, the offer is 0.
    """
    worth = F.element_at(F.array(*[F.lit(v) for v in values]), F.least(F.col("tenure_month"), F.lit(len(values) - 1)) + 1)
    leaves = F.col("churn_probability")

    def outcome(offer: int):
        kept = 1 - 0.5 ** (offer / half_kept)
        gain = leaves * kept * (F.col("lifetime_value") - offer) - (1 - leaves) * offer
        return F.struct(gain.alias("gain"), F.lit(-float(offer)).alias("less"))

    best = F.greatest(*[outcome(x) for x in range(int(price) + 1)])
    subscribed = F.coalesce(F.col("level") == "paid", F.lit(True))
    chosen = states.withColumn("lifetime_value", F.when(subscribed, worth).otherwise(0.0)).withColumn("best", F.when(subscribed, best))
    return chosen.withColumns(
        {"offer": F.abs(F.coalesce("best.less", F.lit(0.0))), "expected_gain": F.coalesce("best.gain", F.lit(0.0))}
    ).drop("best")


def account_offers(scores: DataFrame, events: DataFrame) -> DataFrame:
    """One offer per scored account, from its latest score."""
    place = F.struct("scoredAt", "modelVersion", "probability_1", "sessionId")
    latest = scores.groupBy("userId").agg(F.max(place).alias("last")).select("userId", "last.*")
    rates = score_calibration(scores).select("modelVersion", "probability_1", "calibrated")
    rated = latest.join(rates, ["modelVersion", "probability_1"], "left")
    rated = rated.withColumn("churn_probability", F.coalesce("calibrated", "probability_1"))
    survival = subscriber_survival(events).select("tenure_month", "observed_days", "cancelled")
    values = remaining_values([tuple(row) for row in survival.collect()])  # one row per month of tenure
    return priced(account_states(rated, events), values).select(
        "userId", "sessionId", "modelVersion", "scoredAt", "churn_probability", "level", "tenure_month",
        "lifetime_value", "offer", "expected_gain",
    )
