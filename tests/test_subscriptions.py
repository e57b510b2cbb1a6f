"""Tier periods, movements, survival, page paths and offers on small logs with known answers."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from churnwise import catalog
from churnwise.operators import paths, subscriptions
from churnwise.plans import offers

from actions import DAY, HOUR, MONDAY, log_of

LEFT = "Cancellation Confirmation"


def at(offset):
    return datetime(2025, 3, 10) + timedelta(milliseconds=offset)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


HISTORY = [
    {"userId": "a", "ts": HOUR, "level": "free"},
    {"userId": "a", "ts": 2 * HOUR, "level": "free", "page": "Submit Upgrade"},
    {"userId": "a", "ts": 2 * HOUR + 5, "level": "paid"},
    {"userId": "a", "ts": 9 * DAY, "level": "paid", "page": LEFT},
    {"userId": "a", "ts": 9 * DAY, "level": "paid", "page": LEFT, "sessionId": 2},
    {"userId": "a", "ts": 20 * DAY, "level": "paid", "sessionId": 3},
    {"userId": "b", "ts": -DAY, "level": "paid"},
    {"userId": "b", "ts": 15 * DAY, "level": "free"},
    {"userId": "", "ts": 3, "level": "free"},
    {"userId": None, "ts": 3, "level": "free"},
    {"userId": "b", "ts": None, "level": "free"},
]


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_periods_do_not_depend_on_repeats_or_order(spark, seed):
    rows = list(HISTORY)
    if seed is not None:
        rows += random.Random(seed).choices(rows, k=8)
        random.Random(seed).shuffle(rows)
    found = sorted(rows_of(subscriptions.subscription_periods(log_of(spark, rows).repartition(4))))
    assert found == [
        ("a", 1, "free", at(HOUR), at(2 * HOUR + 5), "switched"),
        ("a", 2, "paid", at(2 * HOUR + 5), at(9 * DAY), "cancelled"),
        ("a", 3, "paid", at(20 * DAY), None, None),
        ("b", 1, "paid", at(-DAY), at(15 * DAY), "switched"),
        ("b", 2, "free", at(15 * DAY), None, None),
    ]


def test_only_hours_with_a_change_are_put_in_order(spark, monkeypatch):
    rows = [{"userId": "a", "ts": i * HOUR // 10, "level": "paid"} for i in range(200)]
    ordered, put_in_order = [], subscriptions._ordered_runs
    monkeypatch.setattr(subscriptions, "_ordered_runs", lambda rows: ordered.append(rows.count()) or put_in_order(rows))
    found = rows_of(subscriptions.subscription_periods(log_of(spark, rows + [{"userId": "a", "ts": 5 * HOUR + 1, "level": "free"}])))
    assert ordered == [11]
    assert sorted(r[1:3] for r in found) == [(1, "paid"), (2, "free"), (3, "paid")]


def test_many_hours_with_a_change_do_not_sort_the_log(spark, monkeypatch):
    looked_up, put_in_order = [], subscriptions._ordered_runs
    monkeypatch.setattr(subscriptions, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(subscriptions, "_ordered_runs", lambda rows: looked_up.append(rows) or put_in_order(rows))
    table = subscriptions.subscriber_movements(log_of(spark, HISTORY))
    plan = looked_up[0]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert [r["paying_after"] for r in table.orderBy("week_start").collect()] == [1, 2, 1, 1]


def test_movements_do_not_put_steady_accounts_in_order(spark, monkeypatch):
    ordered, put_in_order = [], subscriptions._ordered_runs
    monkeypatch.setattr(subscriptions, "_ordered_runs", lambda rows: ordered.append(rows.count()) or put_in_order(rows))
    log = log_of(spark, [{"userId": str(i % 3), "ts": i * HOUR, "level": "paid"} for i in range(30)])
    assert [r["joined"] for r in subscriptions.subscriber_movements(log).collect()] == [3]
    assert ordered == [0]


def test_movements_balance_and_keep_quiet_weeks(spark):
    table = subscriptions.subscriber_movements(log_of(spark, HISTORY)).orderBy("week_start").drop("monthly_revenue")
    weeks = [r[1:] for r in rows_of(table)]
    # before, joined, returned, downgraded, cancelled, after
    assert weeks == [(0, 1, 0, 0, 0, 1), (1, 1, 0, 0, 0, 2), (2, 0, 0, 0, 1, 1), (1, 0, 1, 1, 0, 1)]
    assert subscriptions.subscriber_movements(log_of(spark, [])).count() == 0


def test_observed_days_equal_a_count_by_hour(spark):
    rows = [
        {"userId": "a", "ts": 0, "registration": -40 * DAY},
        {"userId": "a", "ts": 10 * DAY, "registration": -20 * DAY, "page": LEFT},  # registered again
        {"userId": "a", "ts": 35 * DAY, "registration": -40 * DAY},  # a return
        {"userId": "b", "ts": -DAY, "registration": 2 * DAY},  # acts before it registers
        {"userId": "b", "ts": 50 * DAY, "registration": 2 * DAY},
        {"userId": "c", "ts": 5 * DAY, "registration": 9 * DAY, "page": LEFT},  # leaves before it registers
        {"userId": "d", "ts": 5 * DAY, "level": "free"},
        {"userId": "e", "ts": 60 * DAY, "registration": None},
    ]
    found = rows_of(subscriptions.subscriber_survival(log_of(spark, rows + rows[:3])).orderBy("tenure_month"))
    hours, cancelled = {}, {1: 1}
    for registered, start, end in ((-40, 0, 10), (2, 2, 50)):
        for hour in range(start * 24, end * 24):
            month = (hour - registered * 24) // (30 * 24)
            hours[month] = hours.get(month, 0) + 1
    hazard = 0.0
    assert [r[0] for r in found] == sorted(hours)
    for month, days, gone, share in found:
        hazard += 30 * cancelled.get(month, 0) / (hours[month] / 24)
        assert (days, gone) == (hours[month] / 24, cancelled.get(month, 0))
        assert share == pytest.approx(math.exp(-hazard))


def test_steps_with_ties_repeats_and_single_actions(spark):
    rows = [
        {"userId": "a", "ts": 5, "itemInSession": 1, "page": "Home"},
        {"userId": "a", "ts": 5, "itemInSession": 1, "page": "About"},  # same place and time: by name
        {"userId": "a", "ts": None, "itemInSession": 1, "page": "Help"},  # no time: last of its place
        {"userId": "a", "ts": 6, "itemInSession": 2, "page": "Home"},
        {"userId": "a", "ts": 7, "itemInSession": 3, "page": "Home"},
        {"userId": "a", "ts": 8, "itemInSession": 4, "page": "Home"},
        {"userId": "a", "ts": 9, "sessionId": 2, "page": LEFT},
        {"userId": "b", "ts": 5, "itemInSession": 1, "page": "About"},
        {"userId": "b", "ts": 6, "itemInSession": 2, "page": "Home"},
    ]
    log = log_of(spark, rows + rows[:2])
    from churnwise.operators.cleaning import clean_events

    assert sorted(rows_of(paths.session_page_paths(clean_events(log)))) == [
        ("About", "Home", 1, 1), ("Help", "Home", 1, 0), ("Home", "Help", 1, 0), ("Home", "Home", 1, 0),
    ]


def test_offer_of_a_worked_example(spark):
    # One cancellation in 300 observed days: a monthly rate of 0.1 in the first month, none in the second.
    values = offers.remaining_values([(0, 300.0, 1), (1, 600.0, 0)], price=10.0, months=2, annual_rate=0.0)
    assert values == pytest.approx([10 + 10 * math.exp(-0.1), 20.0, 10 + 10 * math.exp(-1 / 30)])
    states = spark.createDataFrame(
        [("a", 0.5, "paid", 1), ("b", 0.01, "paid", 1), ("c", 0.9, "free", 1), ("d", 1.0, None, 40)],
        "userId string, churn_probability double, level string, tenure_month int",
    )
    found = {r["userId"]: r for r in offers.priced(states, values, price=10.0, half_kept=5.0).collect()}
    gains = {x: 0.5 * (1 - 0.5 ** (x / 5)) * (20 - x) - 0.5 * x for x in range(11)}
    best = max(gains, key=gains.get)
    assert (found["a"]["offer"], found["a"]["expected_gain"]) == (best, pytest.approx(gains[best]))
    assert (found["b"]["offer"], found["c"]["offer"], found["c"]["lifetime_value"]) == (0, 0, 0)
    assert found["d"]["lifetime_value"] == pytest.approx(values[2]) and found["d"]["offer"] > 0


def test_state_is_that_of_the_time_of_scoring(spark):
    log = log_of(spark, HISTORY)
    times = {"a": 15 * DAY, "b": 14 * DAY, "z": 0}
    latest = spark.createDataFrame([(u, MONDAY + t) for u, t in times.items()], "userId string, ms long")
    found = offers.account_states(latest.select("userId", F.timestamp_millis("ms").alias("scoredAt")), log)
    assert sorted((r["userId"], r["level"], r["tenure_month"]) for r in found.collect()) == [("a", "none", 0), ("b", "paid", 0), ("z", None, 0)]


def test_every_scored_account_has_one_offer(spark):
    from compare import table_dir

    folder = table_dir("odd")
    found = catalog.account_offer_pricing(spark, folder)
    accounts = spark.read.parquet(f"{folder}/scored_sessions.parquet").select("userId").distinct()
    assert found.where("offer is null or expected_gain < 0").isEmpty()
    assert sorted(r[0] for r in found.select("userId").collect()) == sorted(r[0] for r in accounts.collect())
