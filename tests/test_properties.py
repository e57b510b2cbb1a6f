"""Laws that hold whatever the data: orderings, splits, folds, round trips."""

import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import table_dir
from churnwise import catalog
from churnwise.operators import cleaning, ordering, sampling
from churnwise.sources.log import read_event_log, read_table
from churnwise.sources.schema import LOG_COLUMNS



def test_running_totals_match_a_window_across_many_ranges(spark):
    rng = random.Random(7)
    rows = [(k, float(i) + rng.random() / 2, rng.randint(0, 3)) for k in ("a", "b") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, x double, v long")
    got = ordering.running_totals(df, ["k"], "x", ["v"], ranges=64, rows_per_range=100)
    brute = df.withColumns(
        {
            "want": F.sum("v").over(Window.partitionBy("k").orderBy("x")),
            "pos": F.row_number().over(Window.partitionBy("k").orderBy("x")),
        }
    )
    diff = got.join(brute, ["k", "x"]).where((F.col("cum_v") != F.col("want")) | (F.col("cum_rows") != F.col("pos")))
    assert got.count() == df.count()
    assert diff.count() == 0


def test_running_totals_break_ties_inside_a_range(spark):
    rows = [("s", i % 10, f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, x long, t string")
    got = ordering.running_totals(df, ["k"], "x", [], ranges=8, rows_per_range=50, tiebreak=["t"])
    positions = sorted(r["cum_rows"] for r in got.collect())
    assert positions == list(range(1, 501))


@pytest.fixture(scope="module")
def split(spark):
    folder = table_dir("sf0.001")
    return catalog._split(spark, folder)


def test_split_keeps_accounts_whole_and_covers_every_session(spark, split):
    labelled = catalog._labelled(spark, table_dir("sf0.001"))
    assert split.count() == labelled.count()
    per_account = split.groupBy("userId").agg(F.count_distinct("split").alias("n"), F.count_distinct("fold").alias("f"))
    assert per_account.where("n > 1 OR f > 1").count() == 0


def test_split_does_not_depend_on_partitioning(spark, split):
    labelled = catalog._labelled(spark, table_dir("sf0.001"))
    shuffled = sampling.stratified_user_split(labelled.repartition(5, "sessionId").orderBy(F.rand(3)))
    a = {(r["userId"], r["split"], r["fold"]) for r in split.select("userId", "split", "fold").distinct().collect()}
    b = {(r["userId"], r["split"], r["fold"]) for r in shuffled.select("userId", "split", "fold").distinct().collect()}
    assert a == b


def test_fold_sizes_differ_by_at_most_one_account(split):
    sizes = split.where("split = 'train'").groupBy("stratum", "fold").agg(F.count_distinct("userId").alias("n"))
    per_stratum = sizes.groupBy("stratum").agg((F.max("n") - F.min("n")).alias("spread"))
    assert all(r["spread"] <= 1 for r in per_stratum.collect())


def test_every_training_session_is_validation_once(spark, split):
    rounds = sampling.fold_train_sets(split)
    per = rounds.groupBy("userId", "sessionId").agg(F.count_if(F.col("role") == "validation").alias("v"), F.count(F.lit(1)).alias("n"))
    assert per.where("v != 1 OR n != 3").count() == 0


def test_json_round_trip_keeps_every_row(spark):
    folder = table_dir("odd")
    log = read_table(spark, folder, "listen_events")
    out = os.path.join(tempfile.mkdtemp(prefix="roundtrip-"), "log")
    log.write.json(out)
    back = read_event_log(spark, out, "json")
    assert back.columns == LOG_COLUMNS
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_dedup_copies_sum_to_the_input(spark):
    log = read_table(spark, table_dir("odd"), "listen_events")
    dedup = cleaning.dedup_events(log)
    assert dedup.agg(F.sum("copies")).first()[0] == log.count()
    assert dedup.count() == log.distinct().count()


def test_deviations_sum_to_zero_per_account(spark):
    dev = catalog.session_deviation(spark, table_dir("sf0.001"))
    sums = dev.groupBy("userId").agg(F.abs(F.sum("deviation_from_avg_length")).alias("l"), F.abs(F.sum("deviation_from_avg_songs")).alias("s"))
    assert sums.where("l > 1e-6 OR s > 1e-6").count() == 0


@pytest.mark.parametrize("name", ["session_features", "churn_labels", "roc_curve", "stratified_user_split"])
def test_plans_have_no_python_udf(spark, name):
    df = getattr(catalog, name)(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_raw_log_crosses_one_exchange_before_the_session_rollup(spark):
    from churnwise.operators import sessions

    log = read_table(spark, table_dir("sf0.001"), "listen_events")
    plan = sessions.rolled_sessions(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Scan parquet") == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_evaluation_stays_within_its_bounds(spark, folder):
    from churnwise.operators import metrics

    d = table_dir(folder)
    exact = {r["modelVersion"]: r["auc"] for r in catalog.roc_auc(spark, d).collect()}
    approx = {r["modelVersion"]: r["auc"] for r in catalog.approx_roc_auc(spark, d).collect()}
    assert set(exact) == set(approx)
    for version, auc in exact.items():
        assert (auc is None) == (approx[version] is None)
        if auc is not None:
            assert abs(approx[version] - auc) <= 0.01
    curve = catalog._curve(spark, d)
    points = metrics.approx_roc_points(catalog._eval_rows(spark, d))
    per_version = points.groupBy("modelVersion").count().collect()
    assert all(r["count"] <= 1000 for r in per_version)
    full = metrics.roc_points(curve, drop_intermediate=False).where("threshold IS NOT NULL")
    best = metrics.threshold_for_recall(full)
    approx_t = metrics.approx_threshold_for_recall(points)
    joined = approx_t.join(best.withColumnRenamed("threshold", "exact_t"), ["modelVersion", "target"]).join(
        full.select("modelVersion", F.col("threshold").alias("exact_t"), F.col("fpr").alias("exact_fpr")),
        ["modelVersion", "exact_t"],
        "left",
    )
    for r in joined.collect():
        if r["exact_t"] is None:
            assert r["threshold"] is None
        else:
            assert r["tpr"] >= r["target"] and r["fpr"] <= r["exact_fpr"] + 0.01


def test_validation_splits_the_log_into_clean_and_quarantine(spark):
    from churnwise.plans import validation

    log = read_table(spark, table_dir("odd"), "listen_events")
    path = os.path.join(tempfile.mkdtemp(prefix="validation-"), "log")
    tagged = validation.validate_log(log, path)
    clean = validation.clean_log(spark, path)
    bad = validation.quarantine(spark, path)
    assert clean.count() + bad.count() == log.count() == tagged.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert clean.columns == LOG_COLUMNS
    assert bad.count() > 0


def test_running_totals_match_brute_force_on_random_inputs(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(
        st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50), st.integers(0, 9)), min_size=1, max_size=80),
        st.integers(1, 6),
    )
    def check(rows, per_range):
        unique = {}
        for k, x, v in rows:
            unique[(k, x)] = v
        data = [(k, float(x), v) for (k, x), v in unique.items()]
        df = spark.createDataFrame(data, "k string, x double, v long")
        got = {
            (r["k"], r["x"]): (r["cum_v"], r["cum_rows"])
            for r in ordering.running_totals(df, ["k"], "x", ["v"], ranges=16, rows_per_range=per_range).collect()
        }
        for k in {k for k, _, _ in data}:
            running, pos = 0, 0
            for _, x, v in sorted((d for d in data if d[0] == k), key=lambda d: d[1]):
                running += v
                pos += 1
                assert got[(k, x)] == (running, pos)

    check()
