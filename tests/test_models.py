"""Classifiers on small tables with a known answer."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import models


def toy(spark, n=60):
    # Separable by slot_0; slot_1 is noise and slot_2 constant (made up for the test).
    rows = [(i, float(i % 2), float(i % 2) * 3 + (i % 5) * 0.01, float(i % 7), 1.0, i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "sessionId long, label double, slot_0 double, slot_1 double, slot_2 double, fold int")


@pytest.mark.parametrize("kind", models.MODEL_KINDS)
def test_each_model_learns_a_separable_table(spark, kind):
    data = toy(spark)
    model = models.fit(data, 3, kind)
    scored = models.score(model, data)
    assert scored.where((F.col("probability_1") < 0) | (F.col("probability_1") > 1)).count() == 0
    wrong = scored.where(F.col("prediction") != F.col("label")).count()
    assert wrong == 0


def test_every_slot_has_one_named_coefficient(spark):
    names = ["signal", "noise", "constant"]
    coef = models.coefficients(models.fit(toy(spark), 3), names)
    got = {r["name"]: r for r in coef.collect()}
    assert set(got) == set(names) | {"intercept"}
    assert got["signal"]["rank"] == 1 or got["intercept"]["rank"] == 1
    assert got["constant"]["coefficient"] == pytest.approx(0.0)


def test_invalid_grid_fails_before_fitting():
    with pytest.raises(ValueError):
        models.tuning_grid(elastic_net_params=[0.0, 50.0])
    assert len(models.tuning_grid()) == 18


def test_grid_search_picks_the_earliest_best_setting(spark):
    grid = models.tuning_grid(reg_params=[0.0, 0.0], elastic_net_params=[0.0], max_iters=[50])
    table, best = models.grid_search(toy(spark), 3, grid)
    rows = table.collect()
    assert [r["chosen"] for r in rows] == [True, False]
    assert best == grid[0]


def test_grid_search_repeats_no_fit(spark, monkeypatch):
    fits, classifier = [], models.classifier
    monkeypatch.setattr(models, "classifier", lambda kind, setting=None, seed=1: fits.append(setting) or classifier(kind, setting, seed))
    grid = models.tuning_grid(reg_params=[0.0, 0.1], max_iters=[1, 100, 200])
    table, _ = models.grid_search(toy(spark), 3, grid, folds=1)
    fits = [s for s in fits if s]
    # One step never suffices, a hundred do for each of the three different penalties.
    assert len(fits) == len(set(fits)) and {s.max_iter for s in fits} == {1, 100, 200}
    assert {(s.reg_param, s.elastic_net_param) for s in fits} == {(0.0, 0.0), (0.1, 0.0), (0.1, 0.5)}
    aucs = {(r["regParam"], r["elasticNetParam"], r["maxIter"]): r["mean_auc"] for r in table.collect()}
    assert len(aucs) == len(grid) and None not in aucs.values()


def test_rows_of_a_fit_are_in_few_parts(spark):
    rows = models.in_large_parts(toy(spark).repartition(500))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and rows.count() == 60


def test_a_fit_that_ended_serves_higher_limits(spark, monkeypatch):
    fits, classifier = [], models.classifier
    monkeypatch.setattr(models, "classifier", lambda kind, setting=None, seed=1: fits.append(setting) or classifier(kind, setting, seed))
    table, _ = models.grid_search(toy(spark), 3, models.tuning_grid([0.1], [0.0], [100, 200]), folds=1)
    assert [s.max_iter for s in fits if s] == [100]
    assert len({r["mean_auc"] for r in table.collect()}) == 1


def test_cross_validation_reports_each_round_and_the_mean(spark):
    cv = models.cross_validate(toy(spark), 3, "logistic_regression").collect()
    rounds = sorted(r["fold_round"] for r in cv if r["fold_round"] is not None)
    assert rounds == [0, 1, 2]
    mean = [r for r in cv if r["fold_round"] is None][0]
    assert mean["auc"] == pytest.approx(sum(r["auc"] for r in cv if r["fold_round"] is not None) / 3)


def test_baseline_of_one_class_has_no_auc(spark):
    test = spark.createDataFrame([(0,), (0,)], "churn int")
    row = models.baseline_metrics(test).first()
    assert row["auc"] is None and row["weighted_f1"] == pytest.approx(1.0)


def test_importance_ranks_slots_only(spark):
    names = ["signal", "noise", "constant"]
    ranked = models.coefficients(models.fit(toy(spark), 3), names, intercept=False).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3]
    assert ranked[0]["name"] == "signal"


def log_loss(slots, label, weights):
    margin = slots @ weights
    return np.mean(np.logaddexp(0.0, margin) - label * margin)


def test_unregularised_fit_reaches_the_smallest_log_loss(spark):
    # Made-up rows: slots that add up to another one, nearly equal slots and a constant.
    random = np.random.default_rng(5)
    a, b, c = random.normal(size=(3, 2000))
    slots = np.column_stack([a, b, a + b, c, c + 0.003 * random.normal(size=2000), np.ones(2000)])
    label = (random.random(2000) < 1 / (1 + np.exp(2 - a + 2 * b - 0.5 * c))).astype(float)
    names = [f"s{i}" for i in range(6)]
    rows = np.column_stack([label, slots]).tolist()
    data = spark.createDataFrame(rows, ["label", *[f"slot_{i}" for i in range(6)]])
    got = {r["name"]: r["coefficient"] for r in models.unregularised_coefficients(data, names).collect()}
    assert set(got) == {*names, "intercept"} and got["s5"] == pytest.approx(0.0)

    scaled = (slots - slots.mean(0)) / np.maximum(slots.std(0, ddof=1), 1e-9)
    design = np.column_stack([scaled, np.ones(2000)])
    best = np.zeros(7)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-design @ best))
        best -= np.linalg.pinv(design.T @ (design * (p * (1 - p))[:, None])) @ (design.T @ (p - label))
    found = np.array([got[n] for n in [*names, "intercept"]])
    assert log_loss(design, label, found) <= log_loss(design, label, best) * 1.001
