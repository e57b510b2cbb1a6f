"""Category indices, indicator slots and standardisation on small tables."""

import pytest
from pyspark.sql import functions as F

from churnwise.operators import encoding


def frame(spark, rows):
    return spark.createDataFrame(rows, "userId string, sessionId long, gender string, level string, platform string")


def test_vocabulary_ranks_by_count_then_value(spark):
    rows = [("u", i, g, "paid", p) for i, (g, p) in enumerate(
        [("M", "Mac"), ("F", "Mac"), ("F", "Linux"), ("M", "Windows"), ("Missing", "Windows"), ("M", "Linux")]
    )]
    vocab = encoding.fit_vocabulary(frame(spark, rows))
    assert vocab.labels["gender"] == ["M", "F", "Missing"]
    assert vocab.labels["platform"] == ["Linux", "Mac", "Windows"]
    indexed = encoding.index_categories(frame(spark, rows), vocab).orderBy("sessionId").collect()
    assert [r["genderIndex"] for r in indexed] == [0.0, 1.0, 1.0, 0.0, 2.0, 0.0]


def test_null_category_fails_the_job(spark):
    rows = [("u", 1, "M", "paid", "Mac"), ("u", 2, None, "paid", "Mac")]
    vocab = encoding.Vocabulary({"gender": ["M"], "level": ["paid"], "platform": ["Mac"]})
    with pytest.raises(Exception):
        encoding.index_categories(frame(spark, rows), vocab).collect()


def test_unseen_category_gets_zero_indicators(spark):
    vocab = encoding.Vocabulary({"gender": ["M", "F"], "level": ["paid", "free"], "platform": ["Mac"]})
    df = frame(spark, [("u", 1, "X", "paid", "Other")]).withColumns(
        {c: F.lit(1) for c in encoding.NUMERIC_FEATURES}
    )
    wide, names = encoding.with_slots(df, vocab, ["userId", "sessionId"])
    long = {r["name"]: r["value"] for r in encoding.to_long(wide, names, ["userId", "sessionId"]).collect()}
    assert long["gender=M"] == 0.0 and long["gender=F"] == 0.0 and long["platform=Mac"] == 0.0
    assert long["level=paid"] == 1.0
    assert len(long) == len(encoding.NUMERIC_FEATURES) + 5


def test_standardize_uses_sample_deviation_and_zero_for_constants(spark):
    wide = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "slot_0 double, slot_1 double")
    stats = encoding.fit_standardizer(wide, 2)
    assert stats[0] == pytest.approx((2.0, 1.0)) and stats[1][1] == 0.0
    out = encoding.standardize(wide, stats).collect()
    assert [r["slot_0"] for r in out] == pytest.approx([-1.0, 0.0, 1.0])
    assert all(r["slot_1"] == 0.0 for r in out)
