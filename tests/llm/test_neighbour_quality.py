"""Quality scores on texts that were not learnt from."""

import random

import pytest
from pyspark.sql import functions as F

from churnwise.llm import neighbour_quality

random.seed(11)
SYLLABLES = ["ba", "lo", "ni", "te", "ru", "so", "mi", "ka"]


def prose(words):
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(words))


def junk(words):
    kind = random.randrange(3)
    text = prose(words)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " ### "), " ".join([prose(1)] * words)][kind]


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up prose (label 1) and junk (label 0), and a column whose name the operator uses inside."""
    rows = [(i, prose(60 + i % 90), 1) if i % 4 else (i, junk(60 + i % 90), 0) for i in range(600)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, good int, score string").repartition(4)


def test_held_out_texts_are_told_apart(texts):
    docs, labels = texts.drop("good"), texts.select("doc_id", "good")
    examples = neighbour_quality.labelled_examples(docs, labels.where("doc_id % 3 > 0"), "good")
    assert examples.count() == 400
    scored = neighbour_quality.score_quality(docs, examples).where("doc_id % 3 = 0").join(labels, "doc_id")
    assert scored.where((F.col("score") >= 0.7) == (F.col("good") == 1)).count() >= 0.97 * 200
    assert scored.where("score < 0 or score > 1 or score is null").isEmpty()


def test_number_of_examples_is_bounded(texts, monkeypatch):
    monkeypatch.setattr(neighbour_quality, "EXAMPLES", 100)
    found = neighbour_quality.labelled_examples(texts, texts.select("doc_id", "good"), "good").count()
    assert 60 < found < 140


def test_odd_texts_and_no_examples(spark, texts):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a"), (2, "long text " * 300_000), (2, "long text " * 300_000)], "doc_id long, text string")
    examples = texts.select("text", F.col("good").alias("label"))
    scores = neighbour_quality.score_quality(odd, examples).collect()
    assert len(scores) == 5 and all(0 <= r["score"] <= 1 for r in scores)
    assert [r["score"] for r in scores if r["doc_id"] == 1] == pytest.approx([0.75, 0.75])
    assert len({r["score"] for r in scores if r["doc_id"] == 2}) == 1
    assert {r["score"] for r in neighbour_quality.score_quality(odd, examples.limit(0)).collect()} == {0.5}
    assert neighbour_quality.score_quality(odd.limit(0), examples).count() == 0
