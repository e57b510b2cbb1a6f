"""Model inputs of a session: category indices, indicator slots, assembled and
standardised feature slots.

Categories (gender, tier, platform) are indexed by how many sessions hold each
value, most first, ties by value, with MLlib's ``StringIndexer``; its fitted
vocabulary is a handful of values per feature, the only thing that reaches the
driver. Every model input is a named *slot*: each numeric session feature and
one indicator per category value (``'platform=Mac'``). Slots are plain columns,
so assembling and standardising stay inside Spark's generated code; the long
(session, slot) layout of the query results is one ``explode`` away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.sessions import SESSION_FEATURE_COLUMNS

CATEGORY_COLUMNS = ["gender", "level", "platform"]
NON_FEATURE_COLUMNS = {
    "userId",
    "sessionId",
    "registration_date",
    "activity_date",
    "page_cancellation_confirmation",
    "churn",
    *CATEGORY_COLUMNS,
}
NUMERIC_FEATURES = [c for c in SESSION_FEATURE_COLUMNS if c not in NON_FEATURE_COLUMNS]


@dataclass(frozen=True)
class Vocabulary:
    """Category values per feature, in index order."""

    labels: dict[str, list[str]]

    def slot_names(self) -> list[str]:
        return NUMERIC_FEATURES + [f"{f}={v}" for f in CATEGORY_COLUMNS for v in self.labels[f]]


def fit_vocabulary(sessions: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> Vocabulary:
    """Fit the category order: most sessions first, ties by ascending value."""
    indexer = StringIndexer(
        inputCols=columns,
        outputCols=[f"{c}Index" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    )
    model = indexer.fit(sessions.select(*columns))
    return Vocabulary({c: list(labels) for c, labels in zip(columns, model.labelsArray)})


def index_categories(sessions: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Add ``<feature>Index`` (double) per category column.

    A null category fails the job, as an index for it is undefined.
    """
    vocab = vocab or fit_vocabulary(sessions)
    cols = {}
    for feature in CATEGORY_COLUMNS:
        col = F.col(feature)
        expr = F.raise_error(F.concat(F.lit(f"null or unseen {feature}: "), F.coalesce(col, F.lit("null"))))
        for i, value in reversed(list(enumerate(vocab.labels[feature]))):
            expr = F.when(col == value, F.lit(float(i))).otherwise(expr)
        cols[f"{feature}Index"] = expr.cast("double")
    return sessions.withColumns(cols)


def one_hot_long(indexed: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per (session, feature, slot) with value 1.0 on the session's
    index, 0.0 elsewhere; every slot kept."""
    entries = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(slot).alias("slot"),
            (F.col(f"{feature}Index") == float(slot)).cast("double").alias("value"),
        )
        for feature in CATEGORY_COLUMNS
        for slot in range(len(vocab.labels[feature]))
    ]
    out = indexed.select("userId", "sessionId", F.explode(F.array(*entries)).alias("_e"))
    return out.select("userId", "sessionId", "_e.feature", F.col("_e.slot").cast("int").alias("slot"), "_e.value")


def slot_columns(vocab: Vocabulary) -> list[tuple[str, Column]]:
    """(name, raw value) of every model input slot; a null numeric gives 0.0 and
    an unseen category gives all-zero indicators."""
    numeric = [(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in NUMERIC_FEATURES]
    indicators = [
        (f"{f}={v}", F.coalesce((F.col(f) == v).cast("double"), F.lit(0.0)))
        for f in CATEGORY_COLUMNS
        for v in vocab.labels[f]
    ]
    return numeric + indicators


def with_slots(sessions: DataFrame, vocab: Vocabulary, keep: list[str]) -> tuple[DataFrame, list[str]]:
    """Wide table of ``keep`` columns plus one ``slot_<i>`` column per slot."""
    slots = slot_columns(vocab)
    wide = sessions.select(*keep, *[expr.alias(f"slot_{i}") for i, (_, expr) in enumerate(slots)])
    return wide, [name for name, _ in slots]


def to_long(wide: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """(session, slot name, value) rows from the wide slot columns."""
    entries = F.array(
        *[F.struct(F.lit(n).alias("name"), F.col(f"slot_{i}").alias("value")) for i, n in enumerate(names)]
    )
    out = wide.select(*keep, F.explode(entries).alias("_e"))
    return out.select(*keep, "_e.name", "_e.value")


def fit_standardizer(train_wide: DataFrame, n_slots: int) -> list[tuple[float | None, float | None]]:
    """Mean and sample deviation per slot over training rows, in one aggregate.
    The result is two numbers per slot."""
    aggs = []
    for i in range(n_slots):
        aggs += [F.avg(f"slot_{i}"), F.stddev_samp(f"slot_{i}")]
    row = train_wide.agg(*aggs).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(n_slots)]


def standardize(wide: DataFrame, stats: list[tuple[float | None, float | None]]) -> DataFrame:
    """(value - mean) / deviation per slot; 0.0 when the deviation is 0 or
    undefined."""
    cols = {}
    for i, (mean, std) in enumerate(stats):
        if std is None or std == 0 or mean is None:
            cols[f"slot_{i}"] = F.lit(0.0)
        else:
            cols[f"slot_{i}"] = (F.col(f"slot_{i}") - F.lit(mean)) / F.lit(std)
    return wide.withColumns(cols)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over a view named listen_events.


def _encoding_sql() -> dict[str, str]:
    from churnwise.operators.sessions import SESSION_FEATURE_CTES
    from churnwise.operators.sampling import SPLIT_CTES

    ranks = ",\n".join(
        f"""{c}_rank AS (
  SELECT {c} AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS idx
  FROM features GROUP BY {c}
)"""
        for c in CATEGORY_COLUMNS
    )
    indexed = f"""{SESSION_FEATURE_CTES},
{ranks},
indexed AS (
  SELECT f.userId, f.sessionId, g.idx AS genderIndex, l.idx AS levelIndex, p.idx AS platformIndex
  FROM features f
  JOIN gender_rank g ON f.gender = g.value
  JOIN level_rank l ON f.level = l.value
  JOIN platform_rank p ON f.platform = p.value
)"""
    sizes = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST(count(*) AS INTEGER) AS n FROM {c}_rank" for c in CATEGORY_COLUMNS
    )
    one_hot = f"""{indexed},
sizes AS ({sizes}),
long_index AS (
  SELECT userId, sessionId, 'gender' AS feature, genderIndex AS idx FROM indexed
  UNION ALL SELECT userId, sessionId, 'level', levelIndex FROM indexed
  UNION ALL SELECT userId, sessionId, 'platform', platformIndex FROM indexed
)
SELECT li.userId, li.sessionId, li.feature, CAST(s.slot AS INTEGER) AS slot,
       CASE WHEN li.idx = s.slot THEN 1.0 ELSE 0.0 END AS value
FROM long_index li JOIN (SELECT feature, unnest(range(n)) AS slot FROM sizes) s USING (feature)
"""
    numeric_union = "\n  UNION ALL ".join(
        f"SELECT userId, sessionId, '{c}' AS name, coalesce(CAST({c} AS DOUBLE), 0.0) AS value FROM features"
        for c in NUMERIC_FEATURES
    )
    indicator_union = "\n  UNION ALL ".join(
        f"SELECT f.userId, f.sessionId, '{c}=' || r.value AS name, "
        f"CASE WHEN f.{c} = r.value THEN 1.0 ELSE 0.0 END AS value FROM features f CROSS JOIN {c}_rank r"
        for c in CATEGORY_COLUMNS
    )
    assembled_cte = f"""assembled AS (
  {numeric_union}
  UNION ALL {indicator_union}
)"""
    assemble = f"""{SESSION_FEATURE_CTES},
{ranks},
{assembled_cte}
SELECT userId, sessionId, name, value FROM assembled
"""
    standardize_sql = f"""{SPLIT_CTES},
{ranks},
{assembled_cte},
with_split AS (
  SELECT a.*, s.split FROM assembled a JOIN split_sessions s USING (userId, sessionId)
),
stats AS (
  SELECT name, avg(value) AS mu, stddev_samp(value) AS sd FROM with_split WHERE split = 'train' GROUP BY name
)
SELECT w.userId, w.sessionId, w.name, w.split,
  CASE WHEN st.sd IS NULL OR st.sd = 0 THEN 0.0 ELSE (w.value - st.mu) / st.sd END AS value
FROM with_split w LEFT JOIN stats st USING (name)
"""
    return {
        "INDEX_CATEGORIES_SQL": f"{indexed}\nSELECT * FROM indexed",
        "ONE_HOT_ENCODE_SQL": one_hot,
        "ASSEMBLE_FEATURES_SQL": assemble,
        "STANDARDIZE_FEATURES_SQL": standardize_sql,
    }


_SQL = _encoding_sql()
INDEX_CATEGORIES_SQL = _SQL["INDEX_CATEGORIES_SQL"]
ONE_HOT_ENCODE_SQL = _SQL["ONE_HOT_ENCODE_SQL"]
ASSEMBLE_FEATURES_SQL = _SQL["ASSEMBLE_FEATURES_SQL"]
STANDARDIZE_FEATURES_SQL = _SQL["STANDARDIZE_FEATURES_SQL"]
