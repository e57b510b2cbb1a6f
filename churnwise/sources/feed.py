"""Parsing of the raw JSON feed into typed log rows.

Each feed line should be one JSON object with the keys of the log. Lines are
trimmed of white space (carriage returns included) and parsed into Spark's
VARIANT type, so the JSON type of every key can be checked without a Python
function: ``ts``, ``sessionId``, ``itemInSession`` and ``status`` must be JSON
integers (``ts`` may also be a string of digits), ``page`` a string, and the
``userId`` key must be present with a string value (empty allowed). Other keys
take their log types, absent keys give null and unknown keys are ignored.

A line that is not a JSON object is ``malformed``; a JSON object that breaks
the key rules is ``schema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.schema import LOG_FIELDS

INTEGER_KEYS = ["sessionId", "itemInSession", "status"]
STRING_KEYS = ["page", "userId"]


def _key(name: str) -> str:
    return f"_k_{name}"


def _json_type(name: str) -> Column:
    return F.schema_of_variant(F.col(_key(name)))


def _is(name: str, json_type: str) -> Column:
    return F.coalesce(_json_type(name) == json_type, F.lit(False))


def _as(name: str, type_name: str) -> Column:
    return F.try_variant_get(F.col(_key(name)), "$", type_name)


def _is_one_object(text: Column) -> Column:
    """Whether the text ends where its first object ends, however deep that is nested: the
    parser itself ignores what follows."""
    bare = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    braces = F.split(F.regexp_replace(bare, "[^{}]+", ""), "")

    def depth(open_ones: Column, brace: Column) -> Column:
        """Open objects after a brace; -1 before the first one and -2 once text follows the object."""
        first, inside = open_ones == -1, open_ones > 0
        after = F.when(brace == "{", open_ones + 1).otherwise(open_ones - 1)
        return F.when(brace == "", open_ones).when(first & (brace == "{"), 1).when(inside, after).otherwise(-2)

    return bare.startswith("{") & bare.endswith("}") & (F.aggregate(braces, F.lit(-1), depth) == 0)


def parse_feed(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Feed lines to (msgOffset, receivedAt, line, reason, <18 log columns>).

    ``reason`` is null for a valid line; the log columns are null for invalid
    ones. Text values are kept exactly as sent. Parsing is the CPU-heavy part,
    so the lines are first spread over ``partitions`` tasks (by default the
    cluster's parallelism) by offset; each key is extracted once per line.
    """
    n = partitions or lines.sparkSession.sparkContext.defaultParallelism
    spread = lines.repartition(n, "msgOffset")
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = spread.select("msgOffset", "receivedAt", "line", text.alias("_text"), F.try_parse_json(text).alias("_v"))
    keyed = parsed.select(
        "msgOffset",
        "receivedAt",
        "line",
        F.when(_is_one_object(F.col("_text")), F.schema_of_variant(F.col("_v"))).alias("_shape"),
        *[F.try_variant_get(F.col("_v"), f"$.{name}", "variant").alias(_key(name)) for name, _ in LOG_FIELDS],
    )
    ts_digits = _is("ts", "STRING") & F.coalesce(_as("ts", "string").rlike("^[0-9]+$"), F.lit(False))
    ts_digits = ts_digits & _as("ts", "string").try_cast("long").isNotNull()
    ok = _is("ts", "BIGINT") | ts_digits
    for key in INTEGER_KEYS:
        ok = ok & _is(key, "BIGINT")
    for key in STRING_KEYS:
        ok = ok & _is(key, "STRING")
    is_object = F.coalesce(F.col("_shape").startswith("OBJECT<"), F.lit(False))
    reason = F.when(~is_object, "malformed").when(~ok, "schema")
    values = []
    for name, dtype in LOG_FIELDS:
        if name == "ts":
            value = F.when(_is("ts", "STRING"), _as("ts", "string").try_cast("long")).otherwise(_as("ts", "long"))
        elif isinstance(dtype, T.StringType):
            value = _as(name, "string")
        else:
            value = _as(name, dtype.simpleString())
        values.append(F.when(reason.isNull(), value).alias(name))
    return keyed.select("msgOffset", "receivedAt", "line", reason.alias("reason"), *values)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), run by the tests, over views event_lines and listen_events.

_TEXT_COLUMNS = [n for n, t in LOG_FIELDS if isinstance(t, T.StringType)]


def _value_sql(name: str, dtype: T.DataType) -> str:
    if name == "ts":
        return "CAST(j->>'$.ts' AS BIGINT) AS ts"
    if isinstance(dtype, T.StringType):
        return f"j->>'$.{name}' AS {name}"
    sql_type = "DOUBLE" if isinstance(dtype, T.DoubleType) else "BIGINT"
    return f"TRY_CAST(j->>'$.{name}' AS {sql_type}) AS {name}"


FEED_PARSE_CTES = f"""
WITH trimmed AS (
  SELECT msgOffset, receivedAt, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM event_lines
),
guarded AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM trimmed
),
checked AS (
  SELECT *,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN NOT (
           (coalesce(json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'), false)
             OR (coalesce(json_type(j, '$.ts') = 'VARCHAR', false)
                 AND regexp_full_match(j->>'$.ts', '[0-9]+')))
           AND coalesce(json_type(j, '$.sessionId') IN ('BIGINT', 'UBIGINT'), false)
           AND coalesce(json_type(j, '$.itemInSession') IN ('BIGINT', 'UBIGINT'), false)
           AND coalesce(json_type(j, '$.status') IN ('BIGINT', 'UBIGINT'), false)
           AND coalesce(json_type(j, '$.page') = 'VARCHAR', false)
           AND coalesce(json_type(j, '$.userId') = 'VARCHAR', false)
         ) THEN 'schema'
    END AS reason
  FROM guarded
),
valid AS (
  SELECT msgOffset, {", ".join(_value_sql(n, t) for n, t in LOG_FIELDS)}
  FROM checked WHERE reason IS NULL
),
actions AS (
  SELECT {", ".join(n for n, _ in LOG_FIELDS)}, min(msgOffset) AS msgOffset FROM valid GROUP BY ALL
),
new_actions AS (
  SELECT * FROM actions a
  WHERE NOT EXISTS (
    SELECT 1 FROM listen_events l WHERE {" AND ".join(f"l.{n} IS NOT DISTINCT FROM a.{n}" for n, _ in LOG_FIELDS)}
  )
)"""

EVENT_FEED_INGEST_SQL = f"{FEED_PARSE_CTES}\nSELECT * FROM new_actions"
FEED_QUARANTINE_SQL = f"{FEED_PARSE_CTES}\nSELECT msgOffset, reason FROM checked WHERE reason IS NOT NULL"


def _upsert_sql() -> str:
    from churnwise.operators.labels import LABELLED_SESSION_BUILD_SQL

    columns = ", ".join(n for n, _ in LOG_FIELDS)
    body = LABELLED_SESSION_BUILD_SQL.replace("FROM listen_events", "FROM all_events").split("WITH", 1)[1]
    return (
        f"{FEED_PARSE_CTES},\n"
        f"all_events AS (SELECT {columns} FROM listen_events UNION ALL SELECT {columns} FROM new_actions),\n"
        f"{body}"
    )


SESSION_FEATURE_UPSERT_SQL = _upsert_sql()
