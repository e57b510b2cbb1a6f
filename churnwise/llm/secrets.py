"""Secrets in texts: assignments, access keys, hex strings, and other random-looking tokens.

Exact rules find the first three. A further token is judged by how random it is. Its
encoding (hex, letters and digits, base64) is inferred from its characters, and three tests
compare it with random draws from that alphabet: a chi-squared test of uniform use, a runs
test and the serial correlation of neighbours. Tokens that fail are ordinary names and
numbers; a false-discovery procedure within each class of lengths decides which fail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.spans import apart_from, find_spans, in_order, mean_of
from churnwise.llm.texts import bind, id_and_text

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex")

#: Tokens to test: at least 20 characters, with a digit and a letter among them.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Expected share of random tokens that the tests take for ordinary ones.
FALSE_DISCOVERY_RATE = 0.05
#: Step of the deviances that are counted for the false-discovery procedure.
DEVIANCE_STEP, MAX_STEP = 0.25, 400


def exact_spans(text: Column) -> Column:
    return in_order(
        F.filter(
            find_spans(text, ASSIGN, "assign", 0), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED_VALUE, 1)) >= 12
        ),
        find_spans(text, ACCESS, "access", 1),
        find_spans(text, HEX, "hex", 2),
    )


def alphabet_of(token: Column) -> Column:
    """The smallest alphabet that has all characters of the token."""
    return (
        F.when(token.rlike("^[0-9a-f]+$"), ALPHABETS["hex"])
        .when(token.rlike("^[0-9a-z]+$"), ALPHABETS["lower"])
        .when(token.rlike("^[0-9A-Z]+$"), ALPHABETS["upper"])
        .when(token.rlike("^[0-9A-Za-z]+$"), ALPHABETS["alphanumeric"])
        .when(token.rlike("^[0-9A-Za-z+/]+$"), ALPHABETS["base64"])
        .otherwise(ALPHABETS["base64url"])
    )


def deviance(token: Column, alphabet: Column) -> Column:
    """Sum of the squared scores of the three tests, about chi-squared with 3 degrees if random."""
    n, k = F.length(token), F.length(alphabet)

    def combined(at: Column) -> Column:
        used = F.transform(F.split(alphabet, ""), lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
        squares = F.aggregate(used, F.lit(0.0), lambda a, b: a + b)
        uneven = (k * squares / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1))
        high = F.transform(at, lambda x: (x > k / 2).cast("int"))
        ups = F.aggregate(high, F.lit(0), lambda a, b: a + b)
        runs = F.lit(1) + F.aggregate(
            F.transform(high, lambda x, i: F.when(i > 0, (x != F.get(high, i - 1)).cast("int")).otherwise(0)), F.lit(0), lambda a, b: a + b
        )
        expected = F.lit(1) + 2.0 * ups * (n - ups) / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        serial = bind(
            mean_of(at.cast("array<double>")),
            lambda m: F.try_divide(
                F.aggregate(F.transform(at, lambda x, i: F.when(i > 0, (x - m) * (F.get(at, i - 1) - m)).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b),
                F.aggregate(F.transform(at, lambda x: (x - m) * (x - m)), F.lit(0.0), lambda a, b: a + b),
            ),
        )
        parts = [F.greatest(uneven, F.lit(0.0)), (runs - expected) / spread, F.coalesce(serial, F.lit(1.0)) * F.sqrt(n)]
        return sum((p * p for p in parts), F.lit(0.0))

    return bind(F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c)), combined)


def tested(span: Column) -> Column:
    """The span with the class of its length (doubling) and its deviance in steps."""
    token = F.regexp_replace(span["match"], "=+$", "")
    steps = bind(alphabet_of(token), lambda a: F.least(F.floor(deviance(token, a) / DEVIANCE_STEP), F.lit(MAX_STEP)))
    return F.struct(
        *[span[c].alias(c) for c in ("start", "end", "rank", "kind", "match")],
        F.floor(F.log2(F.length(token))).cast("int").alias("length_class"),
        steps.cast("int").alias("step"),
    )


def tail(deviance: float) -> float:
    """Chance that a chi-squared variable with 3 degrees of freedom is at least this large."""
    return math.erfc(math.sqrt(deviance / 2)) + math.sqrt(2 * deviance / math.pi) * math.exp(-deviance / 2)


def first_rejected_steps(counts: list[tuple[int, int, int]]) -> dict[int, int]:
    """Per length class the first deviance step that is not random (Benjamini-Hochberg).

    `counts` holds length class, step and number of tokens.
    """
    limits: dict[int, int] = {}
    for length_class in {c for c, _, _ in counts}:
        steps = sorted(((s, n) for c, s, n in counts if c == length_class), reverse=True)
        total, above = sum(n for _, n in steps), 0
        limits[length_class] = MAX_STEP
        for step, n in steps:
            above += n
            if tail(step * DEVIANCE_STEP) <= FALSE_DISCOVERY_RATE * above / total:
                limits[length_class] = min(limits[length_class], step)
    return limits


def other_tokens(text: Column, base: Column) -> Column:
    """Tokens outside the spans of the exact rules, with what the tests found."""
    return F.transform(apart_from(find_spans(text, TOKEN, "random", 3), base), tested)


def learn_limits(text: DataFrame) -> dict[int, int]:
    """First rejected deviance step per length class, from all tokens of the one text column.

    The driver receives only the number of tokens per class and step, some thousand rows.
    """
    column = F.col(text.columns[0])
    tokens = text.where(column.rlike(TOKEN)).select(F.explode(bind(exact_spans(column), lambda b: other_tokens(column, b))).alias("s"))
    counts = tokens.groupBy("s.length_class", "s.step").count().collect()
    return first_rejected_steps([tuple(r) for r in counts])


def secret_spans(text: Column, base: Column, limits: dict[int, int]) -> Column:
    """The exact spans and the tokens that passed for random, in order."""

    def is_random(span: Column) -> Column:
        limit = F.lit(0)
        for length_class, step in limits.items():
            limit = F.when(span["length_class"] == length_class, step).otherwise(limit)
        return span["step"] < limit

    plain = F.transform(
        F.filter(other_tokens(text, base), is_random),
        lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "rank", "kind", "match")]),
    )
    return in_order(base, plain)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns one row per input row: the id, `base` (exact rules: assign, access, hex) and
    `spans` (those and random-looking tokens outside them, kind random), both ordered arrays
    of structs. A null or empty text has none.
    """
    rows = id_and_text(docs, id_col, text_col)
    limits = learn_limits(rows.select("text"))
    both = bind(
        exact_spans(F.col("text")),
        lambda b: F.struct(b.alias("base"), secret_spans(F.col("text"), b, limits).alias("spans")),
    )
    return rows.select(F.col("id").alias(id_col), both.alias("s")).select(id_col, "s.base", "s.spans")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The rows with every secret in their text replaced by `mark`; all else stays as it is."""
    text = F.col(text_col)
    limits = learn_limits(docs.select(text_col))

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
        return F.aggregate(
            spans,
            start,
            lambda done, s: F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["kept"].alias("kept"))).otherwise(
                F.struct(s["end"].alias("at"), F.concat(done["kept"], text.substr(done["at"] + 1, s["start"] - done["at"]), F.lit(mark)).alias("kept"))
            ),
            lambda done: F.concat(done["kept"], text.substr(done["at"] + 1, F.length(text))),
        )

    spans = bind(exact_spans(text), lambda b: secret_spans(text, b, limits))
    return docs.withColumn(text_col, F.when(text.isNotNull(), bind(spans, cut)))
