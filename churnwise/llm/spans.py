"""Where patterns match in a text, with DataFrame functions only.

A span is a struct of `start` and `end` (code points, end exclusive), `rank` (the place of
its kind in the order of kinds), `kind` and `match`. Matches of one pattern are the leftmost
ones that do not overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.llm.texts import bind


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Spans of a pattern (Java syntax) that cannot match the empty string."""

    def place(between: Column, matches: Column) -> Column:
        lengths = F.zip_with(between, matches, lambda b, m: F.struct(F.length(b).alias("skip"), F.length(m).alias("size")))
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
        walked = F.aggregate(
            F.slice(lengths, 1, F.size(matches)),
            start,
            lambda done, x: F.struct(
                (done["end"] + x["skip"] + x["size"]).alias("end"),
                F.array_append(done["starts"], done["end"] + x["skip"]).alias("starts"),
            ),
            lambda done: done["starts"],
        )
        return F.zip_with(
            walked,
            matches,
            lambda at, m: F.struct(
                at.alias("start"),
                (at + F.length(m)).alias("end"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                m.alias("match"),
            ),
        )

    def found() -> Column:
        return bind(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: place(F.split(text, pattern, -1), m)
        )

    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,match:string>>")
    return F.when(text.rlike(pattern), found()).otherwise(none)


def in_order(*spans: Column) -> Column:
    """All spans by start, then by the order of their kinds."""
    return F.sort_array(F.concat(*spans))


def written(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def mean_of(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b) / F.size(numbers)


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)
