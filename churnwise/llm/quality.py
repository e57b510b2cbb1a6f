"""Quality rules: does a text look like the texts of its language?

Each text is reduced to two histograms, over classes of characters and over common words.
The language's reference has, for each class and word, the median over all texts of the
language that pass the basic rules: unlike a mean, it stays with the ordinary texts when a
large minority is junk. A text is rejected if the Jensen-Shannon distance between one of its
histograms and the reference is too large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import bind, sized, words_of
from churnwise.sources.tables import materialize

#: The most common words of English, German, French and Spanish prose, in this order.
COMMON_WORDS = "the of and to in a der die und das den von la le et les de el los y en".split()

MIN_WORDS = 50
#: Distances (0: equal, 1: nothing in common) beyond which a text is rejected. A short text
#: differs from its language by chance; that part shrinks with the root of its word count.
MAX_CHARACTER_DISTANCE, CHARACTER_CHANCE = 0.12, 1.5
MAX_WORD_DISTANCE, WORD_CHANCE = 0.12, 2.0


def repeated_word_count(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(
            placed,
            lambda s: F.filter(
                s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True)
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # A window adds three words, less those it shares with the next one.
        return bind(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b
            ),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(
        hashes,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
        ),
    )
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def kept_length(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, ""))


def measures(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts and histograms of each text, one row per input row."""
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[lang_col], F.lit("")).alias("lang"), text.alias("text"))

    def of_words(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(COMMON_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_word_count(words).cast("long").alias("n_repeat_words"),
            common.alias("common"),
        )

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    rows = rows.select(
        "id",
        "lang",
        F.length("text").alias("n_chars"),
        bind(words_of(F.col("text")), of_words).alias("w"),
        kept_length(F.col("text"), "[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        kept_length(F.col("text"), "[^0-9]+").alias("digits"),
        kept_length(F.col("text"), "[^\\p{Lu}]+").alias("capitals"),
        kept_length(F.col("text"), "[^.,;:!?]+").alias("stops"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    white = F.col("n_chars") - F.col("w.word_chars")
    classes = [white, F.col("n_symbols"), F.col("digits"), F.col("capitals"), F.col("stops")]
    rest = F.col("n_chars") - reduce(lambda a, b: a + b, classes)
    word_bins = bind(
        F.col("w.common"), lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, w)) for w in COMMON_WORDS], F.lit(0))
    )
    counted = F.transform(word_bins, lambda n, i: F.when(i == len(COMMON_WORDS), F.col("w.n_words") - F.size("w.common")).otherwise(n))
    return rows.select(
        "id",
        "lang",
        "w.n_words",
        "w.word_chars",
        "n_symbols",
        "n_dup_lines",
        "w.n_repeat_words",
        bind(F.array(*classes, rest), shares).alias("character_shares"),
        bind(counted, shares).alias("word_shares"),
    )


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def shares(bins: Column) -> Column:
    """Counts as shares of their sum; null shares if the sum is 0."""
    return bind(total(bins), lambda t: F.transform(bins, lambda n: F.try_divide(n, t)))


def jensen_shannon(shares_a: Column, shares_b: Column) -> Column:
    """Jensen-Shannon distance (base 2, square root of the divergence) of two histograms."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(shares_a, shares_b, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0)))


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every whole text.

    Returns one row per input row: the id, `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines`, `n_repeat_words`, `base_failed` (under 50 words, or more than half of
    them in repeated three-word windows), `character_distance`, `word_distance` and `kept`.
    A null text has no words and is rejected. A null language is a language of its own; one
    without any text that passes the basic rules has no reference, and distances are null
    and reject nothing.
    """
    measured = materialize(measures(docs, id_col, text_col, lang_col), "text-measures")
    measured = measured.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    # The median counts distinct values; rounding bounds their number however many texts there are.
    medians = [
        F.array(*[F.median(F.round(F.col(name)[i], 4)) for i in range(size)]).alias(name)
        for name, size in (("character_shares", 6), ("word_shares", len(COMMON_WORDS) + 1))
    ]
    references = measured.where(~F.col("base_failed")).groupBy("lang").agg(*medians)
    references = references.select("lang", *[bind(F.col(c), shares).alias(f"usual_{c}") for c in ("character_shares", "word_shares")])
    compared = measured.join(sized(materialize(references, "references")), "lang", "left").select(
        "*",
        jensen_shannon(F.col("character_shares"), F.col("usual_character_shares")).alias("character_distance"),
        jensen_shannon(F.col("word_shares"), F.col("usual_word_shares")).alias("word_distance"),
    )
    root = F.sqrt("n_words")
    unlike = (F.col("character_distance") > MAX_CHARACTER_DISTANCE + CHARACTER_CHANCE / root) | (
        F.col("word_distance") > MAX_WORD_DISTANCE + WORD_CHANCE / root
    )
    return compared.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(~F.coalesce(unlike, F.lit(False))).alias("kept"),
        "character_distance",
        "word_distance",
    )


def keep_accepted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose text is kept; their columns stay as they are.

    The verdict on a row depends on its text and language alone, so rows find theirs by a
    hash of both, and null or repeated ids do no harm.
    """
    key = F.xxhash64(F.coalesce(docs[text_col], F.lit("")), F.coalesce(docs[lang_col], F.lit("")))
    verdicts = assess(docs.select(key.alias("key"), docs[text_col].alias("text"), docs[lang_col].alias("lang")), "key", "text", "lang")
    rejected = verdicts.where(~F.col("kept")).select(F.col("key").alias("__rejected")).distinct()
    rejected = sized(materialize(rejected, "rejected"))  # so that the documents stay where they are
    return docs.join(rejected, key == rejected["__rejected"], "left_anti")
