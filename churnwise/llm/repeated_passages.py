"""Repeated passages of words, found by fixed-block anchors.

Every text is cut into blocks of half a passage that do not overlap; these are the references.
A passage that repeats contains a whole block, so the block's words recur at the other place.
All windows of that length probe the references, and each hit is extended: of the passages
around it, those that occur twice word by word are removed. Adjoining ones form the maximal
repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.exchange import Places, bucket_count, find_repeated, small
from churnwise.llm.near_duplicates import ODD, mix, word_hashes
from churnwise.llm.texts import bind, id_and_text, words_of
from churnwise.llm.workers import ship_package
from churnwise.sources.tables import materialize


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each position on; the last positions are cut off."""
    span, power, offset = 1, words, 0
    total = None
    while span <= size:
        if size & span:
            part = power[offset:]
            total = part if total is None else mix(total[: len(part)] * ODD + part)
            offset += span
        power = mix(power[:-span] * ODD + power[span:]) if len(power) > span else power[:0]
        span *= 2
    return total[: max(len(words) - size + 1, 0)]


def windows_of(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows inside texts, the number of their text, and their place in it."""
    words, ends = word_hashes(batch.column("words"))
    counts = np.diff(ends, prepend=0)
    text = np.repeat(np.arange(len(ends)), counts)
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    inside = np.flatnonzero(place + size <= counts[text])
    return window_hashes(words, size)[inside], text[inside], place[inside]


def inside_runs(batch: pa.RecordBatch, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the places lie in the runs (columns starts and ends) of their text."""
    stride = np.int64(1) << np.int64(32)
    starts, ends = batch.column("starts"), batch.column("ends")
    owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(starts.offsets))) * stride
    first, last = (np.asarray(c.flatten(), np.int64) + owner for c in (starts, ends))
    at = text * stride + place
    run = np.searchsorted(first, at, side="right") - 1
    return (run >= 0) & (at < last[run])


def find_repeated_passages(texts: DataFrame, buckets: int, length: int) -> DataFrame:
    """Runs of words (`key`, `starts`, `ends`) covered by passages of `length` words that occur twice.

    `texts` has the columns `key` and `words` (hashes of the words).
    """
    block = (length + 1) // 2

    def probes(batch: pa.RecordBatch) -> Places:
        hashes, text, place = windows_of(batch, block)
        return hashes, text, place, (place % block == 0).astype(np.uint32)

    def passages(batch: pa.RecordBatch) -> Places:
        hashes, text, place = windows_of(batch, length)
        near = inside_runs(batch, text, place)
        return hashes[near], text[near], place[near], np.ones(int(near.sum()), np.uint32)

    hits = materialize(find_repeated(texts, probes, buckets, before=length - block, after=1), "anchor-hits")
    return find_repeated(texts.join(small(hits), "key"), passages, buckets, before=0, after=length, wide=True)


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words covered by a passage that also occurs elsewhere.

    A passage is `length` words in a row of one text; all its occurrences go, also within one
    text, and passages are judged on the input. Returns one row per input row: the id,
    `n_words`, `n_removed`, `removed` (runs of word positions, end exclusive) and `kept` (the
    other words joined by one space). A null or empty text has no words. Passages are
    compared by 64-bit hashes after their blocks have matched by others.
    """
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col).withColumn("key", F.xxhash64("text"))
    hashed = rows.select("key", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    found = materialize(find_repeated_passages(hashed, bucket_count(rows), length), "repeated-passages")
    runs = found.select("key", F.arrays_zip("starts", "ends").alias("runs"))
    runs = runs.select("key", F.transform("runs", lambda r: F.struct(r["starts"].alias("start"), r["ends"].alias("end"))).alias("removed"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = rows.join(small(runs), "key", "left").withColumn("removed", F.coalesce("removed", none))

    def rest(words: Column) -> Column:
        kept = F.transform(
            F.sequence(F.lit(0), F.size("removed")),
            lambda i: bind(
                F.when(i > 0, F.get("removed", i - 1)["end"]).otherwise(0),
                lambda a: F.slice(words, a + 1, F.coalesce(F.get("removed", i)["start"], F.size(words)) - a),
            ),
        )
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_join(F.flatten(kept), " ").alias("kept"))

    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return joined.select(
        F.col("id").alias(id_col), n_removed.alias("n_removed"), "removed", bind(words_of(F.col("text")), rest).alias("r")
    ).select(id_col, "r.n_words", "n_removed", "removed", "r.kept")
