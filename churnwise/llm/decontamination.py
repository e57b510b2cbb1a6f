"""Benchmark passages inside documents, by containment of word shingles.

A short test item is a small part of a long document, so their similarity says little; what
counts is the share of the item's shingles that the document holds. Items are partitioned by
size, and each partition keeps the number of smallest shingle hashes (the MinHash sketch)
that its largest size needs: of an item with the wanted share of its shingles in a document,
at least one sketch hash is in the document too. Documents that hold one are candidates, and
only for these are all shingles compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import bind, sized
from churnwise.sources.tables import materialize

SHINGLE_WORDS = 5


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of all runs of `size` words; case and punctuation do not count."""
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(
        hashes,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]),
        ),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_share: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least `min_share` of the shingles.

    Returns one row per pair: `row_key` (hash of the document's id and text, see `row_key`),
    the document's id, the item's id, `shared` and `item_shingles` (distinct shingles) and
    `share`. Null and empty texts, and items of fewer than five words, are in no pair.
    Repeated rows of a document give one pair, and so do repeated rows of an item.
    """
    index = items.select(items[item_id_col].alias("item"), F.array_distinct(shingle_hashes(items[item_text_col])).alias("all"))
    index = index.where(F.size("all") > 0).dropDuplicates(["item", "all"]).withColumn("n", F.size("all"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1  # of the item's size partition
    missing = F.floor((1 - min_share) * largest + 1e-9).cast("int")
    index = materialize(index.select("item", F.xxhash64("all").alias("version"), "n", "all", missing.alias("missing")), "test-items")
    # Any choice of that many shingles will do. Those that few items have bring few items to a document.
    each = index.select("item", "version", F.explode("all").alias("hash"))
    ranked = each.join(sized(each.groupBy("hash").agg(F.count("*").alias("items"))), "hash").groupBy("item", "version")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("items", "hash")))["hash"].alias("ranked"))
    sketch = F.slice("ranked", 1, F.col("missing") + 1).alias("sketch")
    index = materialize(index.join(ranked, ["item", "version"]).select("item", "version", "n", "all", sketch), "test-sketches")
    sketches = index.select(F.explode("sketch").alias("hash")).distinct()
    shingles = docs.where(F.length(text_col) > 0).select(
        row_key(docs, id_col, text_col).alias("row_key"), F.explode(shingle_hashes(F.col(text_col))).alias("hash")
    )
    hits = materialize(shingles.join(sized(sketches), "hash").distinct(), "sketch-hits")
    pairs = hits.join(index.select("item", "version", F.explode("sketch").alias("hash")), "hash").select("row_key", "item", "version").distinct()

    keyed = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    candidates = keyed.join(hits.select("row_key").distinct(), "row_key", "left_semi")
    held = candidates.select("row_key", "id", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("hash"))
    wanted = index.select("item", "version", "n", F.explode("all").alias("hash"))
    counted = (
        held.join(sized(materialize(pairs, "candidate-pairs")), "row_key")
        .join(sized(wanted), ["item", "version", "hash"])
        .groupBy("row_key", "id", "item", "version", "n")
        .agg(F.count_distinct("hash").alias("shared"))
    )
    found = counted.where(F.col("shared") >= min_share * F.col("n") - 1e-9)
    return found.groupBy("row_key", F.col("id").alias(id_col), F.col("item").alias(item_id_col)).agg(
        F.max("shared").alias("shared"), F.max_by("n", "shared").alias("item_shingles"), F.max(F.col("shared") / F.col("n")).alias("share")
    )


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A hash that tells documents apart even if ids are null or repeated."""
    return F.xxhash64(docs[id_col], docs[text_col])


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
    """The documents that hold no test item; their columns stay as they are."""
    found = find_contamination(docs, items, id_col=id_col, text_col=text_col, **options).select(F.col("row_key").alias("__found")).distinct()
    found = sized(materialize(found, "contaminated"))  # so that the documents stay where they are
    return docs.join(found, row_key(docs, id_col, text_col) == found["__found"], "left_anti")
