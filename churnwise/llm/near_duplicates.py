"""Near duplicates by Order MinHash.

A text is its sequence of five-word shingles, each labelled with its occurrence number. Each
of several random orders picks the two smallest labelled shingles and keeps them in the order
of the text; texts that share such a pair are candidates. Unlike a plain MinHash this notices
when passages have changed places. Candidates are verified by aligning their shingles.
In a group of candidates each is compared with two of them only. Texts that these comparisons
left apart are compared once more if they share one of their rarest shingles, as any two
texts do that are similar.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.exchange import pieces, small
from churnwise.llm.texts import id_and_text, words_of
from churnwise.llm.workers import ship_package
from churnwise.sources.tables import materialize, staging

SHINGLE_WORDS = 5
#: Random orders. A pair at similarity 0.8 shares each sketch with a chance of about 0.64 and
#: so is missed by all 16 once in ten million times.
SKETCHES = 16
ODD = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.arange(1, SKETCHES + 1, dtype=np.uint64) * ODD
#: Texts meet in groups that share so many sketches in a row. One passage that many texts have
#: puts them all in one group; those that are alike beyond it share longer runs as well.
RUNS = (1, 2, 4)
#: Sketches that a pair shares to be aligned. One at similarity 0.8 shares about 10 and has
#: fewer than 3 three times in 100,000.
SHARED = 3
#: Words whose shingles are made at once.
WORDS = 250_000
#: Ratio of the longest to the shortest text of one length class.
CLASS_RATIO = 1.03


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def labelled_shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of many texts, and where each text's shingles end.

    `words` has the word hashes of all texts, `ends` the end of each. The hash covers the
    occurrence number of the shingle in its text. A text of one to four words is one shingle.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    total = np.cumsum(counts)
    text = np.repeat(np.arange(len(ends)), counts)
    at = np.arange(len(text)) - np.repeat(total - counts, counts) + starts[text]
    hashes = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < ends[text]
        hashes = mix(hashes * ODD + np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(k + 1)))
    own = mix(hashes + mix(text.astype(np.uint64)))  # so that sorting keeps texts apart
    order = np.argsort(own, kind="stable")
    same = np.concatenate([[False], own[order][1:] == own[order][:-1]])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - first
    return mix(hashes + occurrence * ODD), total


def order_sketches(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of sketches per text that has shingles."""
    counts = np.diff(ends, prepend=0)
    counts, starts = counts[counts > 0], (ends - counts)[counts > 0]
    out = np.empty((len(counts), SKETCHES), np.uint64)
    places = np.arange(len(shingles))
    for k in range(SKETCHES):
        ranked = mix(shingles + SEEDS[k])
        least = np.minimum.reduceat(ranked, starts)
        at = places[ranked == np.repeat(least, counts)]
        ranked[at] = np.uint64(2**64 - 1)
        second = np.minimum.reduceat(ranked, starts)  # the largest number if there is no second
        then = np.maximum.reduceat(np.where(ranked == np.repeat(second, counts), places, -1), starts)
        first, last = np.where(then > at, least, second), np.where(then > at, second, least)
        out[:, k] = mix(first * ODD + mix(last + np.uint64(k)))
    return out


def word_hashes(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.asarray(column.offsets, np.int64)
    values = np.asarray(column.values, np.int64).view(np.uint64)[offsets[0] : offsets[-1]]
    return values, offsets[1:] - offsets[0]


def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(pieces(batch, "words", WORDS) for batch in batches):
        words, ends = word_hashes(batch.column("words"))
        if len(words):
            shingles, shingle_ends = labelled_shingles(words, ends)
            sketches = order_sketches(shingles, shingle_ends)
            keys = batch.column("key").filter(pa.array(np.diff(ends, prepend=0) > 0))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(sketches.view(np.int64).ravel()), SKETCHES)
            yield pa.RecordBatch.from_arrays([keys, lists.cast(pa.list_(pa.int64()))], ["key", "sketches"])


def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(pieces(batch, "words", WORDS) for batch in batches):
        words, ends = word_hashes(batch.column("words"))
        shingles, ends = labelled_shingles(words, ends) if len(words) else (words, ends)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("key"), lists], ["key", "shingles"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, wanted: float) -> float:
    """Shingles that align in order, as a share of all distinct ones of both texts.

    A match further from the diagonal than the texts may differ at the wanted similarity
    cannot be part of a good enough alignment, so only a band is searched.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - wanted) * (len(a) + len(b))
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    aligned = len(at_b)
    if aligned and not np.all(at_b[1:] > at_b[:-1]):  # some changed places: longest increasing run
        tails: list[int] = []
        for x in at_b.tolist():
            place = bisect_left(tails, x)
            tails[place : place + 1] = [x]
        aligned = len(tails)
    return aligned / (len(a) + len(b) - aligned)


def sketch_groups(texts: DataFrame) -> DataFrame:
    """The groups of each text: `key`, `usual` and `group`."""
    around = F.concat("sketches", "sketches")
    runs = [F.xxhash64(F.lit(run), F.slice(around, place + 1, run)) for run in RUNS for place in range(SKETCHES)]
    return texts.select("key", "usual", F.explode(F.array(*runs)).alias("group"))


def with_enough_shared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    of_a, of_b = (small(texts.select(F.col("key").alias(c), F.col("sketches").alias(f"sketches_{c}"))) for c in "ab")
    shared = F.size(F.array_intersect("sketches_a", "sketches_b"))
    return pairs.join(of_a, "a").join(of_b, "b").where(shared >= SHARED).select("a", "b")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (`a`, `b`) that connect similar texts, a bounded number per text.

    `texts` has a key, its sketches and `usual`, the number of texts its sketches are shared
    with. In each group everyone is paired with two texts: the most usual one, which has the
    fewest changes of its own, and the one with the smallest key. The same texts tend to lead
    all the groups they are in, so few different pairs arise.
    """
    members = sketch_groups(texts)
    leaders = members.groupBy("group").agg(
        F.max_by("key", F.struct("usual", "key")).alias("usual_one"), F.min("key").alias("least_one"), F.count("*").alias("texts")
    )
    led = members.join(leaders.where("texts > 1"), "group").select("key", F.explode(F.array("usual_one", "least_one")).alias("leader"))
    pairs = led.where("key <> leader").select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
    return with_enough_shared(pairs, texts)


def texts_left_apart(compared: DataFrame) -> DataFrame:
    """`key` and `component` of the texts that may be similar to one of another component.

    Two similar texts met the same leader. If they are in different components, one of them was
    unlike the leader and is in another component than it.
    """
    found = connected_components(compared.where("similar").select("a", "b"))
    keys = compared.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    places = keys.join(found.withColumnRenamed("node", "key"), "key", "left").select("key", F.coalesce("component", "key").alias("component"))
    places = materialize(places, "places")
    of_a, of_b = (small(places.select(F.col("key").alias(c), F.col("component").alias(f"in_{c}"))) for c in "ab")
    unlike = compared.where("not similar").select("a", "b").join(of_a, "a").join(of_b, "b").where("in_a <> in_b")
    apart = materialize(unlike.select(F.explode(F.array("in_a", "in_b")).alias("component")).distinct(), "apart")
    return materialize(places.join(small(apart), "component", "left_semi").select("key", "component"), "texts-apart")


def rare_shingles(apart: DataFrame, shingles: DataFrame, wanted: float) -> DataFrame:
    """The shingles by which texts of different components can meet: `key`, `unique`, `shingle`, `own` and `other`.

    Texts of n and m shingles with the wanted similarity have at least c = w / (1 + w) * (n + m) in
    common, so one of the n - c + 1 rarest of the one is among the m - c + 1 rarest of the other.
    `own` and `other` are the length classes of a text and of those it can meet by the shingle.
    """
    texts = materialize(shingles.join(small(apart), "key", "left_semi").select("key", "shingles"), "shingles-apart")
    each = texts.select("key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = materialize(each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "common-shingles")
    ranked = each.join(small(common), "shingle").groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    most = F.floor((1 - wanted) * F.col("n") + 1e-6) + 1
    unique = F.col("n") - F.size("common")  # these are rarer than all common ones
    rare = F.slice("common", F.lit(1), F.greatest(most - unique, F.lit(0)).cast("int"))
    ranked = ranked.select("key", "n", unique.alias("unique"), F.posexplode(rare).alias("at", "one"))

    def length_class(n: Column) -> Column:
        return F.floor(F.log(n) / math.log(CLASS_RATIO) + 1e-9)

    others = F.sequence(length_class(F.col("n") * wanted - 1e-6), length_class(F.col("n") / wanted + 1e-6))
    met = ranked.select("*", length_class(F.col("n")).alias("own"), F.explode(others).alias("other"))
    shortest = F.greatest(F.pow(F.lit(CLASS_RATIO), F.col("other")), F.col("n") * wanted)
    needed = F.col("n") - F.ceil(wanted / (1 + wanted) * (F.col("n") + shortest) - 1e-6) + 1
    return met.where(F.col("unique") + F.col("at") < needed).select("key", "unique", F.col("one.shingle").alias("shingle"), "own", "other")


def meetings(apart: DataFrame, shingles: DataFrame, wanted: float) -> DataFrame:
    """The groups in which texts of different components meet: `key`, `unique`, `group`, `own` and `other`."""
    group = F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    return materialize(rare_shingles(apart, shingles, wanted).select("key", "unique", group, "own", "other"), "meetings")


def mixed_meetings(met: DataFrame, apart: DataFrame) -> DataFrame:
    """The groups that hold several components, with each text's and the most frequent one (`main`)."""
    members = materialize(met.join(small(apart), "key"), "members")
    sizes = members.groupBy("group", "component").agg(F.count("*").alias("texts"))
    main = sizes.groupBy("group").agg(F.max_by("component", F.struct("texts", "component")).alias("main"), F.count("*").alias("components"))
    main = materialize(main.where("components > 1").select("group", "main"), "mixed-groups")
    return materialize(members.join(small(main), "group"), "mixed-meetings")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("key", "one").alias("a"), F.greatest("key", "one").alias("b")).distinct()


def pairs_with_plainest(mixed: DataFrame) -> DataFrame:
    """Each text with the one of its group that has the fewest shingles of its own, which connects most of them."""
    plainest = mixed.groupBy("group").agg(F.min(F.struct("unique", "key", "component")).alias("plain"))
    pairs = mixed.join(plainest, "group").where("component <> plain.component")
    return ordered_pairs(pairs.select("key", F.col("plain.key").alias("one")))


def pairs_left_apart(mixed: DataFrame) -> DataFrame:
    """All pairs of texts of different components that can have the wanted similarity.

    Where many texts meet, most are in one component already. Only the others are paired.
    """
    few = mixed.where("component <> main").select("group", F.col("key").alias("one"), F.col("component").alias("in_one"), F.col("own").alias("other"))
    return ordered_pairs(few.join(mixed, ["group", "other"]).where("component <> in_one"))


def compare_pairs(pairs: DataFrame, shingles: DataFrame, wanted: float) -> DataFrame:
    """For each pair, whether its texts align with a similarity of at least `wanted`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.asarray(batch.column(c).values) for c in ("of_a", "of_b"))
            i, j = (np.asarray(batch.column(c).offsets) for c in ("of_a", "of_b"))
            texts = ((left[i[k] : i[k + 1]], right[j[k] : j[k + 1]]) for k in range(batch.num_rows))
            similar = pa.array([aligned_similarity(a, b, wanted) >= wanted - 1e-9 for a, b in texts], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), similar], ["a", "b", "similar"])

    of_a, of_b = (shingles.select(F.col("key").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = of_a.join(small(pairs), "a").join(of_b, "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(run, "a binary, b binary, similar boolean")


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: texts linked by a similarity of at least `similarity`.

    Returns one row per input row: the id, `text_key` (equal for equal texts), `class_id` (the
    smallest id of the class), `class_size` (rows) and `links` (verified links of its text to
    different texts). A null text is the empty text; texts without words are in a class only
    with equal texts.
    """
    ship_package(docs.sparkSession)
    with staging() as keep:
        rows = id_and_text(docs, id_col, text_col).select("id", F.unhex(F.md5("text")).alias("key"), "text")
        hashed = rows.select("key", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
        sketches = hashed.mapInArrow(sketch_batches, "key binary, sketches array<long>").dropDuplicates(["key"])
        sketches = materialize(sketches, "sketches")
        each = sketches.select("key", F.explode("sketches").alias("sketch"))
        shared = each.groupBy("sketch").agg(F.count("*").alias("texts")).where("texts > 1")
        usual = each.join(shared, "sketch", "left").groupBy("key").agg(F.sum("texts").alias("usual")).where("usual > 0")
        texts = materialize(sketches.join(usual, "key"), "texts-with-shared-sketches")
        pairs = materialize(candidate_pairs(texts), "pairs")
        paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        shingles = hashed.join(small(paired), "key", "left_semi").mapInArrow(shingle_batches, "key binary, shingles array<long>")
        shingles = materialize(shingles.dropDuplicates(["key"]), "shingles")
        compared = materialize(compare_pairs(pairs, shingles, similarity), "compared")
        met = meetings(texts_left_apart(compared), shingles, similarity)
        for pair_up in (pairs_with_plainest, pairs_left_apart):
            more = with_enough_shared(pair_up(mixed_meetings(met, texts_left_apart(compared))), texts)
            more = materialize(more.join(small(compared.select("a", "b")), ["a", "b"], "left_anti"), "pairs")
            compared = compared.union(materialize(compare_pairs(more, shingles, similarity), "compared"))
        links = compared.where("similar").select("a", "b")
        degrees = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
        components = connected_components(links).withColumnRenamed("node", "key")
        placed = rows.select("id", "key").join(components, "key", "left").join(degrees, "key", "left")
        placed = materialize(placed.withColumn("component", F.coalesce("component", "key")), "placed")
        classes = placed.groupBy("component").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
        found = placed.join(classes, "component").select(
            F.col("id").alias(id_col), F.col("key").alias("text_key"), "class_id", "class_size", F.coalesce("links", F.lit(0)).alias("links")
        )
        return keep(found, "near_duplicate_classes")


def keep_one_per_class(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near duplicates; its columns stay as they are.

    That is the row with the smallest id (null first). If rows share that id, the one with
    the smallest text hash stays, and of rows that also have equal texts any one.
    """
    row = F.xxhash64(docs[id_col], docs[text_col])
    rows = docs.select(F.struct(docs[id_col].alias("id"), row.alias("row")).alias("place"), docs[text_col].alias("text"))
    classes = near_duplicate_classes(rows, similarity, "place", "text")
    repeated = materialize(classes.where("class_size > 1"), "repeated")
    spare = repeated.where("place <> class_id or place is null").select(F.col("place.row").alias("__spare")).distinct()
    same = repeated.where("place = class_id").groupBy("place").count().where("count > 1").select(F.col("place.row").alias("__same"))
    single = docs.join(small(spare), row == spare["__spare"], "left_anti")
    twins = single.join(small(same), row == same["__same"], "left_semi").withColumn("__row", row).dropDuplicates(["__row"]).drop("__row")
    return single.join(small(same), row == same["__same"], "left_anti").unionByName(twins)
