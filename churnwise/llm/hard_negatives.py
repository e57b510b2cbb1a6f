"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products, computed tile by tile with Strassen's method. Each task
keeps, for all anchors, small heaps of its best rows; merging the heaps of all tasks gives the
result. Rows with a label that is very frequent need no special care, as nothing is grouped by label.

Anchors travel to the tasks in parts of a bounded size. The candidates stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.workers import ship_package

#: Steps per unit when vector components become integers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these hundredths of its positive.
WINDOW = (30, 90)
#: Anchors sent to the tasks at once.
ANCHORS_AT_ONCE = 20_000
#: Anchors and candidates of a tile.
TILE = (512, 1024)
#: Side up to which blocks are multiplied directly.
LEAF = 32
#: Marks a free place in a heap.
NONE = -(2**63 - 1)


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """`id`, `label` and `vector` (whole numbers) of the rows that have a label and a finite vector."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    whole = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")))
    return usable.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))


def direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small blocks. Floating-point units are faster and exact below 2**53."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if 0 <= most < 2**53 else a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices from seven products of their quarters.

    Odd sides are padded with a row or column of zeros.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (i, k), j = (side // 2 for side in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    both = strassen(a11 + a22, b11 + b22)
    left = strassen(a21 + a22, b11)
    top = strassen(a11, b12 - b22)
    low = strassen(a22, b21 - b11)
    right = strassen(a11 + a12, b22)
    product = np.empty((2 * i, 2 * j), np.int64)
    product[:i, :j] = both + low - right + strassen(a12 - a22, b21 + b22)
    product[:i, j:] = top + right
    product[i:, :j] = left + low
    product[i:, j:] = both - left + top + strassen(a21 - a11, b11 + b12)
    return product[:rows, :columns]


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled with zeros, longer ones cut at `width`."""
    sizes = np.asarray(column.value_lengths())
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.asarray(column.flatten())
    found = np.zeros((len(sizes), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    inside = place < width
    found[row[inside], place[inside]] = values[inside]
    return found


class Heaps:
    """The best candidates of many queries: higher scores first, then smaller ids."""

    def __init__(self, queries: int, size: int) -> None:
        self.scores = np.full((queries, size), NONE)
        self.ids = np.full((queries, size), NONE)

    def add(self, queries: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offers `scores` (a row per query) of candidates whose `ids` rise; NONE is no offer."""
        size = self.scores.shape[1]
        if scores.shape[1] > size:
            least = -np.partition(-scores, size - 1, axis=1)[:, size - 1 : size]
            better, equal = scores > least, scores == least
            wanted = size - better.sum(axis=1, keepdims=True)
            chosen = better | (equal & (np.cumsum(equal, axis=1) <= wanted))
            place = np.nonzero(chosen)[1].reshape(-1, size)
            scores, ids = np.take_along_axis(scores, place, axis=1), ids[place]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :size]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)


class Anchors:
    """A part of the anchors, with their positives once these are known."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("id")
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        self.vectors = matrix(table.column("vector").combine_chunks())
        self.positives, self.positive_scores = (np.full((len(self.ids), POSITIVES), NONE) for _ in range(2))

    def tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, scores, and ids and labels of the candidates, for every tile."""
        rows, columns = TILE
        for batch in batches:
            order = np.argsort(np.asarray(batch.column("id")), kind="stable")
            ids, labels = (np.asarray(batch.column(c))[order] for c in ("id", "label"))
            vectors = matrix(batch.column("vector"), self.vectors.shape[1])[order]
            for j in range(0, len(ids), columns):
                candidates = np.ascontiguousarray(vectors[j : j + columns].T)
                for i in range(0, len(self.ids), rows):
                    part = slice(i, i + rows)
                    yield part, strassen(self.vectors[part], candidates), ids[j : j + columns], labels[j : j + columns]

    def best_positives(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(self.ids), POSITIVES)
        for part, scores, ids, labels in self.tiles(batches):
            allowed = (self.labels[part, None] == labels) & (self.ids[part, None] != ids)
            heaps.add(part, np.where(allowed, scores, NONE), ids)
        free = np.full(len(self.ids), NONE)
        yield self.entries(heaps, free, free)

    def best_negatives(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = WINDOW
        windows = [Heaps(len(self.ids), NEGATIVES) for _ in range(POSITIVES)]
        for part, scores, ids, labels in self.tiles(batches):
            other = self.labels[part, None] != labels
            for heaps, goals in zip(windows, self.positive_scores.T, strict=True):
                known = goals[part, None] != NONE
                goal = np.where(known, goals[part, None], 0)
                inside = other & known & (100 * scores >= low * goal) & (100 * scores <= high * goal)
                heaps.add(part, np.where(inside, scores, NONE), ids)
        for heaps, positives, goals in zip(windows, self.positives.T, self.positive_scores.T, strict=True):
            yield self.entries(heaps, positives, goals)

    def entries(self, heaps: Heaps, positives: np.ndarray, goals: np.ndarray) -> pa.RecordBatch:
        """The filled places of heaps that belong to one positive of each anchor."""
        anchor, place = np.nonzero(heaps.scores != NONE)
        columns = [self.ids[anchor], positives[anchor], goals[anchor], heaps.ids[anchor, place], heaps.scores[anchor, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])


ENTRIES = "anchor_id long, positive_id long, positive_score long, id long, score long"


def merged(entries: DataFrame, size: int) -> DataFrame:
    """The best `size` entries of each anchor and positive over the heaps of all tasks."""
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def mine_part(candidates: DataFrame, part: DataFrame) -> DataFrame:
    """The negatives of one bounded part of the anchors."""
    context = candidates.sparkSession.sparkContext
    anchors = Anchors(part.toArrow())
    alone = context.broadcast(anchors)
    found = merged(candidates.mapInArrow(lambda batches: alone.value.best_positives(batches), ENTRIES), POSITIVES)
    table = found.select("anchor_id", "id", "score", "rank").toArrow()  # a few rows per anchor
    place = np.searchsorted(anchors.ids, table.column("anchor_id").to_numpy()), table.column("rank").to_numpy() - 1
    anchors.positives[place] = table.column("id").to_numpy()
    anchors.positive_scores[place] = table.column("score").to_numpy()
    complete = context.broadcast(anchors)
    return merged(candidates.mapInArrow(lambda batches: complete.value.best_negatives(batches), ENTRIES), NEGATIVES)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str = "id % 100 = 0") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels inside the score window.

    `vectors` is a table of `integer_vectors`; `is_anchor` is a condition on its columns. An anchor's
    positives are the best other rows of its label. Returns `anchor_id`, `positive_id`, `rank`
    (from 1), `negative_id`, `positive_score` and `negative_score`. Ties go to the smaller id;
    vectors of different lengths are compared as if filled with zeros. Anchors without positives,
    and positives without negatives in the window, give no rows. Ids are taken to be unique.
    """
    ship_package(vectors.sparkSession)
    anchors = vectors.where(is_anchor)
    parts = -(-anchors.count() // ANCHORS_AT_ONCE)
    found = [mine_part(vectors, anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == k)) for k in range(parts)]
    nothing = vectors.sparkSession.createDataFrame([], f"{ENTRIES}, rank int")
    return reduce(DataFrame.unionByName, found, nothing).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
