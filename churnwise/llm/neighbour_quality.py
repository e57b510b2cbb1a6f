"""Quality scores by the votes of similar texts with a known label.

Texts are measured by their pairs of neighbouring bytes and by how often words return. Latent
semantic analysis turns these measures into short vectors. Every text is compared with all
labelled vectors, and the labels of the nearest ones are averaged by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import id_and_text
from churnwise.llm.workers import ship_package

#: Labelled texts that the vectors are fitted on and compared with, about so many at most.
EXAMPLES = 8192
#: Bins that pairs of neighbouring bytes are hashed to.
BINS = 1024
#: Length of the latent vectors.
DIMENSIONS = 64
#: Labelled texts that vote.
NEIGHBOURS = 15
#: Power of the cosine that weights a vote.
SHARPNESS = 4
#: Texts compared at once.
BLOCK = 512


def measures(texts: list[str]) -> np.ndarray:
    """A row per text: square roots of the shares of its byte pairs, of words that occurred
    before and of words equal to the one before them. A text under two bytes has zeros."""
    found = np.zeros((len(texts), BINS + 2), np.float32)
    for row, text in zip(found, texts, strict=True):
        data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
        if len(data) < 2:
            continue
        pairs = (data[:-1] * np.uint32(256) + data[1:]) * np.uint32(2654435761)
        row[:BINS] = np.bincount(pairs >> np.uint32(22), minlength=BINS)
        words = text.split()
        row[BINS:] = len(words) - len(set(words)), sum(map(str.__eq__, words, words[1:]))
        row /= len(data) - 1
    return np.sqrt(found)


@dataclass
class Neighbours:
    """Labelled latent vectors, and how to get the vector of a new text."""

    mean: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, measured: np.ndarray, labels: np.ndarray) -> Neighbours:
        mean = measured.mean(axis=0)
        centred = measured - mean
        basis = np.linalg.eigh(centred.T @ centred)[1][:, -DIMENSIONS:]  # the main right singular vectors
        found = cls(mean, basis, np.empty(0), labels.astype(np.float32))
        found.vectors = found.latent(measured)
        return found

    def latent(self, measured: np.ndarray) -> np.ndarray:
        vectors = (measured - self.mean) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """Per text the weighted share of votes for label 1; for an empty text that of all labels."""
        measured = measures(texts)
        cosines = self.latent(measured) @ self.vectors.T
        voters = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, voters - 1, axis=1)[:, :voters]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float) ** SHARPNESS
        weights[~measured.any(axis=1)] = 0
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1)
        return np.where(total > 0, votes / np.where(total > 0, total, 1), self.labels.mean()).clip(0, 1)


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`text` and `label` (0 or 1) of about EXAMPLES labelled texts, or of all if they are fewer.

    The choice depends on the ids alone, so it is the same in every run, and it is made before
    any text is read.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(labels[id_col].alias("id"), F.col(label).alias("label"))
    share = EXAMPLES / max(known.count(), EXAMPLES)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    return id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("text", "label")


def fit(examples: DataFrame) -> Neighbours | None:
    """The vectors of `examples`, a bounded table, fitted on the driver; None without examples."""
    ship_package(examples.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measures(batch.column("text").to_pylist())
            columns = [batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary()), batch.column("place")]
            yield pa.RecordBatch.from_arrays(columns, ["label", "measured", "place"])

    rows = examples.select("text", F.col("label").cast("int"), F.xxhash64("text").alias("place"))
    found = rows.mapInArrow(run, "label int, measured binary, place long").toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    if not found.num_rows:
        return None
    measured = np.frombuffer(b"".join(found.column("measured").to_pylist()), np.float32).reshape(found.num_rows, -1)
    return Neighbours.fit(measured, found.column("label").to_numpy())


def score_quality(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and `score`, from 0 to 1, higher where label 1 is likelier.

    Whole texts are measured, however long. A null or empty text, which is like no other, gets the
    share of label 1 among the examples; without examples every score is 0.5. Equal texts
    get equal scores. Only the id and text columns are read.
    """
    rows = id_and_text(docs, id_col, text_col)
    found = fit(examples)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    neighbours = docs.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                scores = neighbours.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)
