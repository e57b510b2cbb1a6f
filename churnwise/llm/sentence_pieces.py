"""SentencePiece ids of whole texts, and the texts that the ids decode to.

Where no piece of the model holds a white-space marker after another character, the
merges never cross from one marked word ("▁word") to the next. Each distinct marked word
is then segmented and decoded once, and the ids of a text are joined by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import id_and_text
from churnwise.llm.workers import ship_package

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Marked words that a worker remembers with their ids before it starts afresh.
REMEMBERED_WORDS = 500_000


class MarkedWordCodec:
    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = (self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        self.by_words = self.marks_are_kept() and not any(re.search(f"[^{MARK}]{MARK}", p) for p in vocabulary)
        self.lone_mark = self.pieces.piece_to_id(MARK)
        self.ids: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}  # marked words that do not decode to themselves

    def marks_are_kept(self) -> bool:
        """Whether the model puts one mark before a text and keeps all white space and forms as they are."""
        sample = "  Ａﬁ  b "
        return self.pieces.decode(self.pieces.encode(sample)) == sample and self.pieces.encode_as_pieces("a")[0][0] == MARK

    def learn(self, words: list[str]) -> None:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
            self.changed.clear()
        if new := [w for w in words if w not in self.ids]:
            ids = self.pieces.encode([w[1:] for w in new], num_threads=1)  # encode puts the first mark back
            ids = [i if w != MARK else [self.lone_mark] for w, i in zip(new, ids, strict=True)]
            self.ids.update(zip(new, (array("i", i).tobytes() for i in ids), strict=True))
            decoded = self.pieces.decode(ids, num_threads=1)
            self.changed.update((w, " " + d) for w, d in zip(new, decoded, strict=True) if w[1:] != d)

    def encode_and_decode(self, texts: list[str]) -> tuple[pa.ListArray, list[str]]:
        """Per text its ids, and the text they decode to."""
        if not self.by_words:
            ids = self.pieces.encode(texts, num_threads=1)
            return pa.array(ids, pa.list_(pa.int32())), [self.pieces.decode(i) for i in ids]
        split = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        table = pa.array([self.ids[w] for w in distinct], pa.binary())
        by_position = table.take(words.indices)  # the ids of the words, in the order of the texts
        ends = np.frombuffer(by_position.buffers()[1], np.int32, len(by_position) + 1) // 4
        lists = pa.ListArray.from_arrays(
            ends[np.cumsum([0, *map(len, split)])], np.frombuffer(by_position.buffers()[2] or b"", np.int32, ends[-1])
        )
        if self.changed.keys().isdisjoint(distinct):
            return lists, [t.replace(MARK, " ") for t in texts]
        return lists, ["".join(self.changed.get(w, w.replace(MARK, " ")) for w in words)[1:] for words in split]


_codecs: dict[bytes, MarkedWordCodec] = {}


def codec_of(model: bytes) -> MarkedWordCodec:
    """One codec per worker process and model."""
    if model not in _codecs:
        _codecs[model] = MarkedWordCodec(model)
    return _codecs[model]


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text and the text they decode to.

    Returns one row per input row: the id, `token_ids` (array of int, without begin or end
    ids) and `decoded`. A null or empty text gives no ids and the empty text. Models whose
    pieces cross white space, or that rewrite texts, are applied to the whole text instead.
    The driver reads the model file.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model.value)
        for batch in batches:
            for part in slices(batch):
                ids, decoded = codec.encode_and_decode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), ids, pa.array(decoded, pa.string())], ["id", "token_ids", "decoded"]
                )

    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)


def slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A batch in pieces, so that the lists of ids of few texts are in memory at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number and SHA-256 of the ids (decimal, joined by commas) and SHA-256 of the decoded text."""
    return encoded.select(
        id_col,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
