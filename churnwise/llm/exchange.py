"""Finds hashes that occur at several places of a corpus.

Places travel between executors packed by the hundred thousand, a few bytes each: one row per
batch of texts and bucket of hashes. A bucket holds a bounded part of the corpus, however
often a hash occurs, and only places come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes per bucket of hashes.
BUCKET_BYTES = 8 << 20
#: Words or bytes that are hashed at once.
PIECE = 2_000_000
#: Rows (a key and a few runs each) up to which a table of places is broadcast.
BROADCAST_ROWS = 200_000

#: Hashes, number of their text in the batch, place in the text, and whether the place may be
#: referred to; a hash counts as repeated if one of its places may.
Places = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
PACKED = "bucket int, keys binary, counts binary, places binary, hashes binary"
#: The places of a group of texts: `counts` has how many of them each text in `keys` has.
REPLIES = "group int, keys array<long>, counts array<int>, places array<int>"


def pieces(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about `most` bytes or elements in a column, a longer value alone."""
    ends = np.asarray(pc.fill_null((pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length)(batch.column(column)), 0)).cumsum()
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all low halves, then all high halves, which compresses better."""
    return np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint16).reshape(-1, 2).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint16).reshape(2, -1).T).view(np.uint32).ravel()


def pack(keys: np.ndarray, found: Places, buckets: int, wide: bool) -> pa.RecordBatch:
    hashes, text, place, refer = found
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order], append=-1)) + 1
    columns: list[list] = [[], [], [], [], []]
    start = 0
    for end in ends.tolist():
        at = order[start:end]
        first = np.flatnonzero(np.diff(text[at], prepend=-1))
        row = (
            int(bucket[at[0]]),
            keys[text[at[first]]].tobytes(),
            np.diff(first, append=len(at)).astype(np.uint32).tobytes(),
            planes(place[at].astype(np.uint32) * np.uint32(2) + refer[at]),
            (hashes[at] if wide else hashes[at].astype(np.uint32)).tobytes(),
        )
        for column, value in zip(columns, row, strict=True):
            column.append(value)
        start = end
    types = [pa.int32()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "keys", "counts", "places", "hashes"])


def cut(values: np.ndarray, new: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The values as lists, one from each position in `new` on."""
    return pa.ListArray.from_arrays(np.append(new, len(values)).astype(np.int32), pa.array(values.astype(kind.to_pandas_dtype())))


def sorted_places(keys: np.ndarray, places: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct places of texts with the group of each text, by group, text and place."""
    group = ((keys.view(np.uint64) >> np.uint64(8)) % np.uint64(groups)).astype(np.int32)
    order = np.lexsort((places, keys, group))
    group, keys, places = group[order], keys[order], places[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1]))[: len(keys)]
    return group[new], keys[new], places[new]


def repeated_places(table: pa.Table, wide: bool, groups: int) -> pa.Table:
    """The places whose hash occurs again at a place that may be referred to, by group of texts.

    Copies of a text have the same places, which are returned once.
    """

    def read(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])

    hashes = read("hashes", np.uint64 if wide else np.uint32)
    keys, counts = read("keys", np.int64), read("counts", np.uint32)
    places = np.concatenate([from_planes(x.as_py()) for x in table.column("places")])
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    sizes = np.diff(starts, append=len(order))
    good = (sizes > 1) & (np.maximum.reduceat(places[order] & 1, starts) > 0)
    hit = np.zeros(len(order), bool)
    hit[order] = np.repeat(good, sizes)
    group, owner, place = sorted_places(np.repeat(keys, counts)[hit], places[hit] >> 1, groups)
    text = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    first = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(text, append=len(owner))
    new = np.searchsorted(text, first)
    lists = [cut(owner[text], new, pa.int64()), cut(sizes, new, pa.int32()), cut(place, first, pa.int32())]
    return pa.table([pa.array(group[first], pa.int32()), *lists], ["group", "keys", "counts", "places"])


def runs_of_places(table: pa.Table, before: int, after: int) -> pa.Table:
    """For each text of a group, the runs that cover [place - before, place + after) for all its places."""
    keys, counts, places = (np.concatenate([np.asarray(c.flatten()) for c in table.column(name).chunks]) for name in ("keys", "counts", "places"))
    _, keys, places = sorted_places(np.repeat(keys, counts), places, 1)
    other = np.append(True, keys[1:] != keys[:-1])
    new = np.flatnonzero(other | np.append(True, np.diff(places) > before + after))
    starts, ends = np.maximum(places[new] - before, 0), places[np.append(new[1:], len(places)) - 1] + after
    text = np.flatnonzero(other[new])
    return pa.table([pa.array(keys[new[text]]), cut(starts, text, pa.int32()), cut(ends, text, pa.int32())], ["key", "starts", "ends"])


def find_repeated(
    texts: DataFrame, find: Callable[[pa.RecordBatch], Places], buckets: int, before: int, after: int, wide: bool = False, content: str = "words"
) -> DataFrame:
    """Runs of places with repeated hashes: `key`, `starts` and `ends`, a row per text that has any.

    `texts` has a column `key` (long) and one named by `content`; `find` gives the hashes of a batch. Rows with equal keys
    are equal texts, and each is a place of its own. `wide` compares 64 bits of a hash beyond
    its bucket instead of 32.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, content, PIECE):
                found = find(piece)
                if len(found[0]):
                    yield pack(np.asarray(piece.column("key")), found, buckets, wide)

    def receive(table: pa.Table) -> pa.Table:
        return repeated_places(table, wide, buckets)

    def join_runs(table: pa.Table) -> pa.Table:
        return runs_of_places(table, before, after)

    packed = texts.mapInArrow(send, PACKED)
    hits = packed.groupBy("bucket").applyInArrow(receive, REPLIES)
    return hits.groupBy("group").applyInArrow(join_runs, "key long, starts array<int>, ends array<int>")


def bucket_count(texts: DataFrame, text_col: str = "text") -> int:
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-size // BUCKET_BYTES))


def small(runs: DataFrame) -> DataFrame:
    """Marked for broadcast if its rows are few; otherwise Spark joins by shuffling."""
    return F.broadcast(runs) if runs.count() <= BROADCAST_ROWS else runs
