"""Repeated strings of bytes, found with suffix arrays.

Sorting all suffixes of a corpus is out of reach, and needless: a string that repeats has the
same anchor, its smallest hash of a few bytes, at every occurrence. Only text around anchors
that occur twice is gathered, all occurrences of an anchor in one bucket. Each bucket sorts
the suffixes of its segments and scans their common prefixes with a stack, which walks the
tree of common-prefix intervals. An interval whose suffixes are preceded by different bytes
is a maximal repeat, and all its occurrences are known, not only neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.exchange import PIECE, Places, bucket_count, cut, find_repeated, pieces, small
from churnwise.llm.near_duplicates import ODD, mix
from churnwise.llm.repeated_passages import inside_runs
from churnwise.llm.texts import bind
from churnwise.llm.workers import ship_package
from churnwise.sources.tables import materialize

#: Bytes of an anchor. Longer ones repeat less often by chance, shorter ones are fewer.
ANCHOR = 48
#: Strings per segment at most, so that segments stay short in texts of one repeated byte.
SEGMENT_STRINGS = 150
SEGMENTS = "bucket int, id long, key long, start int, count int, anchor long, periodic boolean, segment binary"
#: The spans of a group of texts, each with the id and key of its text.
SPANS = "group int, ids array<long>, keys array<long>, starts array<int>, ends array<int>"


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of the `size` values from each position on."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


class Anchors:
    """The bytes of a batch of texts and the anchor hash of every string of `length` bytes."""

    def __init__(self, batch: pa.RecordBatch, length: int) -> None:
        texts = batch.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.begins = offsets[:-1] - offsets[0]
        sizes = np.diff(offsets)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.least = self.ranked = np.zeros(0, np.uint64)
        if len(self.bytes) >= length:
            hashes, base, span = self.bytes.astype(np.uint64) + np.uint64(1), int(ODD), 4
            four = hashes[:-3]
            for k in (1, 2, 3):
                four = four * ODD + hashes[k : len(hashes) - 3 + k]
            whole, power = four, np.uint64(pow(base, span, 2**64))
            for k in range(span, ANCHOR, span):
                whole = whole[: len(four) - k] * power + four[k:]
            self.ranked = mix(whole)
            self.least = sliding(self.ranked, length - ANCHOR + 1, np.minimum)
            inside = self.text[: len(self.least)] == self.text[length - 1 :]
            self.least = np.where(inside, self.least, np.uint64(0))  # 0: the string would cross texts


def anchor_places(batch: pa.RecordBatch, length: int) -> Places:
    """Places that are the anchor of some string."""
    found = Anchors(batch, length)
    reach = length - ANCHOR
    if not len(found.least):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    padded = np.concatenate([np.zeros(reach, np.uint64), found.least, np.zeros(reach, np.uint64)])
    chosen = np.flatnonzero((sliding(padded, reach + 1, np.maximum) == found.ranked) & (found.ranked > 0))
    text = found.text[chosen]
    return found.ranked[chosen], text, chosen - found.begins[text], np.ones(len(chosen), np.uint32)


def segments(batch: pa.RecordBatch, length: int, buckets: int) -> pa.RecordBatch:
    """Runs of strings near repeated anchors that have the same anchor, with their bytes."""
    found = Anchors(batch, length)
    at = np.flatnonzero(found.least)
    text = found.text[at]
    near = inside_runs(batch, text, at - found.begins[text])
    at, text = at[near], text[near]
    anchor = found.least[at]
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0) | np.append(True, anchor[1:] != anchor[:-1])[: len(at)])
    run = np.arange(len(at)) - np.repeat(new, np.diff(new, append=len(at)))
    new = np.flatnonzero(run % SEGMENT_STRINGS == 0)
    counts = np.diff(new, append=len(at))
    reach = counts + length - ANCHOR  # places in the segment where the anchor may be
    ends = np.cumsum(reach)
    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - reach, reach) + np.repeat(at[new], reach)
    seen = np.append(0, np.cumsum(found.ranked[inside] == np.repeat(anchor[new], reach)))
    periodic = seen[ends] - seen[ends - reach] > 1
    data = found.bytes.tobytes()
    parts = [data[a : a + n + length - 1] for a, n in zip(at[new].tolist(), counts.tolist(), strict=True)]
    owner = pa.array(text[new])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(((anchor[new] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)),
            batch.column("id").take(owner),
            batch.column("key").take(owner),
            pa.array((at[new] - found.begins[text[new]]).astype(np.int32)),
            pa.array(counts.astype(np.int32)),
            pa.array(anchor[new].view(np.int64)),
            pa.array(periodic),
            pa.array(parts, pa.binary()),
        ],
        ["bucket", "id", "key", "start", "count", "anchor", "periodic", "segment"],
    )


def suffix_array(symbols: np.ndarray, length: int) -> np.ndarray:
    """Positions sorted by their next `length` symbols (below 512), by prefix doubling."""
    padded = np.concatenate([symbols, np.zeros(2, np.uint64)])
    rank, span = (padded[:-2] << np.uint64(18)) | (padded[1:-1] << np.uint64(9)) | padded[2:], 3
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.diff(rank[order], prepend=rank[order[:1]]) != 0
        if span >= length or new.sum() == len(rank) - 1:
            return order
        rank[order] = np.cumsum(new).astype(np.uint64) + np.uint64(1)
        later = np.zeros_like(rank)
        later[: max(len(rank) - span, 0)] = rank[span:]
        rank, span = (rank << np.uint64(32)) | later, span * 2


def repeat_groups(strings: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least `length` bytes: their size and the places of all occurrences.

    Places count the bytes of all strings, with one more byte between two strings. A repeat
    lies within strings, and the beginning of a string counts as a byte of its own.
    """
    if not strings:
        return
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    symbols[ends] = 0  # smaller than any byte, so that the shorter suffix comes first
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))
    order = suffix_array(symbols, int(left.max()))
    order = order[left[order] >= length]
    if len(order) < 2:
        return
    a, b = order[:-1], order[1:]
    common, shared = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(int(left.max())):  # only neighbours that still agree go on
        shared = shared[(symbols[a[shared] + k] == symbols[b[shared] + k]) & (symbols[a[shared] + k] > 0)]
        if not len(shared):
            break
        common[shared] = k + 1
    before = np.where(left[order - 1] == 0, -1 - order, symbols[order - 1].astype(np.int64))
    before[order == 0] = -1
    stack: list[tuple[int, int, int | None]] = []  # depth, first suffix, the byte before all suffixes if it is one
    for i, (depth, byte) in enumerate(zip([*common.tolist(), 0], before.tolist(), strict=True)):
        if depth < length and not stack:
            continue
        first = i
        while stack and stack[-1][0] > depth:
            size, first, held = stack.pop()
            byte = byte if held == byte else None
            if byte is None:
                yield size, order[first : i + 1]
        if depth >= length:
            if stack and stack[-1][0] == depth:
                _, first, held = stack.pop()
                byte = byte if held == byte else None
            stack.append((depth, first, byte))


def joined_spans(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The spans by id, key and start, joined where those of a text overlap or touch."""
    order = np.lexsort((starts, keys, ids))
    ids, keys = ids[order], keys[order]
    apart = np.append(False, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))[: len(ids)].cumsum() << 32
    begin, reached = starts[order] + apart, np.maximum.accumulate(ends[order] + apart)
    new = np.flatnonzero(np.append(True, begin[1:] > reached[:-1])[: len(ids)])
    last = np.append(new[1:], len(ids))[: len(new)] - 1
    return ids[new], keys[new], (begin - apart)[new], (reached - apart)[last]


def later_repeats(table: pa.Table, length: int, groups: int) -> pa.Table:
    """Spans of a bucket's segments that also occur earlier (by id, then by place), by group of texts."""
    ids, keys, starts, counts = (table.column(c).to_numpy() for c in ("id", "key", "start", "count"))
    encoded = table.column("segment").combine_chunks().dictionary_encode()
    strings, code = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    place = (np.unique(ids, return_inverse=True)[1].astype(np.int64) << 32) + starts
    order = np.lexsort((place, code))
    earliest = order[np.flatnonzero(np.diff(code[order], prepend=-1))]  # of each distinct segment
    copies = np.flatnonzero(place > place[earliest[code]])

    # Only segments that share their anchor with others, or hold it twice, can repeat a part.
    _, group, members = np.unique(table.column("anchor").to_numpy()[earliest], return_inverse=True, return_counts=True)
    earliest = earliest[(members[group] > 1) | table.column("periodic").to_numpy()[earliest]]
    strings = [strings[c] for c in code[earliest]]
    sizes = np.array([len(s) + 1 for s in strings], np.int64)
    segment = np.repeat(np.arange(len(strings)), sizes)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = place[earliest[segment]] + offset
    reach = np.zeros(len(segment), np.int64)
    for size, group in repeat_groups(strings, length):
        again = group[places[group] > places[group].min()]
        reach[again] = np.maximum(reach[again], size)
    at = np.flatnonzero(reach)
    owner = np.concatenate([copies, earliest[segment[at]]])
    begin = np.concatenate([starts[copies], starts[earliest[segment[at]]] + offset[at]])
    end = np.concatenate([starts[copies] + counts[copies] + length - 1, begin[len(copies) :] + reach[at]])
    spans = joined_spans(ids[owner], keys[owner], begin, end)
    group = (mix(spans[0].view(np.uint64)) % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    lists = [cut(x[order], first, kind) for x, kind in zip(spans, kinds, strict=True)]
    return pa.table([pa.array(group[order][first]), *lists], ["group", "ids", "keys", "starts", "ends"])


def spans_of_texts(table: pa.Table) -> pa.Table:
    """The joined spans of each text in a group."""
    columns = (np.concatenate([np.asarray(c.flatten()) for c in table.column(name).chunks]) for name in ("ids", "keys", "starts", "ends"))
    ids, keys, starts, ends = joined_spans(*columns)
    text = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))[: len(ids)])
    lists = [cut(x, text, pa.int32()) for x in (starts, ends)]
    return pa.table([pa.array(ids[text]), pa.array(keys[text]), *lists], ["id", "key", "starts", "ends"])


def find_later_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Spans of bytes (`id`, `key`, `starts`, `ends`) covered by strings that also start earlier.

    `texts` has the columns `id` (long, gives the order), `key` (hash of the text) and `text`.
    """
    buckets = bucket_count(texts)

    def anchors(batch: pa.RecordBatch) -> Places:
        return anchor_places(batch, length)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                yield segments(piece, length, buckets)

    def compare(table: pa.Table) -> pa.Table:
        return later_repeats(table, length, buckets)

    hits = find_repeated(texts, anchors, buckets, before=length - ANCHOR, after=1, content="text")
    hits = materialize(hits, "anchor-hits")
    gathered = texts.join(small(hits), "key").mapInArrow(gather, SEGMENTS)
    found = gathered.groupBy("bucket").applyInArrow(compare, SPANS)
    return found.groupBy("group").applyInArrow(spans_of_texts, "id long, key long, starts array<int>, ends array<int>")


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text, as UTF-8 bytes, without what a string of `length` bytes repeats from earlier.

    Earlier is a smaller id, or the same id and an earlier start; the first occurrence stays,
    and strings are judged on the input. Ids are integers; rows with a null id come first,
    and rows with the same id do not repeat each other. Returns one row per input row: the
    id, `n_bytes`, `n_removed`, `removed` (runs of bytes, end exclusive) and `kept` (binary).
    A null text is empty.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("own_id"), F.coalesce(docs[id_col].cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(text).alias("key"), text.alias("text")
    )
    found = materialize(find_later_repeats(rows.select("id", "key", "text"), length), "later-repeats")
    runs = found.select("id", "key", F.zip_with("starts", "ends", lambda a, b: F.struct(a.alias("start"), b.alias("end"))).alias("removed"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = rows.join(small(runs), ["id", "key"], "left").withColumn("removed", F.coalesce("removed", none))

    def rest(data: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept"))

        def step(done: Column, r: Column) -> Column:
            kept = F.concat(done["kept"], F.substring(data, done["at"] + 1, r["start"] - done["at"]))
            return F.struct(r["end"].alias("at"), kept.alias("kept"))

        return F.aggregate("removed", start, step, lambda done: F.concat(done["kept"], F.substring(data, done["at"] + 1, F.length(data))))

    return joined.select(
        F.col("own_id").alias(id_col),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        "removed",
        bind(F.col("text").cast("binary"), rest).alias("kept"),
    )
