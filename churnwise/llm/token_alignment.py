"""Which tokens of two tokenizers cover the same text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model. Where tokens of both end at the
same byte the text can be cut; the tokens between two cuts form a group. Cuts are found by divide
and conquer: locate a common end near the middle and go on with both halves; a stretch without a
common end is a group.

Both tokenizers start a new token at a single space between other characters. So texts are
first cut there, and each distinct word of a batch is encoded and aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.exchange import pieces
from churnwise.llm.texts import id_and_text
from churnwise.llm.workers import ship_package
from churnwise.sources.tables import materialize, session_setting

#: A space that both tokenizers begin a new token with, whatever stands around the two words.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
MARK = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: Bytes of text that are read at once.
PIECE = 2_000_000
#: Words that are encoded in one go, as a text.
RUN = 1000
#: Texts that a worker gets at once; each brings some hundred links.
ROWS = 1000
#: Links that are summed up at once.
LINKS = 1_000_000
#: Pairs of ids (24 bytes each) up to which their counts are sent to all workers.
BROADCAST_PAIRS = 4_000_000
#: Ids of B fit in so many bits of a pair.
B_BITS = 32
SIZES = ["n_a", "n_b", "n_groups", "n_links"]
SUMS = ["n_best", "count_sum"]


def common_end_near_middle(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch from `low` to before `high` of tokens of A, one that ends where a token of B ends.

    The closest to the middle is taken; -1 if there is none. All stretches are searched at once.
    """
    found = np.full(len(low), -1)
    middle, open_ones, step = (low + high) // 2, np.arange(len(low)), 0
    while len(open_ones):
        far = step if len(open_ones) > 8 else step + 4096  # few stretches left: look further at once
        for distance in range(step, far + 1) if far == step else [np.arange(step, far + 1)]:
            for at in (middle[open_ones, None] - distance, middle[open_ones, None] + distance):
                inside = (at >= low[open_ones, None]) & (at < high[open_ones, None])
                ends = a_ends[np.where(inside, at, 0)]
                common = inside & (b_ends[np.searchsorted(b_ends, ends)] == ends)
                first = common.argmax(axis=1)
                hit = common.any(axis=1) & (found[open_ones] < 0)
                found[open_ones[hit]] = at[hit, first[hit]]
        step = far + 1
        more = (found[open_ones] < 0) & ((middle - step >= low) | (middle + step < high))[open_ones]
        open_ones = open_ones[more]
    return found


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Numbers of the tokens of A that end where a token of B ends, the last included.

    Both lists rise strictly and end with the same number.
    """
    cuts = [np.array([len(a_ends) - 1])]
    low, high = np.array([0]), np.array([len(a_ends) - 1])
    while len(low):
        cut = common_end_near_middle(a_ends, b_ends, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        cuts.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


def offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def joined(values: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """The texts of each run of `values`, joined by a mark."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), mark)


@dataclass
class Aligned:
    """Texts as places in a list of distinct words, and the aligned tokens of these words.

    A text without tokens has no places. `sizes` has the numbers of tokens of A, of B, of groups and
    of links of each word; `links` has a pair of ids for all links of all words in a row.
    """

    place: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray
    groups: pa.Array
    links: np.ndarray

    def per_text(self, per_word: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        return np.diff(offsets(per_word[self.place])[self.ends])

    def text_links(self) -> pa.Array:
        """The links of each text."""
        of_words = pa.ListArray.from_arrays(pa.array(offsets(self.sizes[3]), pa.int32()), pa.array(self.links))
        found = of_words.take(pa.array(self.place)).flatten()
        return pa.ListArray.from_arrays(pa.array(offsets(self.per_text(self.sizes[3])), pa.int32()), found)

    def written(self) -> pa.Array:
        return joined(self.groups.take(pa.array(self.place)), self.ends, ";")


class Aligner:
    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        # Byte-level entries write each byte as one character; the printable ones stand for themselves.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [x for x in range(256) if x not in plain]
        letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}
        entries = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (1 + max(entries.values()))
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(letters[c] for c in entry if c in letters)
        self.b_bytes = [self.piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in known]) for known in (self.a_bytes, self.b_bytes))

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        if found := BYTE_PIECE.fullmatch(piece):
            return bytes([int(found[1], 16)])
        return piece.replace(MARK, " ").encode()

    def encode(self, words: list[str], starts: np.ndarray) -> list[tuple[list[int], list[int]] | None]:
        """Ids of A and of B for each run of words; None for a word that one of them does not keep byte for byte."""
        runs = [" " + " ".join(words[i:j]) for i, j in zip(starts, [*starts[1:], len(words)])]
        of_a = (e.ids for e in self.a.encode_batch_fast(runs, add_special_tokens=False))
        of_b = self.b.encode([r[1:] for r in runs], num_threads=1)

        def kept(known: list[bytes], ids: list[int], run: str) -> bool:
            return b"".join(map(known.__getitem__, ids)) == run.encode()

        return [(a, b) if kept(self.a_bytes, a, r) and kept(self.b_bytes, b, r) else None for a, b, r in zip(of_a, of_b, runs)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B for all words in a row, and which words both keep byte for byte."""
        edges = np.flatnonzero([w != w.strip() for w in words])  # white space there could join the next word
        starts = np.unique(np.concatenate([np.arange(0, len(words), RUN), edges, edges + 1]))
        starts = starts[starts < len(words)].tolist()
        found = dict(zip(starts, self.encode(words, starts)))
        sizes = dict(zip(starts, np.diff([*starts, len(words)]).tolist()))
        again = [i for start in starts if found[start] is None and sizes[start] > 1 for i in range(start, start + sizes[start])]
        if again:
            found.update(zip(again, self.encode([words[i] for i in again], list(range(len(again))))))
            sizes.update(dict.fromkeys(again, 1))
        starts = sorted(found)
        whole = np.repeat([found[i] is not None for i in starts], [sizes[i] for i in starts]).astype(bool)
        a, b = (np.fromiter(chain.from_iterable(found[i][side] for i in starts if found[i]), np.int64) for side in (0, 1))
        return a, b, whole

    def read(self, texts: list[str]) -> Aligned:
        split = [WORD_START.split(t) if t else [] for t in texts]
        words = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        counts = np.fromiter(map(len, split), np.int64, len(texts))
        del split
        place = np.asarray(words.indices)
        a, b, whole = self.encode_words(words.dictionary.to_pylist())
        lengths = np.where(whole, np.asarray(pc.binary_length(words.dictionary)) + 1, 0)
        broken = np.diff(offsets(~whole[place])[offsets(counts)]) > 0
        place, counts = place[np.repeat(~broken, counts)], np.where(broken, 0, counts)
        return Aligned(place, offsets(counts), *self.align(a, b, lengths))

    def align(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Sizes, groups and links of the words, whose `lengths` in bytes are 0 where they have no tokens."""
        if not len(a):
            return np.zeros((4, len(lengths)), np.int64), pa.array([""] * len(lengths), pa.string()), a
        a_ends, b_ends, word_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), offsets(lengths)
        cuts = shared_cuts(a_ends, b_ends)
        a_groups, b_groups = offsets(np.diff(cuts, prepend=-1)), np.concatenate([[0], np.searchsorted(b_ends, a_ends[cuts]) + 1])
        groups = np.searchsorted(np.concatenate([[0], a_ends[cuts]]), word_ends)  # every word ends a group
        written = pc.binary_join_element_wise(*(joined(pa.array(ids).cast(pa.string()), e, ",") for ids, e in ((a, a_groups), (b, b_groups))), "|")
        # Between two neighbouring ends, whichever token they belong to, lie bytes of one link.
        of_a, of_b = np.zeros((2, a_ends[-1] + 1), bool)
        of_a[a_ends] = of_b[b_ends] = True
        ends = np.flatnonzero(of_a | of_b)
        pairs = [ids[np.cumsum(is_end[ends]) - is_end[ends]] for ids, is_end in ((a, of_a), (b, of_b))]
        counts = [np.diff(np.searchsorted(x, word_ends, side="right")) for x in (a_ends, b_ends)]
        links = np.diff(np.searchsorted(ends, word_ends, side="right"))
        return np.stack([*counts, np.diff(groups), links]), joined(written, groups, ";"), pairs[0] << B_BITS | pairs[1]


_aligners: dict[tuple[bytes, bytes], Aligner] = {}


def aligner_of(files: tuple[bytes, bytes]) -> Aligner:
    """One aligner per worker process and pair of tokenizers."""
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligns the tokens of two tokenizers in every whole text.

    A reads a space and the text, B the text, which it puts a space before. Returns one row
    per input row: the id; `text_key` (equal for equal texts); `n_a`, `n_b`, `n_groups` and `n_links`
    (pairs of tokens that share bytes); `groups`, written as `a1,a2|b1;a3|b2` with decimal ids; and
    `links`, a number for the two ids of each link. A null or empty text has no tokens, nor has
    one that a tokenizer does not keep byte for byte. The driver reads the two tokenizer files.
    """
    ship_package(docs.sparkSession)
    with open(a_path, "rb") as a, open(b_path, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chain.from_iterable(pieces(batch, "text", PIECE) for batch in batches):
            aligned = aligner_of(files.value).read(piece.column("text").to_pylist())
            counts = [pa.array(aligned.per_text(per_word)) for per_word in aligned.sizes]
            columns = [piece.column("id"), piece.column("text_key"), *counts, aligned.written(), aligned.text_links()]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", *SIZES, "groups", "links"])

    rows = id_and_text(docs, id_col, text_col).select("id", F.unhex(F.md5("text")).alias("text_key"), "text")
    id_type, sizes = rows.schema["id"].dataType.simpleString(), ", ".join(f"{s} long" for s in SIZES)
    schema = f"id {id_type}, text_key binary, {sizes}, groups string, links array<long>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """Per pair of linked ids `pair`, how many `links` in the whole corpus hold it, and whether no
    other pair with the same id of B has more, `best`."""
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("links"))
    counted = materialize(counted.withColumn("b", F.col("pair").bitwiseAND((1 << B_BITS) - 1)), "linked_ids")
    highest = counted.groupBy("b").agg(F.max("links").alias("most"))
    return counted.join(highest, "b").select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))


def with_sent_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` with `n_best` and `count_sum`, from counts that every worker gets."""
    table = counts.toArrow().sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "best", "links")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, *values = sent.value
        for piece in chain.from_iterable(pieces(batch, "links", LINKS) for batch in batches):
            links = piece.column("links")
            place, ends = np.searchsorted(pair, np.asarray(links.flatten())), offsets(np.asarray(links.value_lengths()))
            sums = [pa.array(np.diff(offsets(v[place])[ends])) for v in values]
            kept = [c for c in piece.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*map(piece.column, kept), *sums], [*kept, *SUMS])

    return aligned.mapInArrow(run, aligned.drop("links").withColumns({c: F.lit(0).cast("long") for c in SUMS}).schema)


def with_joined_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The same by a join, for vocabularies with too many pairs to send. Equal texts are joined once."""
    each = aligned.select("text_key", "links").dropDuplicates(["text_key"]).select("text_key", F.explode("links").alias("pair"))
    sums = each.join(counts, "pair").groupBy("text_key").agg(*[F.sum(c).alias(name) for c, name in zip(("best", "links"), SUMS)])
    return aligned.drop("links").join(sums, "text_key", "left").fillna(0, SUMS)


def add_link_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Adds how usual the links of each text are in the corpus, in place of the links.

    `aligned` has `text_key` and `links` of `align_tokens`, and any other columns. `n_best` counts the
    links whose two ids are linked most often among all pairs with that id of B, and `count_sum`
    adds up, over the links, how often their ids are linked. Both are 0 for a text without tokens.
    """
    with session_setting(aligned.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", ROWS):
        aligned = materialize(aligned, "aligned_texts")
        counts = materialize(count_links(aligned), "link_counts")
        add = with_sent_counts if counts.count() <= broadcast_pairs else with_joined_counts
        return materialize(add(aligned, counts), "counted_texts")
