"""Token counts of whole texts by a word-level BPE tokenizer.

Most words of a text are single entries of the vocabulary. Which vocabulary strings
encode alone as one token is proved once, with the tokenizer itself; a pre-token found
among them counts as one, and only the others go through the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.texts import id_and_text
from churnwise.llm.workers import ship_package

#: Words that a worker remembers with their counts before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Letters of English and Western European text, and words of them with punctuation behind.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LETTERS}]*)([!-/:-@\\[-`{{-~]*)")


class WordTokenCounter:
    """Counts tokens word by word; exact if no pre-token or special token holds white space."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if any(" " in s for s in self.special):
            raise ValueError("a special token with white space in it cannot be counted by words")
        self.whole = self.prove_whole_tokens()
        letters = (c for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c))
        self.spelling = {ord(c): self.pre_tokens(c)[0] for c in letters if not c.isascii()}
        self.known: dict[str, int] = {"": 0}

    def prove_whole_tokens(self) -> set[str]:
        """Pre-token strings that the merges reduce to exactly one token."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        strings = {v.removesuffix(suffix) for v in self.tokenizer.get_vocab(with_added_tokens=False)} - {""}
        return {s for s in strings if len(self.tokenizer.model.tokenize(s)) == 1}

    def pre_tokens(self, word: str) -> list[str]:
        """The strings, spelt as in the vocabulary, that the merges work on."""
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]

    def count_word(self, word: str) -> int:
        if plain := PLAIN_WORD.fullmatch(word):  # splits into its letters and its punctuation
            pieces = [p for p in (plain[1].lower().translate(self.spelling), plain[2]) if p]
        elif any(s in word for s in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            pieces = self.pre_tokens(word)
        whole, merge = self.whole, self.tokenizer.model.tokenize
        return sum(1 if p in whole else len(merge(p)) for p in pieces)

    def count(self, text: str) -> int:
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                known[""] = 0
            for word in set(words).difference(known):
                known[word] = self.count_word(word)
            return sum(map(known.__getitem__, words))


_counters: dict[str, WordTokenCounter] = {}


def counter_of(tokenizer_json: str) -> WordTokenCounter:
    """One counter per worker process and tokenizer."""
    if tokenizer_json not in _counters:
        _counters[tokenizer_json] = WordTokenCounter(tokenizer_json)
    return _counters[tokenizer_json]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text, without begin, end or added special tokens.

    Returns one row per input row: the id, `n_bytes` (UTF-8), `n_tokens` and `over_limit`
    (more than `max_tokens`). A null text counts as the empty text: 0 bytes, 0 tokens.
    Ids are passed through, so null and repeated ids keep their rows. The driver reads the
    tokenizer file, which must be a JSON file of the tokenizers library.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(settings.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    rows = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )
