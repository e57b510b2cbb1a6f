"""Helpers that the corpus operators share: input columns and tokenizer paths."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two columns, `id` and `text`, one row per input row; a null text is the empty text.

    Only these two columns are read, so further columns of any name do no harm.
    """
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with value computed once per row however often `use` refers to it.

    Inside the functions given to transform, filter or aggregate, an expression that does
    not depend on the element would otherwise be computed again for every element.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, unchanged and in order."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


#: Rows of a few numbers each up to which a table is broadcast.
BROADCAST_ROWS = 500_000


def sized(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its rows are few; otherwise Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
