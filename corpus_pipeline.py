"""Turns a table of documents into token ids for training, stage by stage.

Every stage reads what the stage before it kept and returns a DataFrame; all but the last
return the columns of the input table. `run` writes each result as Parquet in the shared
folder of the cluster (`spark.checkpoint.dir`) and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontamination, near_duplicates, quality, secrets, sentence_pieces
from churnwise.llm.texts import tokenizer_file
from churnwise.sources.tables import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a mark and counts the characters anew."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each text, with the text they decode to."""
    return sentence_pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secrets", redact_secrets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's table `documents`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
