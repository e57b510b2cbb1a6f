"""One job per operation over a folder of tables (`documents`, `pages`, `benchmark`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontamination, hard_negatives, main_text, near_duplicates, neighbour_quality, personal_data, quality
from churnwise.llm import repeated_bytes, repeated_passages, secrets, sentence_pieces, token_alignment
from churnwise.llm import token_counts as tokens
from churnwise.llm.spans import count_of, written
from churnwise.llm.texts import tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return tokens.count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text they decode to."""
    encoded = sentence_pieces.encode_and_decode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.digests(encoded)


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind, a digest of the exact spans and all spans as text."""
    return found.select(
        "doc_id",
        *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return span_report(personal_data.find_personal_data(table(spark, folder, "documents")), personal_data.KINDS)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    return span_report(secrets.find_secrets(table(spark, folder, "documents")), secrets.KINDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.assess(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_key")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents")).drop("text_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page and its length."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is passages of 35 words that recur, and a digest of the rest."""
    rest = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes from earlier, and a digest of the rest."""
    rest = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", *token_alignment.SIZES, *token_alignment.SUMS, "groups_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is one of quality, learnt from the labels of three quarters of the ids."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    examples = neighbour_quality.labelled_examples(docs, labels.where(~held_out), "quality")
    scored = neighbour_quality.score_quality(docs, examples)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that score nearly as high as the positives of every hundredth vector.

    The labels of every seventh vector are wrong on purpose, as in data labelled by hand.
    """
    vectors = hard_negatives.integer_vectors(table(spark, folder, "embeddings"))
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label))
