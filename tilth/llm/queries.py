"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, make_valid_utf8, sha2, size

from tilth.llm.chat import format_conversations
from tilth.llm.decontamination import find_leaks
from tilth.llm.exact_dedup import find_copies
from tilth.llm.html_extraction import extract_articles
from tilth.llm.languages import train_language_model
from tilth.llm.licences import scan_licences, train_licence_model
from tilth.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tilth.llm.quality import QUALITY_THRESHOLD, QualityModel, train_quality_model
from tilth.llm.substring_dedup import deduplicate_substrings
from tilth.llm.tables import load
from tilth.llm.tokenising import encode_and_verify, load_vocabulary


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return each document's removal stats and remaining text."""
    return deduplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("removed") > 0).alias("has_repeats"),
        # A span may split a multi-byte character. Invalid bytes become U+FFFD here; the digest uses the raw bytes.
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out one of five folds."""
    train_labels = load(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return train_quality_model(load(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and its predicted label."""
    score = build_quality_model(spark, data_dir).score("text").alias("score")
    scored = load(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs."""
    return scan_licences(load(spark, data_dir, "documents"), train_licence_model(spark))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return format_conversations(load(spark, data_dir, "conversations"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% word-bigram similarity and select one document to keep per connected component."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on three of four folds."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    predicted_docs = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted_docs.select(
        "doc_id",
        "held_out",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.family",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(load(spark, data_dir, "pages"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they decode to the original text."""
    return encode_and_verify(
        load(spark, data_dir, "documents"), load_vocabulary(model_path)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it shares a passage with, verbatim or lightly edited."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring ASCII case, and select one to keep per group."""
    return find_copies(load(spark, data_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
