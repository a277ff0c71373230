"""Turn raw documents into training tokens: quality filter, exact and near deduplication, decontamination, tokenisation.

Each stage consumes the previous stage's output. All but the last return a subset of their input rows and preserve
every column, regardless of its name. Every stage processes the full text, accepts nulls in any column, and returns
no rows for empty input. The two deduplication stages keep one copy of a duplicate row; the others keep all copies.
"""

from pyspark.sql import DataFrame, SparkSession

from tilth.llm.decontamination import drop_contaminated
from tilth.llm.exact_dedup import drop_copies
from tilth.llm.near_dedup import drop_near_duplicates
from tilth.llm.quality import filter_by_quality
from tilth.llm.queries import build_quality_model
from tilth.llm.tables import load
from tilth.llm.tokenising import encode_and_verify, load_vocabulary
from tilth.sources.scratch import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `sf_dir` labels. Null and empty texts score the prior."""
    return filter_by_quality(docs, build_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts are linked when their five-word shingles are at least 80% similar. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids and whether they decode to its text. Null and empty texts have no ids."""
    return encode_and_verify(docs, load_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in shared scratch storage."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
