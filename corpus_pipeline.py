"""Pipeline that filters, deduplicates and packs raw documents into a training sequence layout.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
packing preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import Corpus
from tillhouse.llm.exact_duplicates import drop_exact_duplicates
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.queries import TOXICITY_THRESHOLD, packing_layout
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.session import materialize_as_parquet


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive, incompressible or too short (including null and empty text)."""
    return drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fit on the labelled corpus. Null and empty texts are kept."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.documents, corpus.training_labels), TOXICITY_THRESHOLD
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace. Keep the longest text, breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Rows with no words or a null ID are kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's tokens to training sequences. Null or empty text yields only an EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("toxicity", keep_harmless),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
