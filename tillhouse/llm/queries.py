"""Queries that run each corpus operator with production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from tillhouse.llm import bpe, language_model
from tillhouse.llm.corpus import Corpus, in_fold, is_held_out
from tillhouse.llm.exact_duplicates import mark_exact_duplicates
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality_classifier import fit_quality, score_quality
from tillhouse.llm.quality_rules import evaluate_quality
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.vocabulary import build_vocabulary, encode_words

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(_load_texts(spark, sf_dir), BYTE_TOKENIZER).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return mark_near_duplicates(
        _load_texts(spark, sf_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training labels only."""
    docs_df = _load_texts(spark, sf_dir)
    return _select_predictions(
        score_quality(
            docs_df, fit_quality(docs_df, Corpus(spark, sf_dir).training_labels)
        ),
        QUALITY_THRESHOLD,
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(_load_texts(spark, sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(Corpus(spark, sf_dir).pages).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest labelled example."""
    docs_df = _load_texts(spark, sf_dir)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, Corpus(spark, sf_dir).training_labels)
    )
    return _select_predictions(
        scored_df, TOXICITY_THRESHOLD, "get(evidence.example, 0) AS nearest_example"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(_load_texts(spark, sf_dir))


def packing_layout(docs_df: DataFrame) -> DataFrame:
    """Return the packed position of each piece of `docs_df`, with its token ids replaced by a checksum."""
    pieces_df = split_into_pieces(
        docs_df, WORD_TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums_df = pieces_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    docs_df = _load_texts(spark, sf_dir).withColumn("held_out", in_fold(2, 7))
    vocabulary = build_vocabulary(docs_df.where("NOT held_out"))
    encoded_df = encode_words(docs_df, vocabulary)
    model = language_model.train(encoded_df.where("NOT held_out"), vocabulary)
    train_tokens = lit(vocabulary.counts.total).cast("bigint").alias("train_tokens")
    scored_df = language_model.score(encoded_df, model)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's length, repetition and compression metrics, and whether it passes the quality rules."""
    return evaluate_quality(_load_texts(spark, sf_dir)).drop("text")


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Corpus(spark, sf_dir).documents.select("doc_id", "text")


def _select_predictions(
    scored_df: DataFrame, threshold: float, *more: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *map(expr, more)
    )
