"""Exact deduplication with a two-pass Bloom filter, using only built-in Spark expressions.

Texts are duplicates if they are identical after removing ASCII whitespace. In the first pass, each task
builds local Bloom filters, which are merged to find the bits that were set more than once. In the
second pass, any row with a bit that was set only once is unique and skips the shuffle. The remaining
rows are shuffled and compared by SHA-256, so false positives cost time but don't affect correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
)

from tillhouse.llm.groups import ROW_OVERHEAD_BYTES, with_group_aggregates
from tillhouse.operators.dedupe import keep_first
from tillhouse.session import limit, materialize_with_count

WHITE_SPACE = "\t\n\v\f\r "

# Each row sets one bit per 16-bit quarter of a 64-bit word. At this load, the false positive rate is 1 in 1,000.
ROWS_PER_BLOOM_WORD = 2
BLOOM_HASH_INDICES = range(4)


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of a text with whitespace removed. Null is treated as an empty string."""
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, coalesce(text, lit(""))
    )
    return sha2(normalized, 256)


def mark_exact_duplicates(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `key`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row. Other columns are ignored.

    Each duplicate group keeps the row with the most code points, then the smallest key, nulls last. Exactly
    one row is kept even if both tie. Null, empty and whitespace-only texts are duplicates of each other. Each
    text is hashed once, in full, and is never shuffled. Empty input produces no rows.
    """
    hashed_df, num_rows = materialize_with_count(
        df.select(
            text_digest(col(text_col)).alias("digest"),
            _dedup_sort_key(key, text_col)
            .withField("row", monotonically_increasing_id())
            .alias("preference"),
        )
    )
    flagged_df = _flag_duplicate_candidates(hashed_df, hashed_df, num_rows)
    unique_df = flagged_df.where("NOT suspect").withColumns(
        {"best": col("preference"), "size": lit(1).cast("bigint")}
    )
    candidates_df = with_group_aggregates(
        flagged_df.where("suspect"),
        "digest",
        "preference.row",
        best=(F.min, col("preference")),
        size=(F.sum, lit(1)),
    )
    return unique_df.unionByName(candidates_df).select(
        col("preference.key").alias(key),
        col("best.key").alias("keep_id"),
        col("size").alias("group_size"),
        expr("preference.row = best.row AS kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, preserving all columns regardless of their names."""
    digest = text_digest(col(text_col)).alias("digest")
    hashed_df = df.select(
        digest,
        _dedup_sort_key(key, text_col).alias("preference"),
        struct("*").alias("document"),
    )
    flagged_df = _flag_duplicate_candidates(
        hashed_df, *materialize_with_count(df.select(digest))
    )
    deduped_df = keep_first(flagged_df.where("suspect"), ["digest"], ["preference"])
    return flagged_df.where("NOT suspect").unionByName(deduped_df).select("document.*")


def _dedup_sort_key(key: str, text_col: str) -> Column:
    """Build a sort key that orders the row to keep first."""
    neg_length = -coalesce(F.length(text_col), lit(0))
    return struct(
        neg_length.alias("shortness"),
        isnull(key).alias("nameless"),
        col(key).alias("key"),
    )


def _flag_duplicate_candidates(
    df: DataFrame, digests_df: DataFrame, num_digests: int
) -> DataFrame:
    """Add `suspect`, which is true for rows whose digest is repeated in `digests_df` and for a few false positives.

    The Bloom filter is sized for `num_digests`. If it exceeds the broadcast limit, it is folded with bitwise OR.
    It tolerates substantial folding because only the words with repeated bits remain at that point.
    """
    num_words = 1 << (num_digests // ROWS_PER_BLOOM_WORD).bit_length()
    max_words = (
        1
        << max(
            limit(df.sparkSession, "broadcastBytes") // ROW_OVERHEAD_BYTES, 1
        ).bit_length()
        - 1
    )
    bloom_df = _build_duplicate_bloom_filter(digests_df, num_words)
    if num_words > max_words:
        num_words = max_words
        bloom_df = bloom_df.groupBy((col("word") % num_words).alias("word")).agg(
            bit_or("twice").alias("twice")
        )
    joined_df = df.withColumn("word", _word(num_words)).join(
        broadcast(bloom_df), "word", "left"
    )
    return joined_df.withColumn(
        "suspect", col("twice").bitwiseAND(_bits()).eqNullSafe(_bits())
    ).drop("word", "twice")


def _build_duplicate_bloom_filter(digests_df: DataFrame, num_words: int) -> DataFrame:
    """Return the Bloom filter words in which two rows may have set the same four bits.

    Each task sorts its digests and assigns them round-robin to two filters. Duplicates then differ in
    either task or filter, so their bits are set in at least two filters.
    """
    assigned_df = (
        digests_df.select("digest")
        .sortWithinPartitions("digest")
        .select(
            _word(num_words).alias("word"),
            _bits().alias("bits"),
            (spark_partition_id() * 2 + monotonically_increasing_id() % 2).alias(
                "filter"
            ),
        )
    )
    filters_df = assigned_df.groupBy("word", "filter").agg(bit_or("bits").alias("bits"))
    preceding = (
        Window.partitionBy("word")
        .orderBy("filter")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_df = filters_df.select(
        "word", col("bits").bitwiseAND(bit_or("bits").over(preceding)).alias("twice")
    )
    all_quarters_set = " AND ".join(
        f"shiftright(twice, {16 * quarter}) & 65535 <> 0"
        for quarter in BLOOM_HASH_INDICES
    )
    return (
        overlaps_df.groupBy("word")
        .agg(bit_or("twice").alias("twice"))
        .where(all_quarters_set)
    )


def _word(num_words: int) -> Column:
    return _digest_slice_to_long(len(BLOOM_HASH_INDICES), 15) % num_words


def _bits() -> Column:
    one = lit(1).cast("bigint")
    bit_positions = [
        (_digest_slice_to_long(quarter, 1) + 16 * quarter).cast("int")
        for quarter in BLOOM_HASH_INDICES
    ]
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )


def _digest_slice_to_long(offset: int, length: int) -> Column:
    return conv(substring("digest", offset + 1, length), 16, 10).cast("bigint")
