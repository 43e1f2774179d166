"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillhouse.llm.batches import sanitize_text
from tillhouse.operators.dedupe import keep_first
from tillhouse.session import materialize


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    size: int,
    key: str,
    text_col: str,
) -> DataFrame:
    """Return the full `text`, `key` and `label` of up to `size` documents, sampled by key hash.

    Labels other than 0 and 1, null keys and labels with no matching document are ignored. Conflicting
    labels for a key resolve to 1. If several texts share a key, the one that sorts first is kept.
    """
    typed_labels_df = labels_df.select(
        col(key).cast("bigint").alias("key"), col(label_col).cast("int").alias("label")
    )
    texts_df = docs_df.select(
        sanitize_text(text_col).alias("text"), col(key).cast("bigint").alias("key")
    )
    valid_labels_df = (
        typed_labels_df.where("label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels_df = (
        valid_labels_df.join(texts_df.select("key").distinct(), "key")
        .orderBy(xxhash64("key"), "key")
        .limit(size)
    )
    sample_df = keep_first(
        texts_df.join(broadcast(sampled_labels_df), "key"), ["key"], ["text"]
    )
    return materialize(sample_df.select("text", "key", "label"))
