"""Read corpus tables stored as Parquet files in a single folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.session import repartition_if_small

# The JVM and Python each hold one or two batches per task, and Spark's 64 MB default is no faster on text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_held_out() -> Column:
    """Return whether a row is in the third of documents held out for testing the classifiers."""
    return in_fold(1, 3)


@dataclass(frozen=True)
class Corpus:
    """Corpus table reader. Creating one lowers the session's Arrow batch size unless `BATCH_SETTING` is already set."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if self.spark.conf.get(BATCH_SETTING, None) is None:
            self.spark.conf.set(BATCH_SETTING, BATCH_BYTES)

    @property
    def documents(self) -> DataFrame:
        """The documents table, with at least the columns `doc_id` and `text`."""
        return repartition_if_small(self._read("documents"))

    @property
    def pages(self) -> DataFrame:
        """The pages table, with the columns `page_id`, `url` and `html`."""
        return repartition_if_small(self._read("pages"))

    @property
    def training_labels(self) -> DataFrame:
        """The `quality` and `toxic` labels (0 or 1) for a subset of the `doc_id`s that aren't held out."""
        return self._read("labels").where(~is_held_out())

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
