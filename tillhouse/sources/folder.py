"""Readers for source tables stored as files in one folder."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.constraints import conform_to_schema
from tillhouse.session import apply_required_settings
from tillhouse.sources import schemas
from tillhouse.sources.cursors import Cursor, CursorPosition, saved_position

# Cutoff timestamp for jobs that replay a folder's history in two increments.
SECOND_INCREMENT_START = "2024-03-01 00:00:00"


@dataclass(frozen=True)
class Sources:
    """A folder with one `<table>.<file_format>` per source table, each read with its declared schema.

    If `moment` is set, the document feeds and the outbox are read as of just before that timestamp.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    moment: str | None = None

    def __post_init__(self) -> None:
        apply_required_settings(self.spark)

    def before(self, cutoff_ts: str = SECOND_INCREMENT_START) -> "Sources":
        return replace(self, moment=cutoff_ts)

    def as_they_grew(self) -> list["Sources"]:
        """Return snapshots for two successive load runs: the data before the cutoff, then all data."""
        return [self.before(), self]

    @property
    def restaurant_docs(self) -> DataFrame:
        return self._polled("restaurant_docs", schemas.RESTAURANT_DOCS_SCHEMA)

    @property
    def user_docs(self) -> DataFrame:
        return self._polled("user_docs", schemas.USER_DOCS_SCHEMA)

    @property
    def order_docs(self) -> DataFrame:
        return self._polled("order_docs", schemas.ORDER_DOCS_SCHEMA)

    @property
    def document_feeds(self) -> dict[str, DataFrame]:
        return {
            "restaurant_docs": self.restaurant_docs,
            "user_docs": self.user_docs,
            "order_docs": self.order_docs,
        }

    @property
    def doc_export(self) -> DataFrame:
        return self._read("doc_export", schemas.DOC_EXPORT_SCHEMA)

    @property
    def outbox(self) -> DataFrame:
        """The event log. It is appended in ID order, so a snapshot ends before the first event at or after `moment`."""
        events_df = self._read("outbox", schemas.OUTBOX_SCHEMA)
        if self.moment is None:
            return events_df
        cutoff_id = (
            events_df.where(col("event_ts") >= timestamp_ntz_literal(self.moment))
            .agg(F.min("id"))
            .first()[0]
        )
        return (
            events_df if cutoff_id is None else events_df.where(col("id") < cutoff_id)
        )

    @property
    def bonus_users(self) -> DataFrame:
        return self._read("bonus_users", schemas.BONUS_USERS_SCHEMA)

    @property
    def bonus_ranks(self) -> DataFrame:
        """The bonus ranks. The schema is applied after reading to distinguish missing columns from null ones."""
        ranks_df = self.spark.read.load(
            self._path("bonus_ranks"), self.file_format, primitivesAsString=True
        )
        return conform_to_schema(
            ranks_df, schemas.BONUS_RANKS_SCHEMA, schemas.RANK_DEFAULTS
        )

    @property
    def staged_ranks(self) -> DataFrame:
        """The ranks staged by a previous warehouse."""
        return self._read("staged_ranks", schemas.BONUS_RANKS_SCHEMA)

    @property
    def wf_settings(self) -> DataFrame:
        """The cursors saved by a previous warehouse."""
        return self._read("wf_settings", schemas.WF_SETTINGS_SCHEMA)

    def saved_position(self, workflow_key: str, cursor: Cursor) -> CursorPosition:
        """Return the cursor position that the previous warehouse saved for `workflow_key`."""
        return saved_position(self.wf_settings, workflow_key, cursor)

    def _polled(self, table: str, schema: str) -> DataFrame:
        docs = self._read(table, schema)
        return (
            docs
            if self.moment is None
            else docs.where(col("polled_ts") < timestamp_ntz_literal(self.moment))
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.load(self._path(table), self.file_format, schema)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.file_format}"
