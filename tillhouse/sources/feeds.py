"""Feeds supply an incremental load with the rows after its target table's saved cursor.

The interface is the same for an ID range in a database, another table's changes and a streaming
micro-batch. The load writes the batch and commits the batch's cursor with it.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators.paging import find_page_boundary
from tillhouse.session import materialize, materialize_with_count
from tillhouse.sources.cursors import (
    ID_CURSOR,
    POLLED_TS_CURSOR,
    UPDATE_TS_CURSOR,
    Cursor,
    CursorPosition,
)
from tillhouse.sources.polls import (
    STATE_HEADER_COLUMNS,
    LatestStateSelection,
    get_current_states,
    loadable_changes,
    get_candidate_polls_after,
)
from tillhouse.storage.table import Cursors, Table, WriteResult


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one run of a load. `violations` explains why an entire batch was rejected."""

    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    violations: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class IncrementalBatch:
    """Rows to load and cursors to commit. `retired` holds the keys of stored rejects that reappear in the batch.

    When the rows are the latest of many polled states, `picked` offers a cheaper way to read them.
    """

    rows: DataFrame
    count: int
    cursors: Cursors
    retired: DataFrame | None = None
    picked: LatestStateSelection | None = None

    def report(self, result: WriteResult) -> LoadReport:
        return LoadReport(self.count, result.rows, result.rejects)


class Feed(Protocol):
    def after(self, cursors: Cursors) -> IncrementalBatch:
        """Return the next batch after the target table's saved `cursors`."""


@dataclass(frozen=True)
class CursorFeed:
    """Feed of the rows after a saved cursor, optionally limited to one page.

    The upper bound is fixed before any row is read, so the cursor can't skip rows added to the source
    during the load. Both bounds are simple comparisons, which are pushed down to Parquet and JDBC.
    """

    workflow_key: str
    rows: DataFrame
    cursor: Cursor = ID_CURSOR
    start: CursorPosition | None = None
    page_size: int | None = None

    def position(self, cursors: Cursors) -> CursorPosition:
        """Return the cursor position to resume from."""
        return self.cursor.saved(cursors, self.workflow_key, self.start)

    def after(self, cursors: Cursors) -> IncrementalBatch:
        column = col(self.cursor.column)
        low = self.position(cursors)
        pending_df = self.rows.where(column > self.cursor.literal(low))
        count, high = self._page(pending_df).agg(*self._extent()).first()
        high = high if count else low
        return IncrementalBatch(
            pending_df.where(column <= self.cursor.literal(high)),
            count,
            self._moved_to(high),
        )

    def _page(self, pending_df: DataFrame) -> DataFrame:
        if self.page_size is None:
            return pending_df
        boundary = find_page_boundary(
            pending_df, self.cursor.column, self.page_size
        ).scalar()
        return pending_df.where(col(self.cursor.column) <= boundary)

    def _extent(self) -> list[Column]:
        return [
            F.count("*").alias("count"),
            self.cursor.position(F.max(self.cursor.column)).alias("high"),
        ]

    def _moved_to(self, position: CursorPosition) -> Cursors:
        return {self.workflow_key: {self.cursor.setting: position}}


@dataclass(frozen=True)
class CollectionFeed(CursorFeed):
    """Feed of the current state of each polled document whose `update_ts` is after the cursor.

    This matches a query against the live collection, so late-arriving changes are missed.
    Selecting the states needs a shuffle, so it runs once on the header columns, collecting metrics in the same pass.
    """

    cursor: Cursor = UPDATE_TS_CURSOR

    def after(self, cursors: Cursors) -> IncrementalBatch:
        low = self.position(cursors)
        observation = Observation()
        column = col(self.cursor.column)
        polls_df = get_candidate_polls_after(self.rows, self.cursor.literal(low))
        pending_df = get_current_states(polls_df).where(
            column > self.cursor.literal(low)
        )
        headers_df = materialize(
            self._page(pending_df.select(*STATE_HEADER_COLUMNS)).observe(
                observation, *self._extent()
            )
        )
        count = observation.get["count"]
        high = observation.get["high"] or low
        batch_df = pending_df.where(column <= self.cursor.literal(high))
        return IncrementalBatch(
            batch_df,
            count,
            self._moved_to(high),
            picked=LatestStateSelection(headers_df, count, polls_df),
        )


@dataclass(frozen=True)
class PollFeed:
    """Feed of all loadable states polled since the last run, including late arrivals. Duplicates count once.

    A large poll spans many files that don't appear atomically. The cursor therefore stores the `polled_ts`
    and `_id` of the last row read, plus that poll's document count up to that row. If the count has changed
    by the next run, files arrived out of order and the poll is reprocessed from the start.
    """

    workflow_key: str
    docs: DataFrame
    _known: dict[tuple, IncrementalBatch] = field(
        default_factory=dict, init=False, repr=False
    )

    def after(self, cursors: Cursors) -> IncrementalBatch:
        saved = cursors.get(self.workflow_key, {})
        position = (
            POLLED_TS_CURSOR.saved(cursors, self.workflow_key),
            saved.get("last_id", ""),
            saved.get("documents", 0),
        )
        if position not in self._known:
            self._known[position] = self._read(*position)
        return self._known[position]

    def _read(
        self, last_polled_ts: str, last_id: str | None, saved_count: int
    ) -> IncrementalBatch:
        changes_df = loadable_changes(self.docs).where(
            col("polled_ts") >= POLLED_TS_CURSOR.literal(last_polled_ts)
        )
        was_read = (
            lit(False)
            if last_id is None
            else _at_or_before_cursor(last_polled_ts, last_id)
        )
        keys_df = changes_df.select("polled_ts", "_id").distinct()
        poll_stats_df = keys_df.groupBy("polled_ts").agg(
            F.max("_id").alias("last_id"),
            F.count("*").alias("documents"),
            count_if(was_read).alias("read"),
        )
        totals_df = poll_stats_df.selectExpr(
            "sum(read) AS read",
            "sum(documents - read) AS new",
            "max(struct(polled_ts, last_id, documents)) AS last",
        )
        read_count, new_count, *end_position = totals_df.selectExpr(
            "read", "new", "string(last.polled_ts)", "last.last_id", "last.documents"
        ).first()
        if (read_count or 0) > saved_count:
            return self._read(last_polled_ts, None, 0)
        if not new_count:
            return IncrementalBatch(changes_df.limit(0), 0, {})
        next_cursors = {
            self.workflow_key: dict(
                zip([POLLED_TS_CURSOR.setting, "last_id", "documents"], end_position)
            )
        }
        return IncrementalBatch(
            changes_df.where(~was_read & _at_or_before_cursor(*end_position[:2])),
            new_count,
            next_cursors,
        )


@dataclass(frozen=True)
class LatestPollFeed(PollFeed):
    """A `PollFeed` deduplicated to the latest state of each document."""

    def after(self, cursors: Cursors) -> IncrementalBatch:
        batch = super().after(cursors)
        return replace(batch, rows=get_current_states(batch.rows))


@dataclass(frozen=True)
class LatestStateFeed:
    """Deduplicates any feed of polled rows to the latest state per document. Counts documents, not states."""

    feed: Feed

    def after(self, cursors: Cursors) -> IncrementalBatch:
        batch = self.feed.after(cursors)
        if not batch.count:
            return batch
        latest_df = get_current_states(batch.rows)
        headers_df, count = materialize_with_count(
            latest_df.select(*STATE_HEADER_COLUMNS)
        )
        return replace(
            batch,
            rows=latest_df,
            count=count,
            picked=LatestStateSelection(headers_df, count, batch.rows),
        )


def _at_or_before_cursor(last_polled_ts: str, last_id: str) -> Column:
    """Match rows at or before the cursor, using simple comparisons to allow predicate pushdown."""
    polled_ts = col("polled_ts")
    boundary = POLLED_TS_CURSOR.literal(last_polled_ts)
    return (polled_ts < boundary) | ((polled_ts == boundary) & (col("_id") <= last_id))


@dataclass(frozen=True)
class TableFeed:
    """Feed of the rows written to another warehouse table since the last run, optionally transformed by `view`."""

    table: Table
    view: Callable[[DataFrame], DataFrame] | None = None

    @property
    def caught_up(self) -> Cursors:
        """The cursors to commit after consuming all changes up to the source table's current version."""
        return {self.table.spec.name: {"last_version": self.table.version}}

    def position(self, cursors: Cursors) -> int:
        """Return the last source table version that was read."""
        return cursors.get(self.table.spec.name, {}).get("last_version", 0)

    def after(self, cursors: Cursors) -> IncrementalBatch:
        last_version = self.position(cursors)
        changes_df = self.table.changes(last_version)
        if not self.view:
            return IncrementalBatch(
                changes_df, self.table.count_changes(last_version), self.caught_up
            )
        changes_df = self.view(changes_df)
        return IncrementalBatch(
            changes_df,
            changes_df.count() if last_version < self.table.version else 0,
            self.caught_up,
        )


@dataclass(frozen=True)
class CachedParseFeed:
    """A feed that caches the result of an expensive `parse` for all loads at the same cursor position."""

    feed: CursorFeed | TableFeed
    parse: Callable[[DataFrame], DataFrame]
    _parsed: dict[CursorPosition, IncrementalBatch] = field(
        default_factory=dict, init=False, repr=False
    )

    def after(self, cursors: Cursors) -> IncrementalBatch:
        position = self.feed.position(cursors)
        if position not in self._parsed:
            raw_batch = self.feed.after(cursors)
            parsed_df = self.parse(raw_batch.rows)
            self._parsed[position] = replace(
                raw_batch, rows=materialize(parsed_df) if raw_batch.count else parsed_df
            )
        return self._parsed[position]


@dataclass(frozen=True)
class MicroBatch:
    """Feed of one streaming micro-batch. It is empty if the table already committed the batch before a restart."""

    workflow_key: str
    rows: DataFrame
    batch_id: int

    @property
    def cursors(self) -> Cursors:
        """The cursors to commit with this batch's rows."""
        return {self.workflow_key: {"last_batch_id": self.batch_id}}

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "MicroBatch":
        return replace(self, rows=transform(self.rows))

    def is_in(self, table: Table) -> bool:
        return self._is_among(table.cursors)

    def after(self, cursors: Cursors) -> IncrementalBatch:
        if self._is_among(cursors):
            return IncrementalBatch(self.rows.limit(0), 0, {})
        return IncrementalBatch(self.rows, self.rows.count(), self.cursors)

    def _is_among(self, cursors: Cursors) -> bool:
        return self.batch_id <= cursors.get(self.workflow_key, {}).get(
            "last_batch_id", -1
        )
