"""Views of a polled document feed.

A feed has a row for each polled state of a document. `_id` is the document key, `polled_ts` the ingestion
time and `update_ts` the source modification time. Rows with the same `_id` and `polled_ts` are duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.sieve import Sieve
from tillhouse.sources.cursors import INITIAL_TIMESTAMP

STATE_HEADER_COLUMNS = ["_id", "update_ts", "polled_ts"]


@dataclass(frozen=True)
class LatestStateSelection:
    """The latest states of `count` documents in `polls`, selected using only `STATE_HEADER_COLUMNS`."""

    headers: DataFrame
    count: int
    polls: DataFrame

    def candidates(self) -> DataFrame:
        """Return the selected states' full rows without a shuffle, including duplicates and a few false positives."""
        return Sieve.of(self.headers.select("_id", "polled_ts"), self.count).suspects(
            self.polls
        )


def get_current_states(docs: DataFrame) -> DataFrame:
    """Return the most recently polled row for each document."""
    return keep_last(docs, ["_id"], ["polled_ts"])


def get_current_states_after(docs: DataFrame, cursor: Column) -> DataFrame:
    """Return the current states with `update_ts` after `cursor`, without shuffling the feed's full history."""
    return get_current_states(get_candidate_polls_after(docs, cursor)).where(
        col("update_ts") > cursor
    )


def get_candidate_polls_after(docs: DataFrame, cursor: Column) -> DataFrame:
    """Return the rows needed to find the documents whose current state has `update_ts` after `cursor`.

    An old state can reappear and supersede a newer one, so the cursor filter can't be applied first.
    Rows polled before the first changed row don't affect the result, so the scan can skip them.
    """
    poll_times_df = (
        docs.where(col("update_ts") > cursor).select("polled_ts").orderBy("polled_ts")
    )
    (first_polled_ts,) = poll_times_df.limit(1).selectExpr(
        "string(polled_ts)"
    ).first() or [None]
    return docs.where(col("polled_ts") >= timestamp_ntz_literal(first_polled_ts))


def loadable_changes(docs: DataFrame) -> DataFrame:
    """Return the rows with `update_ts` after the initial cursor position."""
    return docs.where(col("update_ts") > timestamp_ntz_literal(INITIAL_TIMESTAMP))


def split_by_poll_time(df: DataFrame, cutoff_ts: str) -> list[DataFrame]:
    """Split `df` into the rows polled before `cutoff_ts` and those polled at or after it."""
    is_before_cutoff = col("polled_ts") < timestamp_ntz_literal(cutoff_ts)
    return [df.where(is_before_cutoff), df.where(~is_before_cutoff)]
