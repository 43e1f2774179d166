"""ID and timestamp cursors for incremental loads, and a helper to restore them from a settings table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tillhouse.functions.json_text import json_integer, with_json_object
from tillhouse.functions.times import parse_timestamp_ntz

# Starting positions for a load with no saved cursor. Both are exclusive.
INITIAL_ID = -1
INITIAL_TIMESTAMP = "2022-01-01 00:00:00"

CursorPosition = int | str


@dataclass(frozen=True)
class Cursor:
    """A source column that increases as rows are written, and the setting that stores its high-water mark.

    Outside Spark, timestamps are kept as strings because Python would apply the machine's time zone.
    """

    column: str
    setting: str
    first: CursorPosition

    @property
    def is_time(self) -> bool:
        return isinstance(self.first, str)

    def literal(self, position: CursorPosition) -> Column:
        return lit(position).cast("timestamp_ntz" if self.is_time else "bigint")

    def saved(
        self,
        cursors: Mapping[str, Mapping],
        workflow_key: str,
        start: CursorPosition | None = None,
    ) -> CursorPosition:
        """Return the position saved in `cursors`, falling back to `start` and then to the initial position."""
        return cursors.get(workflow_key, {}).get(
            self.setting, self.first if start is None else start
        )

    def position(self, value: Column) -> Column:
        return value.cast("string" if self.is_time else "bigint")


ID_CURSOR = Cursor("id", "last_loaded_id", INITIAL_ID)
UPDATE_TS_CURSOR = Cursor("update_ts", "last_loaded_ts", INITIAL_TIMESTAMP)
POLLED_TS_CURSOR = Cursor("polled_ts", "last_polled_ts", "0000-01-01 00:00:00")


def saved_position(
    settings_df: DataFrame, workflow_key: str, cursor: Cursor
) -> CursorPosition:
    """Return a workflow's latest saved position, or the initial position if it is missing or malformed."""
    workflow_df = settings_df.where(col("workflow_key") == workflow_key)
    raw_value = col("saved")[cursor.setting]
    parsed_value = (
        parse_timestamp_ntz(raw_value.try_cast("string"))
        if cursor.is_time
        else json_integer(raw_value)
    )
    parsed_df = with_json_object(
        workflow_df, "saved", "workflow_settings", f"{cursor.setting} variant"
    )
    latest_row = (
        parsed_df.orderBy(desc("id")).select(cursor.position(parsed_value)).first()
    )
    return (
        cursor.first if latest_row is None or latest_row[0] is None else latest_row[0]
    )
