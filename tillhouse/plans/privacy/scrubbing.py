"""The erased users table and the scrubbing logic for it. Loads also apply it, so erased data is never re-ingested."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    get_json_object,
    lit,
    regexp_replace,
    sha2,
    split,
    when,
)

from tillhouse.operators.lookups import broadcast_if_small, lookup_join
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

ERASED_USERS = TableSpec("privacy/erased_users", "user_id string", key=("user_id",))

_NOTE_PATTERN = r'(?<=[{,])"note":"(?:[^"\\]++|\\.)*+"'


class Scrubber:
    """Removes erased users' personal data from DataFrames. Query plans are unchanged until a user is erased."""

    def __init__(self, warehouse: Warehouse):
        self._erased = warehouse.table(ERASED_USERS)

    def documents(self, staged_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Drop erased users' staged user documents and redact the notes on their orders."""
        collection = spec.name.rpartition("/")[2] if self._erased.version else None
        if collection == "users":
            return (
                self._marked(staged_df, col("object_id"))
                .where("_erased IS NULL")
                .drop("_erased")
            )
        if collection == "orders":
            flagged_df = self._marked(
                staged_df, get_json_object("object_value", "$.user.id")
            )
            return _redact_columns(
                flagged_df,
                object_value=regexp_replace(
                    "object_value", _NOTE_PATTERN, '"note":null'
                ),
            )
        return staged_df

    def users(self, users_df: DataFrame) -> DataFrame:
        """Replace erased users' login and name with empty strings in user dimension rows."""
        if not self._erased.version:
            return users_df
        return _redact_columns(
            self._marked(users_df, col("user_id")),
            user_login=lit(""),
            user_name=lit(""),
        )

    def unusable_lines(self, rejects_df: DataFrame) -> DataFrame:
        """Drop quarantined export lines that contain an erased user's id in quotes. Lines need not be valid JSON."""
        if not self._erased.version:
            return rejects_df
        line_hash = sha2("json_text", 256)
        tokens_df = rejects_df.select(
            line_hash.alias("_line"), explode(split("json_text", '"')).alias("user_id")
        )
        matched_df = lookup_join(
            tokens_df, self._erased.read(), ["user_id"], "left_semi"
        )
        return rejects_df.join(matched_df, line_hash == col("_line"), "left_anti")

    @cached_property
    def _marks(self) -> DataFrame:
        return broadcast_if_small(
            self._erased.read().selectExpr("user_id AS _user", "true AS _erased")
        )

    def _marked(self, df: DataFrame, user_id: Column) -> DataFrame:
        return lookup_join(
            df.withColumn("_user", user_id), self._marks, ["_user"]
        ).drop("_user")


def _redact_columns(flagged_df: DataFrame, **replacements: Column) -> DataFrame:
    columns = {
        name: when(col("_erased"), value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return flagged_df.withColumns(columns).drop("_erased")
