"""A reporting database table with atomic upserts."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StringType

from tillhouse.operators.constraints import conform_to_schema
from tillhouse.session import struct_type
from tillhouse.sources.jdbc import Database
from tillhouse.storage.table import TableSpec

# The highest precision that all common databases support; Spark would round a wider decimal to fit.
MAX_DECIMAL_PRECISION = 31
# Some databases can't compare text of unbounded length.
MAX_KEY_LENGTH = 1000


@dataclass(frozen=True)
class DatabaseTable:
    """The database table `spec.name`, with the same `read`, `upsert` and `before_commit` interface as `Table`."""

    database: Database
    spec: TableSpec
    before_commit: Callable[[str], None] | None = None

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.database.reader().option("dbtable", self.spec.name).load(),
            self.spec.schema,
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key, creating the table if it doesn't exist.

        Executors write the rows to a new staging table. A single database transaction then merges them
        into the target, so readers see either the old rows or the new ones, even after a failure.
        """
        df = conform_to_schema(df, self.spec.schema)
        staging_table = f"{self.spec.name}_{uuid.uuid4().hex[:12]}"
        self._write(df.limit(0), self.spec.name, "ignore")
        try:
            self._write(df, staging_table, "errorifexists")
            self._refuse_repeats(staging_table)
            if self.before_commit:
                self.before_commit(self.spec.name)
            self.database.transact(*self._move_statements(staging_table))
        finally:
            with suppress(Py4JJavaError):
                self.database.transact(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        column_types = [
            f"{name} varchar({MAX_KEY_LENGTH})" for name in self._text_keys()
        ]
        for column in df.schema:
            if (
                isinstance(column.dataType, DecimalType)
                and column.dataType.precision > MAX_DECIMAL_PRECISION
            ):
                column_types.append(
                    f"{column.name} decimal({MAX_DECIMAL_PRECISION},{column.dataType.scale})"
                )
        overrides = (
            {"createTableColumnTypes": ", ".join(column_types)} if column_types else {}
        )
        self.database.writer(df).options(dbtable=table_name, **overrides).save(
            mode=mode
        )

    def _refuse_repeats(self, staging_table: str) -> None:
        """Raise on duplicate keys, which can occur when a task is lost just after committing and is retried."""
        key_columns = ", ".join(map(self.database.quoted, self.spec.key))
        duplicates_query = f"SELECT {key_columns} FROM {staging_table} GROUP BY {key_columns} HAVING count(*) > 1"
        if (
            not self.database.reader()
            .option("query", duplicates_query)
            .load()
            .isEmpty()
        ):
            raise RuntimeError(
                f"A key was sent to {self.spec.name} twice; nothing was changed."
            )

    def _move_statements(self, staging_table: str) -> list[str]:
        target = self.spec.name
        quote = self.database.quoted
        conditions = [
            f"{staging_table}.{column} = {target}.{column}"
            for column in map(quote, self.spec.key)
        ]
        # Some databases ignore trailing spaces when they compare text.
        conditions += [
            f"length({staging_table}.{column}) = length({target}.{column})"
            for column in map(quote, self._text_keys())
        ]
        columns = ", ".join(map(quote, struct_type(self.spec.schema).names))
        return [
            f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {' AND '.join(conditions)})",
            f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging_table}",
        ]

    def _text_keys(self) -> list[str]:
        return [
            name
            for name in self.spec.key
            if struct_type(self.spec.schema)[name].dataType == StringType()
        ]
