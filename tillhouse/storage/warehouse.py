"""Access to the tables under a warehouse's root folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import apply_required_settings, new_scratch_folder
from tillhouse.storage.table import Table, TableSpec


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    before_commit: Callable[[str], None] | None = None

    def __post_init__(self) -> None:
        apply_required_settings(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder, for a job that needs no existing state."""
        return cls(spark, new_scratch_folder(spark))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at `root`, or create a scratch warehouse if `root` is None."""
        return cls.scratch(spark) if root is None else cls(spark, root)

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest commit. A table that was never written reads as empty."""
        return Table(self.spark, self.root, spec, self.before_commit)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create(self, *specs: TableSpec) -> None:
        """Create each table if it doesn't exist."""
        for spec in specs:
            self.table(spec).create()
