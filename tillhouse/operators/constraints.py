"""Schema enforcement, data quality rules and quarantining of invalid rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tillhouse.session import struct_type

# SQL predicates for row-level violations. The only other rule kind, "unique", is checked across rows.
_VIOLATION_PREDICATES = {"not_null": "{0} IS NULL", "non_negative": "{0} < 0"}


class DataQualityError(ValueError):
    """Raised when a batch fails validation. `problems` maps each failed check to its row count."""

    def __init__(self, dataset_name: str, problems: Mapping[str, int]):
        super().__init__(
            f"{dataset_name}: "
            + ", ".join(
                f"{name} ({count} rows)" for name, count in sorted(problems.items())
            )
        )
        self.problems = dict(problems)


@dataclass(frozen=True)
class Rule:
    """A constraint on a column, or on a struct field given as a dotted path."""

    column: str
    kind: str

    @property
    def broken(self) -> str:
        return _VIOLATION_PREDICATES[self.kind].format(self._path)

    @property
    def violations(self) -> str:
        if self.kind == "unique":
            return f"count({self._path}) - count(DISTINCT {self._path})"
        return f"count_if({self.broken})"

    @property
    def _path(self) -> str:
        return ".".join(f"`{part}`" for part in self.column.split("."))


def not_null(*columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(column, "not_null") for column in columns)


def unique(*columns: str) -> tuple[Rule, ...]:
    """Create a separate uniqueness rule for each column. Nulls are allowed."""
    return tuple(Rule(column, "unique") for column in columns)


def non_negative(*columns: str) -> tuple[Rule, ...]:
    """Create a non-negative rule for each column. Nulls are allowed."""
    return tuple(Rule(column, "non_negative") for column in columns)


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its `violations` and `checked_rows` counts, computed in a single scan."""
    results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule"),
            expr("count(1) AS checked_rows"),
            expr(rule.violations).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def enforce_rules(df: DataFrame, rules: Sequence[Rule], dataset_name: str) -> None:
    """Validate `df` before a write, raising `DataQualityError` if any rule is violated."""
    failed_rules = count_violations(df, rules).where("violations > 0").collect()
    if failed_rules:
        raise DataQualityError(
            dataset_name,
            {f"{row.column_name} {row.rule}": row.violations for row in failed_rules},
        )


def conform_to_schema(
    df: DataFrame, schema: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast the columns declared in `schema`, filling missing columns from `defaults`.

    A value that can't be cast to its declared type fails the job.
    """
    missing_cols = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    df = df.withColumns(missing_cols)
    columns = []
    for field in struct_type(schema):
        value = df[field.name]
        if df.select(value).schema[0].dataType != field.dataType:
            cast_error = raise_error(
                concat(lit(f"{field.name} can't hold "), value.cast("string"))
            )
            value = when(
                value.isNotNull(), coalesce(value.try_cast(field.dataType), cast_error)
            )
        columns.append(value.alias(field.name))
    return df.select(*columns)


def first_failed_check(**checks: Column | str) -> Column:
    """Return the name of the first check whose failure condition is true, or null if there is none."""
    conditions = {
        name: expr(check) if isinstance(check, str) else check
        for name, check in checks.items()
    }
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def split_rejects(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (valid, rejected) rows. A row is rejected if its `reason` is not null."""
    return checked_df.where("reason IS NULL").drop("reason"), checked_df.where(
        "reason IS NOT NULL"
    )


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split into rows that pass every not-null and non-negative rule, and rejected rows with a `reason`."""
    checks = {
        f"{rule.column} {rule.kind}": rule.broken
        for rule in rules
        if rule.kind in _VIOLATION_PREDICATES
    }
    return split_rejects(df.withColumn("reason", first_failed_check(**checks)))


def raise_on_rejects(
    rejects_df: DataFrame, dataset_name: str, reason_col: str = "reason"
) -> None:
    """Raise `DataQualityError` if there are any rejected rows (strict mode)."""
    counts_by_reason = dict(rejects_df.groupBy(reason_col).count().collect())
    if counts_by_reason:
        raise DataQualityError(dataset_name, counts_by_reason)
