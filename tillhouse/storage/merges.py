"""Strategies for merging a batch into a stored table. The `order_by` columns always define arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.dedupe import keep_last
from tillhouse.operators.history import Scd2Config, merge_scd2_history
from tillhouse.operators.merge import assign_ids, get_new_records, drop_unique_conflicts
from tillhouse.storage.table import Cursors, Table, WriteResult


def upsert_latest_rows(
    table: Table,
    batch_df: DataFrame,
    order_by: Sequence[str],
    cursors: Cursors | None = None,
) -> WriteResult:
    """Upsert the batch's latest row for each key. Nulls also overwrite stored values."""
    return table.upsert(keep_last(batch_df, table.spec.key, order_by), cursors)


def insert_if_absent(
    table: Table,
    batch_df: DataFrame,
    order_by: Sequence[str],
    cursors: Cursors | None = None,
    rejects_df: DataFrame | None = None,
) -> WriteResult:
    """Append the first row of each new key, numbered if the table has surrogate ids."""
    return table.append(
        get_rows_to_insert(table, batch_df, order_by), cursors, rejects_df
    )


def get_rows_to_insert(
    table: Table, batch_df: DataFrame, order_by: Sequence[str], batch_size: int = 0
) -> DataFrame:
    """Return the rows that `insert_if_absent` would append. See `get_new_records` for how `batch_size` is used."""
    key = table.spec.key
    return _assign_surrogate_ids(
        table,
        get_new_records(
            batch_df,
            table.read_for(batch_df, key, batch_size),
            key,
            order_by,
            batch_size,
        ),
        order_by,
    )


def insert_ignoring_conflicts(
    table: Table, batch_df: DataFrame, unique: Sequence[str], order_by: Sequence[str]
) -> WriteResult:
    """Append the rows that don't duplicate an earlier row on the `unique` columns; nulls never conflict."""
    return table.append(
        drop_unique_conflicts(
            batch_df, table.read_for(batch_df, unique), unique, order_by
        )
    )


def merge_scd2(
    table: Table,
    changes_df: DataFrame,
    config: Scd2Config,
    cursors: Cursors | None = None,
    rejects_df: DataFrame | None = None,
    batch_size: int = 0,
) -> WriteResult:
    """Merge roughly `batch_size` changes into an SCD Type 2 table. Only new and newly closed versions are written."""
    versions_df = merge_scd2_history(
        table.read_for(changes_df, config.key, batch_size), changes_df, config
    )
    return table.upsert(
        _assign_surrogate_ids(table, versions_df, config.order), cursors, rejects_df
    )


def _assign_surrogate_ids(
    table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    return assign_ids(df, order_by, table.last_id) if "id" in table.columns else df
