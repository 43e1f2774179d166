"""Helpers for verifying recovery from loads aborted before commit and from late-arriving dimension rows."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.money import total
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.merge import new_keys
from tillhouse.plans.dimensional.tables import DM_ORDERS, FCT_PRODUCT_SALES
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


class WriteAborted(Exception):
    """Raised when a write is intentionally aborted."""


def stop(table_name: str) -> None:
    """Abort every write when used as a `before_commit` hook."""
    raise WriteAborted(table_name)


def stop_before_commit(
    warehouse: Warehouse, load: Callable[[Warehouse], object]
) -> bool:
    """Abort `load` after it writes data but before it commits its cursor. Return False if it had nothing to write."""
    try:
        load(replace(warehouse, before_commit=stop))
    except WriteAborted:
        return True
    return False


def get_retry_outcomes(warehouse: Warehouse, orders_before_retry: Table) -> DataFrame:
    """Report the recovery status and sales totals of each order rejected and not loaded in `orders_before_retry`."""
    join_key = ["order_key"]
    rejects = keep_first(orders_before_retry.rejects(), join_key, ["polled_ts"])
    missing_orders = new_keys(
        rejects, orders_before_retry.read_for(rejects, join_key), join_key
    )
    recovered = (
        warehouse.table(DM_ORDERS)
        .changes(orders_before_retry.version)
        .select("order_key", "order_status")
    )
    facts = warehouse.table(FCT_PRODUCT_SALES).read_for(recovered, join_key)
    sales_totals = facts.groupBy(join_key).agg(
        expr("count(1) AS fact_count"), total("total_sum").alias("total_sum")
    )
    return (
        missing_orders.select("order_key", "reason")
        .join(recovered, join_key, "left")
        .join(sales_totals, join_key, "left")
        .selectExpr(
            "order_key",
            "reason AS first_reason",
            "order_status IS NOT NULL AS recovered",
            "order_status",
            "coalesce(fact_count, 0) AS fact_count",
            "coalesce(total_sum, 0) AS total_sum",
        )
    )
