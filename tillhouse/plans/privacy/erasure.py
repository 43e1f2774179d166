"""Erase users' personal data from a loaded warehouse. Their orders, the facts and the mart are retained."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline

from tillhouse.functions.json_text import parse_document
from tillhouse.functions.money import total
from tillhouse.operators.merge import new_keys
from tillhouse.plans.dimensional.rules import filter_closed, compute_order_totals
from tillhouse.plans.dimensional.star import StoredStar
from tillhouse.plans.dimensional.tables import DM_USERS
from tillhouse.plans.privacy.scrubbing import ERASED_USERS, Scrubber
from tillhouse.plans.staging.documents import STG_ORDERS, STG_USERS
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse


def erase(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Erase each `user_id` in `requests`, and return the superseded folders that still hold their data.

    Erasure is complete only once the warehouse operator deletes those folders; see `Table.unused_folders`.
    Requests are committed first and each table is then rewritten against all recorded requests, so an interrupted
    run is safe to retry. Each run makes a full pass over three tables, so submit requests in batches.
    """
    erased_users = warehouse.table(ERASED_USERS)
    erased_users.append(
        new_keys(
            requests.select("user_id").dropna().distinct(),
            erased_users.read(),
            ["user_id"],
        )
    )
    scrubber = Scrubber(warehouse)
    users, *staging_tables = tables = [
        warehouse.table(spec) for spec in (DM_USERS, STG_USERS, STG_ORDERS)
    ]
    rewrites = [
        partial(
            table.rewrite,
            scrubber.documents(table.read(), table.spec),
            scrubber.unusable_lines(table.rejects()),
        )
        for table in staging_tables
    ]
    run_concurrently(
        warehouse.spark, partial(users.rewrite, scrubber.users(users.read())), *rewrites
    )
    return [folder for table in tables for folder in table.unused_folders()]


def summarize_personal_data(warehouse: Warehouse) -> DataFrame:
    """Summarize the stored personal data and settled order total for each user in the dimension."""
    star = StoredStar(warehouse)
    parsed_order = parse_document("object_value", "user struct<id string>, note string")
    orders_by_user = (
        warehouse.read(STG_ORDERS)
        .select(inline(array(parsed_order)))
        .groupBy(col("user.id").alias("user_id"))
    )
    users = star.users.drop("id")
    settled_orders = compute_order_totals(star.facts, filter_closed(star.orders))
    for user_attributes in (
        warehouse.read(ERASED_USERS).selectExpr("user_id", "true AS erased"),
        warehouse.read(STG_USERS).selectExpr("object_id AS user_id", "true AS staged"),
        orders_by_user.agg(
            count("*").alias("staged_orders"), count("note").alias("noted_orders")
        ),
        settled_orders.groupBy("user_id").agg(
            total("total_sum").alias("settled_total")
        ),
    ):
        users = users.join(user_attributes, "user_id", "left")
    return users.fillna(False).fillna(
        {"staged_orders": 0, "noted_orders": 0, "settled_total": 0}
    )
