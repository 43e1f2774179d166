"""Customer jobs, run on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.history import Scd2Config
from tillhouse.plans.customers.people import (
    resolve_user_identities,
    compute_weekly_retention,
)
from tillhouse.plans.dimensional.tables import VALIDITY_SCHEMA
from tillhouse.plans.orders.current import get_closed_orders
from tillhouse.sources.folder import SECOND_INCREMENT_START, Sources
from tillhouse.sources.polls import split_by_poll_time
from tillhouse.storage.merges import insert_ignoring_conflicts, merge_scd2
from tillhouse.storage.table import TableSpec
from tillhouse.storage.warehouse import Warehouse

LOGINS = TableSpec(
    "dds/logins",
    "user_id string, login string, name string, polled_ts timestamp_ntz",
    key=("user_id",),
)
PROFILES = TableSpec(
    "dds/user_profiles",
    f"user_id string, version int, login string, name string, phone string, {VALIDITY_SCHEMA}",
    key=("user_id", "version"),
)
PROFILE_HISTORY = Scd2Config(
    ["user_id"], ["login", "name", "phone"], ["polled_ts"], "update_ts"
)


def insert_ignore_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert users in two batches, keeping the first user per login and all users with a null login."""
    logins = Warehouse.scratch(spark).table(LOGINS)
    sign_ups = keep_first(_read_user_states(spark, folder), ["user_id"], ["polled_ts"])
    for batch in split_by_poll_time(sign_ups, SECOND_INCREMENT_START):
        insert_ignoring_conflicts(logins, batch, ["login"], ["polled_ts", "user_id"])
    return logins.read()


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD2 history of each user's login, name and phone by merging two batches."""
    profiles = Warehouse.scratch(spark).table(PROFILES)
    changes = _read_user_states(spark, folder).where("update_ts IS NOT NULL").distinct()
    for batch in split_by_poll_time(changes, SECOND_INCREMENT_START):
        merge_scd2(profiles, batch, PROFILE_HISTORY)
    return profiles.read()


def duplicate_user_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group user accounts that belong to the same person."""
    return resolve_user_identities(Sources(spark, folder).user_docs)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly retention and revenue for cohorts defined by first order week."""
    return compute_weekly_retention(
        get_closed_orders(Sources(spark, folder).order_docs, "user_id", "order_ts")
    )


def _read_user_states(spark: SparkSession, folder: str) -> DataFrame:
    return Sources(spark, folder).user_docs.withColumnRenamed("_id", "user_id")
