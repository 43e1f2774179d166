"""User identity resolution and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lower, trim

from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_week
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import lookup_join

# Entered by users who don't provide a phone number.
PLACEHOLDER_PHONE = "+999000000000"


def resolve_user_identities(docs: DataFrame) -> DataFrame:
    """Group users transitively by shared login or phone. Return each user's group id (minimum user id) and size."""
    contact_key = ["kind", "value"]
    contacts = (
        docs.selectExpr(
            "_id AS user_id",
            "stack(2, 'login', login, 'phone', phone) AS (kind, value)",
        )
        .withColumn("value", lower(trim("value")))
        .where(
            f"value <> '' AND NOT (kind = 'phone' AND value = '{PLACEHOLDER_PHONE}')"
        )
    )
    # Link users who share a contact to their minimum user id, which connects them without generating all pairs.
    user_id_bounds = contacts.groupBy(*contact_key).agg(
        F.min("user_id").alias("least"), F.max("user_id").alias("greatest")
    )
    edges = lookup_join(
        contacts, user_id_bounds.where("least < greatest"), contact_key, "inner"
    ).select("user_id", "least")
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(1) + 1 AS group_size"))
    users = (
        docs.selectExpr("_id AS user_id").distinct().join(components, "user_id", "left")
    )
    return lookup_join(
        users.withColumn("group_id", coalesce("group_id", "user_id")),
        group_sizes,
        ["group_id"],
    ).selectExpr("user_id", "group_id", "coalesce(group_size, 1) AS group_size")


def compute_weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly active users, retention and revenue for cohorts defined by first order week.

    Orders are aggregated per user and week first, so both windows have at most one row per week in each partition.
    """
    user_weeks = orders.groupBy(
        "user_id", truncate_to_week("order_ts").alias("week")
    ).agg(total("cost").alias("spent"))
    cohorts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since")
        )
        .agg(expr("count(1) AS active_users"), total("spent").alias("revenue"))
    )
    # Every user in a cohort is active in its first week, so the maximum active user count is the cohort size.
    cohorts_with_size = cohorts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    retention = expr("active_users / cohort_users AS retention")
    return cohorts_with_size.select(
        "cohort_week",
        "weeks_since",
        "cohort_users",
        "active_users",
        retention,
        "revenue",
    )
