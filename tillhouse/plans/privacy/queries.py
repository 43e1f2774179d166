"""Erasure job that runs on a source folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.exports.lines import find_snapshot_differences
from tillhouse.plans.privacy.erasure import erase, summarize_personal_data
from tillhouse.plans.refresh import build_replayed_warehouse
from tillhouse.sources.folder import Sources
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def erase_users(
    spark: SparkSession,
    folder: str,
    requests: DataFrame | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Erase the requested users and summarize the data the warehouse still holds about each user.

    By default this uses a scratch warehouse refreshed twice, and erases the users deleted at the source.
    """
    sources = Sources(spark, folder)
    warehouse = (
        Warehouse(spark, warehouse_root)
        if warehouse_root
        else build_replayed_warehouse(sources)
    )
    if requests is None:
        differences = find_snapshot_differences(
            sources.doc_export, {"users": sources.user_docs}
        )
        requests = differences.where("difference = 'only_feed'").selectExpr(
            "object_id AS user_id"
        )
    log.warning(
        "Remove these superseded folders to complete the erasure: %s",
        ", ".join(erase(warehouse, requests)),
    )
    return summarize_personal_data(warehouse)
