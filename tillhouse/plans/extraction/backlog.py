"""Process a backlog of document changes in bounded pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr

from tillhouse.operators.paging import find_page_boundaries
from tillhouse.operators.sequences import Sequences, max_before, sum_before
from tillhouse.session import materialize
from tillhouse.sources.cursors import UPDATE_TS_CURSOR
from tillhouse.storage.table import TableSpec, WriteResult
from tillhouse.storage.warehouse import Warehouse


def page_log_spec(workflow_key: str) -> TableSpec:
    return TableSpec(
        f"stg/pages/{workflow_key}",
        "page int, cursor_before timestamp_ntz, cursor_after timestamp_ntz, rows_read bigint, documents bigint",
        key=("page",),
    )


def drain_backlog(
    warehouse: Warehouse,
    workflow_key: str,
    docs: DataFrame,
    page_size: int,
    max_pages: int | None = None,
) -> WriteResult:
    """Paginate the changes after the saved cursor, and log each page's cursors and counts.

    The pages match those that one job per page would read, but are all computed in a fixed number of passes.
    `max_pages` limits the pages per call. After an early stop or a failure, the next call resumes from the log.
    """
    page_log = warehouse.table(page_log_spec(workflow_key))
    start_cursor = UPDATE_TS_CURSOR.literal(
        UPDATE_TS_CURSOR.saved(page_log.cursors, workflow_key)
    )
    backlog = materialize(
        docs.where(col("update_ts") > start_cursor)
        .select("update_ts", "_id", "polled_ts")
        .distinct()
    )
    pages = _summarize_pages(
        backlog, find_page_boundaries(backlog, "update_ts", page_size)
    )
    if max_pages is not None:
        pages = pages.where(col("page") <= max_pages)
    resume_columns = {
        "page": col("page") + page_log.count(),
        "cursor_before": coalesce("cursor_before", start_cursor),
    }
    pages = materialize(pages.withColumns(resume_columns))
    end_cursor = pages.agg(UPDATE_TS_CURSOR.position(F.max("cursor_after"))).first()[0]
    return (
        page_log.append(pages, {workflow_key: {UPDATE_TS_CURSOR.setting: end_cursor}})
        if end_cursor
        else WriteResult()
    )


def _summarize_pages(backlog: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute the cursors and counts of each page.

    A boundary marker sorts after each page's last row, so a running count of markers gives the page number.
    """
    combined = backlog.unionByName(
        boundaries.withColumn("update_ts", col("edge")), allowMissingColumns=True
    )
    flagged = combined.selectExpr("*", "0 AS _all", "int(edge IS NOT NULL) AS marks")
    running_counts = Sequences.of(
        flagged, ["_all"], ["update_ts", "marks", "_id", "polled_ts"]
    ).scan(pages_before=sum_before("marks"), cursor_before=max_before("edge"))
    return (
        running_counts.rows.where("marks = 0")
        .groupBy(expr("int(coalesce(pages_before, 0) + 1) AS page"), "cursor_before")
        .agg(
            F.max("update_ts").alias("cursor_after"),
            expr("count(1) AS rows_read"),
            count_distinct("_id").alias("documents"),
        )
    )
