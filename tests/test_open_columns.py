"""The columns that plain SQL doesn't state: surrogate ids and canonical JSON."""

import json
import re
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import side_by_side, load_source_database
from tillhouse.named_queries import named_queries
from tillhouse.plain_sql import load_definitions, build_statement

# SQL that lists each query's ids in arrival order. The query output is registered as the table `result`.
IDS_BY_ARRIVAL = {
    "dm_products": """
        SELECT id FROM result JOIN (
            SELECT coalesce(product_id, '') AS product_id, restaurant_id, update_ts AS active_from,
                   min((polled_ts, restaurant_id, position)) AS arrival
            FROM menu_items GROUP BY ALL HAVING count(*) = 1
        ) USING (product_id, restaurant_id, active_from) ORDER BY arrival""",
    "dm_orders": """
        SELECT id FROM result JOIN finished_orders USING (order_key, restaurant_id, user_id, order_ts)
        GROUP BY id, order_key ORDER BY min(polled_ts), order_key""",
    "dm_users": """
        SELECT id FROM result JOIN user_docs ON _id = user_id AND update_ts > '2022-01-01'
        GROUP BY id, user_id ORDER BY min(polled_ts), user_id""",
    "stg_orders": """
        SELECT id FROM result JOIN staged_states USING (object_id) WHERE feed = 'order_docs'
        GROUP BY id, object_id ORDER BY min((run, staged_states.update_ts)), object_id""",
    "assign_surrogate_keys": "SELECT id FROM result ORDER BY first_polled_ts, order_key",
}


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    """Run the queries with AQE partition coalescing disabled, so that ids are assigned across multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_query(name):
        return named_queries()[name](session, sample_folder).toArrow()

    return side_by_side(
        {
            name: partial(run_query, name)
            for name in [*IDS_BY_ARRIVAL, "normalize_documents"]
        }
    )


@pytest.mark.parametrize("name", IDS_BY_ARRIVAL)
def test_surrogate_keys_are_positive_unique_and_in_arrival_order(
    results, sample_folder, name
):
    result_table = results[name].result()
    database = load_source_database(sample_folder)
    database.register("result", result_table)
    for view in ("menu_items", "finished_orders", "staged_states"):
        database.execute(
            f"CREATE TABLE {view} AS {build_statement(view, load_definitions())}"
        )
    ids = [row_id for (row_id,) in database.sql(IDS_BY_ARRIVAL[name]).fetchall()]
    assert len(set(result_table["id"].to_pylist())) == len(result_table)
    # A few product versions were polled twice. Their arrival order is ambiguous, so the SQL above excludes them.
    assert len(ids) >= (0.9 if name == "dm_products" else 1) * len(result_table)
    assert ids[0] > 0 and ids == sorted(ids)


def test_surrogate_keys_are_stable_across_batches(results):
    for row in results["assign_surrogate_keys"].result().to_pylist():
        assert row["id_after_batch_1"] == (row["id"] if row["batch"] == 1 else None)


def test_canonical_json_matches_source_with_extended_json_unwrapped(
    results, sample_folder
):
    parse_json = partial(json.loads, parse_float=Decimal)
    expected = {}
    for line in (
        pq.read_table(f"{sample_folder}/doc_export.parquet")
        .sort_by("line_id")
        .to_pylist()
    ):
        text = re.sub(r'\{\s*"\$oid"\s*:\s*("[^"]*")\s*\}', r"\1", line["json_text"])
        text = re.sub(
            r'\{\s*"\$date"\s*:\s*"(.{10})T(.{8})[^"]*"\s*\}', r'"\1 \2"', text
        )
        try:
            if isinstance(document := parse_json(text), dict):
                expected[line["line_id"]] = (line["collection_name"], document)
        except ValueError:
            continue

    rows = results["normalize_documents"].result().to_pylist()
    assert {
        row["line_id"]: (row["collection_name"], parse_json(row["canonical_json"]))
        for row in rows
    } == expected
    for row in rows:
        expected_entry = expected[row["line_id"]]
        assert row["object_id"] == expected_entry[1].get("_id")
        assert row["first_line_id"] == next(
            line_id for line_id, entry in expected.items() if entry == expected_entry
        )
