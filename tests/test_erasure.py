"""Test user data erasure. The names, notes and truncated JSON are synthetic."""

from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import EXPECTED_MART, day, document, make_df, order, worked_example
from tests.support import collect_sorted
from tillhouse.plans.dimensional.recovery import stop_before_commit
from tillhouse.plans.privacy.erasure import erase, summarize_personal_data
from tillhouse.plans.privacy.queries import erase_users
from tillhouse.plans.refresh import SourceFeeds, refresh
from tillhouse.plans.settlement.mart import SETTLEMENT_REPORT
from tillhouse.plans.staging.documents import STG_USERS, stage_exports

EXPECTED_AFTER_ERASURE = [
    ("u1", "", "", True, False, 5, 0, Decimal("520.5")),
    ("u2", "", "Second", False, True, 2, 2, 100),
]


def make_sources_with_pii():
    tables = worked_example()
    tables["user_docs"][0] |= {"login": "secret", "name": "secret"}
    for doc in tables["order_docs"]:
        doc["note"] = (
            'a "secret", \\' if doc["user"]["id"] == "u1" else 'ring,"note":"twice"'
        )
    return tables


def find_files_with_pii(warehouse):
    paths = Path(warehouse.root).rglob("*.parquet")
    return [
        str(path)
        for path in paths
        if "secret" in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_erased_pii_remains_only_in_superseded_folders_and_is_not_reingested(
    spark, warehouse, sources_of, tmp_path
):
    tables = make_sources_with_pii()
    requests_df = make_df(spark, [("u1",), ("u1",), ("U2",), (None,)], "user_id string")
    (tmp_path / "users.jsonl").write_text(
        '{"name": "secret", "_id": {"$oid": "u1"}, "upd\n{"cut'
    )
    stage_exports(warehouse, {"users": str(tmp_path / "users.jsonl")})
    refresh(warehouse, SourceFeeds.by_cursor(sources_of(**tables)))
    assert stop_before_commit(warehouse, partial(erase, requests=requests_df))
    for _ in range(2):
        superseded_folders = tuple(erase(warehouse, requests_df))
        assert (
            collect_sorted(summarize_personal_data(warehouse)) == EXPECTED_AFTER_ERASURE
        )

    tables["user_docs"].append(document("u1", day(9), name="secret"))
    tables["order_docs"].append(
        order("o1", day(9), "r1", "u1", "2022-10-02 12:00:00", note="secret")
    )
    refresh(warehouse, SourceFeeds.by_cursor(sources_of(**tables)))
    stage_exports(warehouse, {"users": str(tmp_path / "users.jsonl")})
    assert collect_sorted(summarize_personal_data(warehouse)) == EXPECTED_AFTER_ERASURE
    assert collect_sorted(warehouse.table(STG_USERS).rejects(), "json_text") == [
        ('{"cut',)
    ]
    assert collect_sorted(warehouse.read(SETTLEMENT_REPORT)) == EXPECTED_MART
    pii_files = find_files_with_pii(warehouse)
    assert pii_files and all(path.startswith(superseded_folders) for path in pii_files)


def test_users_missing_from_export_are_erased_by_default(spark, sources_of):
    export = [
        (1, "users", '{"_id": {"$oid": "u2"}}'),
        (2, "restaurants", '{"_id": {"$oid": "u1"}}'),
    ]
    assert (
        collect_sorted(
            erase_users(
                spark, sources_of(**make_sources_with_pii(), doc_export=export).folder
            )
        )
        == EXPECTED_AFTER_ERASURE
    )
