"""Bonus programme reports, run on a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bonuses.accounts import (
    compute_account_coverage,
    build_ledger_entries,
    compute_running_balances,
)
from tillhouse.plans.bonuses.ranks import (
    aggregate_grants_by_rank,
    extract_rank_awards,
    assign_ranks_by_spending,
)
from tillhouse.plans.dimensional.payments import first_lines, extract_payment_lines
from tillhouse.plans.dimensional.star import DerivedStar
from tillhouse.sources.folder import Sources


def bonus_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each account's ledger and running balance from the event log."""
    events = Sources(spark, folder).outbox
    return compute_running_balances(
        build_ledger_entries(first_lines(extract_payment_lines(events)), events)
    )


def bonus_user_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Match bonus accounts to order-system users, reporting orphans and duplicate accounts."""
    sources = Sources(spark, folder)
    return compute_account_coverage(sources.bonus_users, sources.user_docs)


def earned_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rank each account qualifies for based on its spending on closed orders."""
    sources = Sources(spark, folder)
    return assign_ranks_by_spending(
        sources.bonus_users, sources.bonus_ranks, DerivedStar(sources).sales
    )


def bonus_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bonuses granted with bonuses due under each account's rank at payment time."""
    sources = Sources(spark, folder)
    return aggregate_grants_by_rank(
        first_lines(extract_payment_lines(sources.outbox)),
        extract_rank_awards(sources.outbox),
        sources.bonus_ranks,
    )
