"""Processing fee rates by effective date."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillhouse.functions.money import FEE_RATE
from tillhouse.storage.table import Cursors


@dataclass(frozen=True)
class FeeSchedule:
    """The standard fee rate, overridden by `periods` of (first day, last day, rate).

    Later entries take precedence where periods overlap. The mart commits its schedule with its rows,
    so a late-arriving sale on a backfilled day doesn't revert that day to the standard rate.
    """

    periods: tuple[tuple[date, date, Decimal], ...] = ()

    @classmethod
    def saved_in(cls, cursors: Cursors) -> "FeeSchedule":
        parse_date = date.fromisoformat
        saved_periods = cursors.get("fee_schedule", {}).get("periods", [])
        return cls(
            tuple(
                (parse_date(start), parse_date(end), Decimal(rate))
                for start, end, rate in saved_periods
            )
        )

    @property
    def to_save(self) -> Cursors:
        return {
            "fee_schedule": {
                "periods": [list(map(str, period)) for period in self.periods]
            }
        }

    def with_period(
        self, first_day: date, last_day: date, rate: Decimal
    ) -> "FeeSchedule":
        if first_day > last_day or not 0 <= rate <= 1:
            raise ValueError(
                "A fee period needs at least one day and a rate from 0 to 1."
            )
        retained_periods = [
            period
            for period in self.periods
            if period[0] < first_day or period[1] > last_day
        ]
        return FeeSchedule(
            (*retained_periods, (first_day, last_day, Decimal(str(rate))))
        )

    def rate_on(self, date_col: Column) -> Column:
        overrides = [
            when(date_col.between(start, end), rate)
            for start, end, rate in reversed(self.periods)
        ]
        return coalesce(*overrides, lit(FEE_RATE))
