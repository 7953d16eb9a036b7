"""The range of months that a study covers."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from areashift.errors import InputError
from areashift.functions.sql import format_literals, quoted

PERIOD_CONF_KEY = "spark.areashift.period"


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of consecutive months, each represented by its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.last < self.first:
            raise ValueError(f"{self.first} to {self.last} is no run of whole months")

    def __str__(self) -> str:
        return f"{self.first:%Y%m}-{self.last:%Y%m}"

    @classmethod
    def parse(cls, period: str) -> "Calendar":
        """Parse a period string such as '202202-202606'."""
        try:
            first, last = (
                datetime.strptime(month, "%Y%m").date() for month in period.split("-")
            )
            return cls(first, last)
        except ValueError as error:
            raise InputError(f"'{period}' is no period like 202202-202606") from error

    @property
    def years(self) -> range:
        return range(self.first.year, self.last.year + 1)

    @property
    def months(self) -> list[date]:
        num_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [add_months(self.first, offset) for offset in range(num_months)]

    @property
    def codes(self) -> list[str]:
        """The months in the YYYYMM format used by the census."""
        return [f"{month:%Y%m}" for month in self.months]

    def holds(self, column: str) -> Column:
        """Return a predicate that a string column equals one of the month codes; supports Parquet filter pushdown."""
        return expr(f"{quoted(column)} IN ({format_literals(self.codes)})")


STUDY_CALENDAR = Calendar(first=date(2022, 2, 1), last=date(2026, 6, 1))


def study_calendar(spark: SparkSession, default: Calendar = STUDY_CALENDAR) -> Calendar:
    """Return the period configured by the session's ``PERIOD_CONF_KEY``, or ``default`` if it is unset."""
    period = spark.conf.get(PERIOD_CONF_KEY, None)
    return Calendar.parse(period) if period else default
