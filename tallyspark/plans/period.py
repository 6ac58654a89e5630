"""The reporting period used by the predefined queries."""

from dataclasses import dataclass
from datetime import date, timedelta

from tallyspark.scope import DateRange, Scope

# The models hold out up to 20 days and need at least a week of training data before that.
MIN_PERIOD_DAYS = 28


@dataclass(frozen=True)
class Period:
    """A report day and its lookback window.

    Attributes:
        report_day: The date to treat as today.
        length: Number of days in the window, including the report day.
    """

    report_day: date
    length: int = 44

    def __post_init__(self) -> None:
        if self.length < MIN_PERIOD_DAYS:
            raise ValueError(f"a period needs at least {MIN_PERIOD_DAYS} days")

    def days_ago(self, days: int) -> date:
        return self.report_day - timedelta(days=days)

    def without_last(self, days: int) -> DateRange:
        return DateRange.ending(self.days_ago(days), self.length - days)

    @property
    def yesterday(self) -> date:
        return self.days_ago(1)

    @property
    def days(self) -> DateRange:
        return self.without_last(0)

    @property
    def closed_days(self) -> DateRange:
        """The completed sale dates, which exclude the report day."""
        return self.without_last(1)

    @property
    def trailing(self) -> Scope:
        return Scope.trailing(self.report_day)

    @property
    def daily(self) -> Scope:
        return Scope.daily(self.report_day)


DEFAULT_PERIOD = Period(date(2025, 4, 1))
