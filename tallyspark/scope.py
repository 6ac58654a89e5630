"""The scope of a run: its date range, commerce systems and tenants."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.tolerance import DEFAULT_TOLERANCE, Tolerance

# The supported commerce systems, named after their API response formats.
IDLIST = "idlist"
NESTED = "nested"
TOTALS = "totals"
FLAGGED = "flagged"
SYSTEMS = (IDLIST, NESTED, TOTALS, FLAGGED)

# Demo accounts, which reporting runs skip by default.
DEMO_TENANTS = (10000, 10027)

DEFAULT_RETRIES = 2
DEFAULT_TRAILING_DAYS = 30


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def ending(cls, end: date, days: int) -> DateRange:
        """Return the range of `days` days up to and including `end`."""
        return cls(end - timedelta(days=days - 1), end)

    @classmethod
    def before(cls, day: date, days: int) -> DateRange:
        """Return the range of `days` days immediately before `day`."""
        return cls.ending(day - timedelta(days=1), days)

    @classmethod
    def after(cls, day: date, days: int) -> DateRange:
        """Return the range of `days` days immediately after `day`."""
        return cls(day + timedelta(days=1), day + timedelta(days=days))

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(len(self))]

    def extended_back(self, days: int) -> DateRange:
        return DateRange(self.start - timedelta(days=days), self.end)

    def covers(self, column: str) -> Column:
        """Return a date range predicate on `column` that Spark can push down to the scan."""
        return F.expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )


@dataclass(frozen=True)
class Scope:
    """The tenant-days that a verification run checks, with its retry and tolerance settings.

    Attributes:
        days: The sale dates to check.
        report_day: The run date. Later file drop snapshots are ignored.
        systems: The commerce systems to check; None includes all, even unsupported ones.
        tenant: Check only this tenant, even if it is inactive or deleted.
        excluded: Tenants to skip.
        crm_id: Use only credentials with this system ID.
        retries: Maximum number of retries considered after a day's API count attempt fails.
        tolerance: The allowed difference between two counts.
    """

    days: DateRange
    report_day: date
    systems: tuple[str, ...] | None = SYSTEMS
    tenant: int | None = None
    excluded: tuple[int, ...] = ()
    crm_id: int | None = None
    retries: int = DEFAULT_RETRIES
    tolerance: Tolerance = DEFAULT_TOLERANCE

    def __post_init__(self) -> None:
        if self.retries < 0:
            raise ValueError("retries cannot be negative")

    @classmethod
    def trailing(cls, report_day: date, days: int = DEFAULT_TRAILING_DAYS) -> Scope:
        """Return the reporting scope: through yesterday, with retries, excluding demo accounts."""
        return cls(
            DateRange.before(report_day, days), report_day, excluded=DEMO_TENANTS
        )

    @classmethod
    def daily(cls, report_day: date) -> Scope:
        """Return the flag update scope: yesterday, without retries, for all tenants and systems."""
        return cls(DateRange.before(report_day, 1), report_day, systems=None, retries=0)

    @property
    def supported_systems(self) -> tuple[str, ...]:
        """The systems in scope that support verification."""
        return tuple(
            name for name in SYSTEMS if self.systems is None or name in self.systems
        )

    @property
    def snapshot_days(self) -> DateRange:
        """The snapshot dates whose file drops may contain the sales in scope."""
        return DateRange(min(self.days.start, self.report_day), self.report_day)

    def covers_verdicts(self) -> Column:
        """Return a predicate that selects the stored verdicts within this scope."""
        tenant_col = F.col("client_id")
        predicate = self.days.covers("sale_date") & ~tenant_col.isin(*self.excluded)
        if self.systems is not None:
            predicate &= F.col("crm_name").isin(*self.systems)
        return (
            predicate
            if self.tenant is None
            else predicate & (tenant_col == self.tenant)
        )
