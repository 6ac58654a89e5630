"""Tolerance checks and match percentages for reconciling counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.logic import is_true

# Minimum percentage of the source count required to pass a ratio check.
MIN_RATIO_PCT = 90


@dataclass(frozen=True)
class Tolerance:
    """A mismatch threshold that scales with order volume.

    One missing order out of 24 is noise, but fails a fixed 99% threshold. Mismatches are therefore
    modeled as Poisson events: the threshold is the expected count plus `z` standard deviations,
    with a minimum of `floor`.

    Attributes:
        rate: Expected mismatch rate. Pass a column for per-row rates.
        z: Number of standard deviations allowed above the expected count.
        floor: Number of mismatches allowed regardless of volume.
    """

    rate: float | Column = 0.01
    z: float = 1.65
    floor: float = 5.0

    def allowed(self, volume: Column) -> Column:
        """Return the number of mismatches allowed at this volume, or null if it is null."""
        return F.when(volume >= 0, self._limit(volume)).when(volume < 0, self.floor)

    def allowed_pct(self, volume: Column) -> Column:
        """Return the allowed mismatches as a percentage of volume, or 100 if volume <= 0."""
        return F.when(volume <= 0, 100.0).otherwise(
            100.0 * self.allowed(volume) / volume
        )

    def agree(self, first: Column, second: Column) -> Column:
        """Check whether two counts are within tolerance of each other; false if either is null."""
        return is_true(
            abs_difference(first, second) <= self._limit(F.greatest(first, second))
        )

    def keeps_up(self, source: Column, target: Column) -> Column:
        """Check whether the target's shortfall is within tolerance. A surplus always passes."""
        return is_true(F.try_subtract(source, target) <= self._limit(source))

    def _limit(self, count: Column) -> Column:
        expected = count * self.rate
        return F.greatest(F.lit(self.floor), expected + self.z * F.sqrt(expected))


DEFAULT_TOLERANCE = Tolerance()


def abs_difference(first: Column, second: Column) -> Column:
    """Return the absolute difference, or null on overflow (e.g. from an invalid API count)."""
    return F.try_subtract(strict_greatest(first, second), F.least(first, second))


def strict_greatest(first: Column, second: Column) -> Column:
    """Like `greatest`, but return null if either value is null."""
    return F.when(first >= second, first).when(first < second, second)


def smaller(first: Column, second: Column) -> Column:
    """Like `least`, but return null if either value is null."""
    return F.when(first <= second, first).when(first > second, second)


def ratio_pct(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole. A zero `whole` gives 100 if `part` is zero, or 0 if nonzero."""
    zero_denominator_pct = F.when(part == 0, 100.0).when(F.isnotnull(part), 0.0)
    return F.when(whole == 0, zero_denominator_pct).otherwise(100.0 * part / whole)


def match_pct(first: Column, second: Column) -> Column:
    """Return the smaller count as a percentage of the larger."""
    return ratio_pct(smaller(first, second), strict_greatest(first, second))


def rounded_pct(part: Column, whole: Column, decimals: int = 2) -> Column:
    """Return `ratio_pct` rounded half-up to `decimals` places.

    Uses decimal arithmetic because floating-point error can round an exact half either way.
    """
    zero_denominator_pct = F.when(part == 0, 100).when(F.isnotnull(part), 0)
    pct = part.cast("decimal(19,0)") * 100 / whole
    return (
        F.when(whole == 0, zero_denominator_pct)
        .otherwise(pct)
        .try_cast(f"decimal(12,{decimals})")
    )


def rounded_match_pct(first: Column, second: Column, decimals: int = 2) -> Column:
    return rounded_pct(smaller(first, second), strict_greatest(first, second), decimals)
