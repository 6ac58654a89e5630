"""Column expressions that validate the checksums of card and bank numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_luhn(digits: Column) -> Column:
    """Validate a card number's Luhn checksum, which doubles every second digit from the right."""

    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(index % 2 == 1, doubled).otherwise(digit)

    return _weighted_digit_sum(F.reverse(digits), apply_weight) % 10 == 0


def passes_routing_sum(digits: Column) -> Column:
    """Validate an ABA routing number's checksum, using the repeating weights 3, 7 and 1."""
    weights = F.lit([3, 7, 1])
    return (
        _weighted_digit_sum(digits, lambda digit, index: digit * weights[index % 3])
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN without spaces.

    The first four characters are moved to the end, and letters are converted to numbers (A = 10).
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _weighted_digit_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    values = F.transform(
        F.split(digits, ""),
        lambda char, index: apply_weight(char.try_cast("int"), index),
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
