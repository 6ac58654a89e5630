"""Monthly price tiers by trailing revenue."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.logic import case_when


@dataclass(frozen=True)
class PriceList:
    """Price tiers and their revenue thresholds.

    Attributes:
        tiers: Monthly prices, ascending. The last has no upper bound.
        bounds: Inclusive upper revenue bound of every tier except the last.
        special_bounds: Per-tenant overrides of the default bounds.
        price_ids: Billing service ID of each tier. Tenants are never moved to a tier without one.
    """

    tiers: tuple[int, ...]
    bounds: tuple[int, ...]
    special_bounds: Mapping[int, tuple[int, ...]] = field(default_factory=dict)
    price_ids: Mapping[int, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for bounds in (self.bounds, *self.special_bounds.values()):
            if len(bounds) != len(self.tiers) - 1 or list(bounds) != sorted(bounds):
                raise ValueError(
                    f"{bounds} are not ascending bounds for the tiers {self.tiers}"
                )

    @classmethod
    def from_json(cls, text: str) -> PriceList:
        """Parse a JSON object with this class's fields, converting tenant and tier keys to int."""
        config = json.loads(text)
        overrides = config.pop("special_bounds", {})
        price_ids = config.pop("price_ids", {})
        return cls(
            **{name: tuple(values) for name, values in config.items()},
            special_bounds={
                int(tenant): tuple(bounds) for tenant, bounds in overrides.items()
            },
            price_ids={int(tier): price_id for tier, price_id in price_ids.items()},
        )

    def tier(self, client_id: Column, revenue: Column) -> Column:
        """Return the tenant's tier for the given revenue. Upper bounds are inclusive."""
        tier_overrides = {
            tenant: self._tier_within(bounds, revenue)
            for tenant, bounds in self.special_bounds.items()
        }
        return case_when(
            client_id, tier_overrides, self._tier_within(self.bounds, revenue)
        )

    def price_id(self, tier: Column) -> Column:
        return case_when(tier, self.price_ids).cast("string")

    def _tier_within(self, bounds: tuple[int, ...], revenue: Column) -> Column:
        tier_index = sum(((revenue > bound).cast("int") for bound in bounds), F.lit(0))
        return F.get(F.lit(list(self.tiers)), tier_index)


# Current prices and revenue bounds, in dollars.
_TIERS = (99, 499, 1299, 2499, 3999)
DEFAULT_PRICES = PriceList(
    tiers=_TIERS,
    bounds=(10_000, 50_000, 500_000, 3_000_000),
    special_bounds={
        10039: (10_000, 50_000, 1_000_000, 3_000_000),
        30000: (10_000, 100_000, 500_000, 3_000_000),
    },
    price_ids={tier: f"price_tier_{tier}" for tier in _TIERS},
)


def tier_of_price(price: Column) -> Column:
    """Convert a subscription price to its tier by rounding half-even to whole dollars."""
    return F.bround(price).try_cast("int")
