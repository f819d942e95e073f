"""Date settings and SKU and site normalization rules for a planning run. Jobs never read the system clock."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date
from typing import Literal


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` months and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, count: int) -> list[date]:
    """Return the start dates of ``count`` consecutive months, beginning with the month of ``start``."""
    return [shift_month(start, offset) for offset in range(count)]


@dataclass(frozen=True)
class SkuRules:
    """Channel markers to strip from a SKU. Markers in each group are applied in the order listed."""

    prefixes: tuple[str, ...] = ("FBA-",)
    suffixes: tuple[str, ...] = ("-US", "-EU")
    infixes: tuple[str, ...] = ("-NEW",)


@dataclass(frozen=True)
class SiteRules:
    """Rules that map country names in a label to site codes. The first matching rule takes precedence.

    An unmatched label is kept unchanged, or truncated to its first character with ``"first_char"``.
    """

    codes: tuple[tuple[str, str], ...] = (
        ("美国", "us"),
        ("英国", "gb"),
        ("德国", "de"),
        ("日本", "jp"),
        ("加拿大", "ca"),
    )
    unmatched: Literal["keep", "first_char"] = "keep"

    def __post_init__(self) -> None:
        if self.unmatched not in ("keep", "first_char"):
            raise ValueError(
                f"unmatched must be 'keep' or 'first_char', not {self.unmatched!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration for a planning run.

    Attributes:
        as_of: The run date, which selects the stock snapshot and starts the horizon.
        horizon: Number of months to project.
        forecast_months: Number of monthly columns in the ordering forecasts.
        period: The target month for orders.
        lag_days: Number of days before ``as_of`` for which sales are still subject to revision.
    """

    as_of: date = date(2021, 5, 20)
    horizon: int = 6
    forecast_months: int = 8
    period: date = date(2021, 9, 1)
    lag_days: int = 2
    sku_rules: SkuRules = SkuRules()
    site_rules: SiteRules = SiteRules()

    def __post_init__(self) -> None:
        if not 1 <= self.horizon <= self.forecast_months:
            raise ValueError(
                f"horizon must be between 1 and {self.forecast_months} months"
            )

    @property
    def months(self) -> list[date]:
        """The start date of each month in the planning horizon."""
        return month_range(self.as_of, self.horizon)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from a TOML document whose keys match the attribute names."""
        config = tomllib.loads(text)
        sku_config = {
            kind: tuple(markers)
            for kind, markers in config.pop("sku_rules", {}).items()
        }
        site_config = config.pop("site_rules", {})
        if "codes" in site_config:
            site_config["codes"] = tuple(site_config["codes"].items())
        return cls(
            sku_rules=SkuRules(**sku_config),
            site_rules=SiteRules(**site_config),
            **config,
        )


DEFAULT_SETTINGS = Settings()
