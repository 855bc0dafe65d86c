"""Immutable configuration for a study's business rules and dates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Settings:
    """Study parameters that vary by country, year or definition of control.

    The defaults describe the Norwegian registers and the income years 2024 and 2025.
    """

    # Register conventions: country codes, legal forms and holder ID lengths.
    home_countries: tuple[str, ...] = ("NO", "NOR")
    branch_form: str = "NUF"
    foreign_entity_form: str = "UTLA"
    public_form: str = "ASA"
    organisation_id_length: int = 9
    birth_year_length: int = 4

    # Control threshold, chain traversal depth limit, and stake tolerance for matching emigrants.
    control_threshold: float = 0.5
    max_chain_depth: int = 10
    emigrant_tolerance: float = 0.005

    # Years to report changes for. Each also requires the prior year's holdings.
    income_years: tuple[int, ...] = (2024, 2025)

    # Establishment snapshot dates: the initial dump, year end, and those used for yearly averages.
    dump_date: date = date(2024, 7, 1)
    year_end_date: date = date(2025, 12, 31)
    archived_dates: tuple[date, ...] = (
        date(2024, 7, 2),
        date(2024, 9, 29),
        date(2025, 6, 30),
        date(2025, 9, 30),
    )
    recent_dates: tuple[date, ...] = (date(2026, 6, 30), date(2026, 9, 28))

    # The latest year's payroll-tax schemes, and municipality codes that have no tax zone.
    aid_schemes: tuple[str, ...] = ("7000000552", "7000000669")
    zoneless_municipalities: tuple[str, ...] = ("2100",)

    # Whether the report also uses initials for emigrants who were assigned a serial number.
    mask_movers: bool = False

    def __post_init__(self) -> None:
        if not 0.5 <= self.control_threshold < 1:
            raise ValueError("control_threshold must be at least 0.5 and below 1")
        if self.max_chain_depth < 1:
            raise ValueError("max_chain_depth must be at least 1")
        if not self.income_years or not self.recent_dates:
            raise ValueError("income_years and recent_dates must not be empty")

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, converting lists to tuples and ISO strings to dates."""

        def convert(name: str, value: Any) -> Any:
            if isinstance(value, list):
                return tuple(convert(name, item) for item in value)
            return (
                date.fromisoformat(value)
                if name.endswith(("_date", "_dates"))
                else value
            )

        return cls(**{name: convert(name, value) for name, value in fields.items()})

    @property
    def foreign_forms(self) -> tuple[str, str]:
        """Legal forms that classify a holder as foreign regardless of its address."""
        return self.branch_form, self.foreign_entity_form

    @property
    def compared_years(self) -> tuple[int, ...]:
        """The years needed for change detection: each income year and its prior year."""
        return tuple(
            sorted({*self.income_years, *(year - 1 for year in self.income_years)})
        )

    @property
    def current_date(self) -> date:
        """The date of the current establishment register."""
        return max(self.recent_dates)

    @property
    def employment_dates(self) -> tuple[date, ...]:
        """All snapshot dates used in the yearly employment averages."""
        return tuple(sorted(self.archived_dates + self.recent_dates))

    @property
    def report_years(self) -> tuple[int, ...]:
        """The years with employment data."""
        return tuple(
            sorted({snapshot_date.year for snapshot_date in self.employment_dates})
        )

    @property
    def horizon_year(self) -> int:
        """The end year for measuring job growth."""
        return self.current_date.year


DEFAULT_SETTINGS = Settings()
