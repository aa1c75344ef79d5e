"""Business rules and parameters for the reports."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class ReportConfig:
    """Run parameters. The defaults match the codes and labels used by the source systems."""

    # Local as-of time of the reports, and the lookback window for interruptions.
    as_of: datetime = field(default_factory=datetime.now)
    impact_days: int = 90

    # Filters for monitored orders.
    since: date = date(2025, 1, 1)
    subtypes: tuple[str, ...] = ("722", "724", "726", "674", "727", "669")

    # Pole register settings.
    active_pole_status: str = "AT"
    utm_zone: int = 22
    southern_hemisphere: bool = True

    # Description parsing: equipment code regex, and (keyword, category) rules in priority order.
    equipment_pattern: str = r"8\p{Nd}{4}[A-Za-z0-9]{5}"
    category_rules: tuple[tuple[str, str], ...] = (
        ("#GML", "#GML"),
        ("#VCQSD", "#VCQSD"),
    )
    default_category: str = "OUTROS"

    # Staff login prefixes, and whether the directory join on employee number is null-safe.
    staff_prefixes: tuple[str, ...] = ("C", "T", "E")
    match_missing_numbers: bool = True

    # Status that marks a critical area in the manually maintained sheet, and its report labels.
    critical_status: str = "força tarefa"
    critical_flag: str = "SIM"
    ordinary_flag: str = "NÃO"
    critical_suffix: str = " - CRÍTICO"

    # Qualifying interruptions: accidental, on the network, and not at a jumper or consumer unit.
    interruption_type: str = "ACIDENTAL"
    electrical_zone: str = "REDE"
    excluded_equipment_types: tuple[str, ...] = ("JP", "BJ", "UC")
    transformer_type: str = "PT"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be a local time without zone, like the times in the data"
            )
        if self.impact_days < 1:
            raise ValueError(f"impact_days must be at least 1, not {self.impact_days}")

    @property
    def impact_start(self) -> datetime:
        """Inclusive start of the lookback window for recent interruptions."""
        return self.as_of - timedelta(days=self.impact_days)


# Jobs default to this fixed as-of time so that their results are reproducible.
YEAR_END_2025 = ReportConfig(as_of=datetime(2025, 12, 31, 12))
