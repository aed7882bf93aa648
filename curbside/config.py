"""Parameters shared by the jobs, as frozen dataclasses so they can be passed around safely."""

from __future__ import annotations

from dataclasses import dataclass, field

# Zones with the most shooting incidents in the study period: the default hot spots.
DEFAULT_HOT_ZONES: tuple[int, ...] = (7, 38, 52, 89, 113, 124, 147, 170, 196, 231)

CORRECTED = "corrected"
AS_CODED = "as_coded"
PROFILES = (CORRECTED, AS_CODED)


@dataclass(frozen=True)
class TripRules:
    """Bounds of the tariff and data rules applied to standardized trips."""

    study_years: tuple[int, int] = (2022, 2023)
    vendors: tuple[int, ...] = (1, 2)
    trip_types: tuple[int, ...] = (1, 2)
    ratecode_range: tuple[int, int] = (1, 6)
    payment_range: tuple[int, int] = (1, 6)
    location_range: tuple[int, int] = (1, 263)
    min_distance: float = 0.0
    card_payment: int = 1
    mta_tax: float = 0.5
    hail_surcharge: float = 0.3
    overnight_extra: float = 1.0
    rush_extra: float = 0.5
    # Overnight band [20:00, 06:00) wraps midnight; weekday rush band is [16:00, 20:00).
    overnight_hours: tuple[int, int] = (20, 6)
    rush_hours: tuple[int, int] = (16, 20)
    # Landing-month window of the legacy profile: newest 17 months of 2016..2022.
    as_coded_months: tuple[int, int, int] = (2016, 2022, 17)
    source_zone: str = "UTC"
    local_zone: str = "America/New_York"


@dataclass(frozen=True)
class IncidentRules:
    """Settings for cleaning incident rows."""

    study_years: tuple[int, int] = (2022, 2023)
    from_year: int = 2016
    missing_markers: tuple[str, ...] = ("(null)", "UNKNOWN")
    dropped_columns: tuple[str, ...] = (
        "loc_of_occur_desc",
        "loc_classfctn_desc",
        "location_desc",
        "perp_age_group",
        "perp_sex",
        "perp_race",
    )
    # Category columns turned into per-day indicator counts.
    category_columns: tuple[str, ...] = (
        "jurisdiction_code",
        "statistical_murder_flag",
        "vic_age_group",
        "vic_sex",
        "vic_race",
        "hour",
        "taxi_location_id",
    )


@dataclass(frozen=True)
class Study:
    """Everything a study run needs besides its input tables."""

    hot_zones: tuple[int, ...] = DEFAULT_HOT_ZONES
    trips: TripRules = field(default_factory=TripRules)
    incidents: IncidentRules = field(default_factory=IncidentRules)
    profile: str = CORRECTED

    def __post_init__(self) -> None:
        if self.profile not in PROFILES:
            raise ValueError(f"profile must be one of {PROFILES}, got {self.profile!r}")
