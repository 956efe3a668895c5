"""Business constants of the sales reports, as frozen, overridable settings."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Old country spellings of the source system and their current names; a field
# is renamed only when its whole value equals an old spelling.
COUNTRY_RENAMES: dict[str, str] = {
    "Utd.Arab Emir.": "United Arab Emirates",
    "Brasil": "Brazil",
    "Hong Kong": "Hong Kong-China",
    "Russian Fed.": "Russia",
    "Taiwan": "China",
    "Dominican Rep.": "Dominican Republic",
    "Dem. Rep. Congo": "Congo Democratic Republic",
    "Bosnia-Herz.": "Bosnia and Herzegovina",
    "Equatorial Guin": "Equatorial Guinea",
    "Trinidad Tobago": "Trinidad and Tobago",
    "Brunei Dar-es-S": "Brunei Darussalam",
    "Macau": "Macau-China",
    "Guernsey": "United Kingdom",
    "Brit. Virgin Is.": "British Virgin Islands",
}

# The source's placeholder for "no value".
PLACEHOLDER = "##"

# Report labels.
BASELINE = "Basic Forecast"
PEAK = "PEAK"
TSC = "TSC"
PORTFOLIO = "Database"
QUARTER_SUFFIX = " Quartal"
CUMULATIVE_SUFFIX = " Quartal Summe"


@dataclass(frozen=True)
class SegmentationRules:
    """Weights and cuts of the A/B/C customer rating."""

    # Relation weight by exact relation text; any other text weighs 0.
    relation_weights: dict[str, str] = field(default_factory=lambda: {
        "Customer": "1.4", "Partner": "1.4", "Prospective Customer": "1.4",
        "Prospective Partner": "1.4", "Consultant": "1.2", "Press/Analyst": "1.2",
        "Investor/Shareholder": "1.2", "SAP Employee": "1.0", "Student": "1.0",
    })
    # Company size weights: exactly '>250', exactly '<50', anything else.
    large_company: str = ">250"
    small_company: str = "<50"
    large_weight: int = 5
    small_weight: int = 1
    other_size_weight: int = 3
    # Industry weight by exact industry text; any other text weighs 0.
    industry_weights: dict[str, int] = field(default_factory=lambda: {
        "Service Industries": 10, "Financial Services": 7, "Consumer Industries": 4,
        "Discrete Industries": 4, "Public Services": 3,
        "Energy and Natural Resources": 2,
    })
    # Frequency bands on the summed transaction count: (upper bound, weight)
    # for "total < bound", then the weight above the last bound.
    frequency_bands: tuple[tuple[int, str], ...] = ((10, "1.0"), (20, "1.3"), (30, "1.6"))
    top_frequency_weight: str = "1.9"
    # Score below cut_b is C, below cut_a is B, otherwise A.
    cut_b: str = "15000"
    cut_a: str = "47500"
    # Account ids starting with one of these prefixes, or equal to one of the
    # excluded ids, are internal and never rated.
    internal_prefixes: tuple[str, ...] = ("A", "D")
    excluded_ids: tuple[str, ...] = ("0",)


@dataclass(frozen=True)
class Scenario:
    """One Holt-Winters parameter set and its fixed uplift."""

    name: str
    level: float      # alpha, smooths the level
    season: float     # beta, smooths the seasonal factor
    trend: float      # gamma, smooths the trend
    uplift: float


# The three next-quarter scenarios of the forecast report.
SCENARIOS: tuple[Scenario, ...] = (
    Scenario("Forecast Min", 0.6, 0.35, 0.35, 280000.0),
    Scenario("Forecast Median", 0.65, 0.7, 0.1, 300000.0),
    Scenario("Forecast Max", 0.9, 0.1, 0.7, 320000.0),
)


@dataclass(frozen=True)
class ForecastSettings:
    """History window and shape of the quarterly forecast."""

    history_start: date = date(2018, 1, 1)   # first day of the first history quarter
    quarters: int = 8                          # history length in quarters
    season_length: int = 4                     # quarters per year
    lead: int = 2                              # steps ahead of the fitted state
    scenarios: tuple[Scenario, ...] = SCENARIOS


@dataclass(frozen=True)
class ReportSettings:
    """Settings of the month summary."""

    baseline_floor: str | None = "400000.00"   # baseline months at or below are dropped
    portfolios: tuple[str, ...] = (PORTFOLIO,)
