"""Screening parameters.

Every constant of the screening method lives here, so a variant of the
method is a different ``ScreeningConfig`` rather than a copy of the code.
``CURRENT`` reproduces the method in use today; ``LEGACY`` the earlier
rules (previous-only imputation, runs split by route name, exact-route
crash matching, inner model join, ordinal ranks, unscored rows dropped,
every remaining row graded).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Segment length thresholds of the short-segment diagnostics, in miles
# (50 ft and 150 ft, rounded as the agency states them).
FEET_50_MILES = 0.0094697
FEET_150_MILES = 0.0284091

# Highway classes that the earlier ranking never ranks (rank 0), as text.
NO_RANK_CLASSES = (
    "1", "2", "3", "4", "6", "8", "9", "11", "14", "18",
    "26", "27", "29", "30", "31", "35", "41", "42", "43",
)


@dataclass(frozen=True)
class ScreeningConfig:
    # Inventory selection
    year: int = 2022
    comparison_year: int = 2021
    classifications: tuple[str, ...] = ("103", "104")
    section_feature_types: tuple[str, ...] = ("1",)
    crash_feature_types: tuple[str, ...] = ("1", "2")
    # Segment merge
    tolerance: float = 0.025
    impute_sides: str = "both"  # "both" or "previous"
    null_matches: bool = True  # own traffic still unknown counts as a match
    order_by_end: bool = True  # neighbours ordered by begin, then end milepost
    split_by_name: bool = False  # route name is part of the segment key
    truncate_aadt: bool = False  # integer mean traffic, as an integer column would give
    # Study period and crash placement
    first_date: int = 20180101
    last_date: int = 20221231
    crash_match: str = "both_directions"  # or "exact"
    bounds: str = "closed"  # or "half_open"
    ownership_join: bool = True
    # Scoring and lists
    spf_join: str = "left"  # or "inner"
    rank_method: str = "average"  # or "ordinal"
    no_rank_classes: tuple[str, ...] = ()
    keep_unscored: bool = True
    blank_unmodelled: bool = True  # no grade where the class has no multiplier
    gamma_low: float = 0.2
    gamma_high: float = 0.8
    min_fsm: int = 5
    hpsi_level: str = "LOSS 4"

    @property
    def first_year(self) -> int:
        return self.first_date // 10000

    @property
    def last_year(self) -> int:
        return self.last_date // 10000

    @property
    def years(self) -> float:
        """Length of the study period in years; the divisor of every rate."""
        return float(self.last_year - self.first_year + 1)


CURRENT = ScreeningConfig()

LEGACY = replace(
    CURRENT,
    impute_sides="previous",
    null_matches=False,
    order_by_end=False,
    split_by_name=True,
    crash_match="exact",
    ownership_join=False,
    spf_join="inner",
    rank_method="ordinal",
    no_rank_classes=NO_RANK_CLASSES,
    keep_unscored=False,
    blank_unmodelled=False,
)
