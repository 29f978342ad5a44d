"""Scenario scorecard definition: the available options and their point values."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

# Locations outside Manhattan, by borough. Any other location defaults to Manhattan.
PLACES = {
    "BROOKLYN": (
        "williamsburg",
        "brooklyn",
        "bushwick",
        "bed-stuy",
        "park-slope",
        "sunset-park",
        "coney-island",
        "red-hook",
        "dumbo",
    ),
    "QUEENS": (
        "queens",
        "astoria",
        "long-island-city",
        "flushing",
        "jackson-heights",
        "elmhurst",
        "ridgewood",
        "jamaica",
    ),
    "BRONX": ("bronx", "fordham", "mott-haven", "highbridge"),
    "STATEN ISLAND": ("staten-island", "tottenville"),
}
DEFAULT_BOROUGH = "MANHATTAN"

# Representative hour of day for each time range.
HOURS = {
    "sun-still-doing-its-job": 14,
    "after-work-wander": 18,
    "late-night-decisions": 23,
    "you-should-probably-be-home": 2,
}
DEFAULT_HOUR = 23

# Default options for missing fields.
DEFAULT_OPTIONS = {
    "time_range": "late-night-decisions",
    "activity": "just-walking",
    "awareness": "casually-alert",
    "appearance": "low-key-local",
    "movement": "busy-avenue",
    "environment": "bright-busy",
    "group_context": "with-a-friend",
    "chaos": "responsible-citizen",
}

# Points by field and option. Unlisted options score zero.
OPTION_POINTS = {
    "time_range": {
        "sun-still-doing-its-job": -22,
        "after-work-wander": -12,
        "late-night-decisions": 3,
        "you-should-probably-be-home": 9,
    },
    "activity": {
        "just-walking": 0,
        "walking-texting": 8,
        "headphones-on": 9,
        "post-drinks-confidence": 13,
        "lost-pretending": 10,
        "tourist-mode": 11,
        "rideshare-wait": 7,
        "late-night-food-run": 8,
        "camera-out": 12,
        "shopping-bags": 9,
        "dog-walking": 4,
        "commute-rush": 6,
        "date-night-stroll": 3,
    },
    "awareness": {
        "casually-alert": 0,
        "head-on-swivel": -8,
        "vibing-not-observing": 11,
        "main-character-energy": 17,
        "wired-but-tired": 8,
    },
    "appearance": {
        "low-key-local": -3,
        "corporate-clean": 2,
        "standing-out": 6,
        "rob-me-outfit": 14,
        "tourist-lanyard": 12,
    },
    "movement": {
        "busy-avenue": 2,
        "subway-platform": 8,
        "side-street": 7,
        "transit-hub": 9,
        "tourist-zone": 10,
        "waterfront-walk": 7,
        "park-cut-through": 6,
    },
    "environment": {
        "bright-busy": -5,
        "rainy-empty": 8,
        "sketchy-quiet": 12,
        "crowded-chaos": 5,
        "construction-canyon": 10,
    },
    "group_context": {
        "with-a-friend": 0,
        "solo-mission": 6,
        "group-energy": -6,
        "lone-wolf-2am": 17,
        "pair-outing": 1,
        "tour-squad": -7,
    },
    "chaos": {
        "responsible-citizen": -4,
        "little-reckless": 4,
        "bad-decisions-pending": 10,
        "lets-see-what-happens": 16,
    },
}
BEHAVIOR_FIELDS = (
    "activity",
    "awareness",
    "appearance",
    "environment",
    "group_context",
    "chaos",
)

ALONE = ("solo-mission", "lone-wolf-2am")
IN_A_GROUP = ("group-energy", "tour-squad")
IN_COMPANY = ("with-a-friend", "pair-outing", *IN_A_GROUP)


@dataclass(frozen=True)
class WitnessRule:
    """A point adjustment that applies when every field in ``options`` matches a listed value."""

    points: int
    options: Mapping[str, tuple[str, ...]]


# Adjustments for the presence of other people. Points from all matching rules are summed.
WITNESS_RULES = (
    WitnessRule(-7, {"environment": ("bright-busy",)}),
    WitnessRule(-5, {"movement": ("busy-avenue",)}),
    WitnessRule(-3, {"movement": ("transit-hub",)}),
    WitnessRule(-6, {"group_context": IN_A_GROUP}),
    WitnessRule(-9, {"environment": ("crowded-chaos",), "group_context": IN_COMPANY}),
    WitnessRule(5, {"environment": ("sketchy-quiet",), "group_context": ALONE}),
)

# Weights and bounds for points from predicted pressure and the borough's 14-day incident count.
BASELINE_PER_PRESSURE = 3.35
BASELINE_RANGE = (1, 34)
AREA_PER_PRESSURE = 0.92
MAX_PRESSURE_POINTS = 7
INCIDENTS_PER_POINT = 720
MAX_HISTORY_POINTS = 5

SCORE_RANGE = (1, 99)

# Exclusive upper score bound for each category.
CATEGORIES = {"LOW": 40, "MEDIUM": 64, "HIGH": 86, "VERY HIGH": 100}


@dataclass(frozen=True)
class Scorecard:
    """Option points and witness rules, with methods to compute the range of possible totals."""

    points: Mapping[str, Mapping[str, int]]
    witness_rules: tuple[WitnessRule, ...]

    def combinations(self) -> int:
        """Return the number of possible combinations of one listed option per field."""
        return math.prod(len(options) for options in self.points.values())

    def swing_range(self) -> tuple[int, int]:
        """Return the minimum and maximum sum of behavior and comfort points over all combinations.

        Only the fields coupled by witness rules need their combinations enumerated. Every other
        field is independent and contributes its own minimum or maximum.
        """
        scored_fields = {"time_range", *BEHAVIOR_FIELDS}
        coupled_fields = sorted(
            {field for rule in self.witness_rules for field in rule.options}
        )
        totals = []
        for options in itertools.product(
            *[self.points[field] for field in coupled_fields]
        ):
            selection = dict(zip(coupled_fields, options))
            option_points = sum(
                self.points[field][selection[field]]
                for field in scored_fields & selection.keys()
            )
            totals.append(option_points + self._witness_points(selection))
        independent_points = [
            self.points[field].values()
            for field in scored_fields.difference(coupled_fields)
        ]
        return min(totals) + sum(map(min, independent_points)), max(totals) + sum(
            map(max, independent_points)
        )

    def raw_range(self) -> tuple[int, int]:
        """Return the raw point totals that map to the minimum and maximum score."""
        low, high = self.swing_range()
        route_points = self.points["movement"].values()
        max_area_points = MAX_PRESSURE_POINTS + MAX_HISTORY_POINTS
        return (
            low + BASELINE_RANGE[0] + min(route_points),
            high + BASELINE_RANGE[1] + max_area_points + max(route_points),
        )

    def _witness_points(self, selection: Mapping[str, str]) -> int:
        return sum(
            rule.points
            for rule in self.witness_rules
            if all(
                selection[field] in options for field, options in rule.options.items()
            )
        )


STANDARD = Scorecard(OPTION_POINTS, WITNESS_RULES)
