"""Two-letter state codes to the full names used by the plan landscape."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 U.S. states and the District of Columbia: postal code -> name.
STATE_NAMES: dict[str, str] = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi",
    "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah",
    "VT": "Vermont", "VA": "Virginia", "WA": "Washington", "WV": "West Virginia",
    "WI": "Wisconsin", "WY": "Wyoming", "DC": "District of Columbia",
}

#: The landscape lists these territories under their names, next to the states.
REGION_NAMES = STATE_NAMES | {"PR": "Puerto Rico", "GU": "Guam", "VI": "Virgin Islands"}

UNKNOWN_STATE = "Unknown"


def code_lookup(col: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Exact, case-sensitive dictionary lookup as a native map expression.

    Values missing from ``mapping`` (and NULL) give ``default``.
    """
    col = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))


def state_name(col: Column | str, names: Mapping[str, str] = STATE_NAMES,
               default: str = UNKNOWN_STATE) -> Column:
    """Full state name for a postal code; territories and NULL give ``Unknown``."""
    return code_lookup(col, names, default)
