"""Column expressions shared by the plans."""

from examstat.functions.codes import (
    FALLBACK_REGION,
    REGION_NAMES,
    STATE_NAMES,
    UNKNOWN_MUNICIPALITY,
    is_known_region,
    is_official_state,
    region_name,
    state_name,
)
from examstat.functions.parsing import (
    blank_to_null,
    booklet_code,
    number_token,
    parse_double,
    parse_long,
    strip_ws,
    title_case,
)

__all__ = [
    "FALLBACK_REGION", "REGION_NAMES", "STATE_NAMES", "UNKNOWN_MUNICIPALITY",
    "blank_to_null", "booklet_code", "is_known_region", "is_official_state",
    "number_token", "parse_double", "parse_long", "region_name", "state_name",
    "strip_ws", "title_case",
]
