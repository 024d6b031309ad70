"""Column expressions for the cell grammar of size sheets (text, years, versions, beds)."""

from rangefit.functions.text import (
    clean,
    natural_key,
    natural_sorted,
    split_distinct,
    to_number,
    trim_space,
    format_number,
)
from rangefit.functions.years import year_bound, year_list
from rangefit.functions.versions import has_base, version_tokens, version_matches, door_key
from rangefit.functions.beds import bed_matches

__all__ = [
    "clean",
    "natural_key",
    "natural_sorted",
    "split_distinct",
    "to_number",
    "trim_space",
    "format_number",
    "year_bound",
    "year_list",
    "has_base",
    "version_tokens",
    "version_matches",
    "door_key",
    "bed_matches",
]
