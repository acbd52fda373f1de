"""Column-level functions, all built from Spark's own expressions."""
from cartwheel.functions.text import slugify, title_case
from cartwheel.functions.time import (
    calendar_parts,
    date_key,
    elapsed_days,
    elapsed_whole_days,
    parse_timestamp,
)

__all__ = [
    "calendar_parts", "date_key", "elapsed_days", "elapsed_whole_days",
    "parse_timestamp", "slugify", "title_case",
]
