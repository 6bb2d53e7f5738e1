"""Column expressions shared by the operators: JSON checks and value casts."""

from cartwheel.functions.columns import (
    as_bigint,
    first_or_null_text,
    last_element,
    local_date_time,
    size_of,
    utc_wall_time,
)
from cartwheel.functions.json import is_json_object, json_trim

__all__ = [
    "as_bigint",
    "first_or_null_text",
    "is_json_object",
    "json_trim",
    "last_element",
    "local_date_time",
    "size_of",
    "utc_wall_time",
]
