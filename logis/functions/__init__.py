"""Column expressions shared by the jobs. Every function returns a native Spark ``Column``."""

from logis.functions.geo import haversine_m, official_district_code, split_lat_lon
from logis.functions.numbers import (
    NUMBER_PATTERN,
    integral,
    to_int,
    to_long,
    to_number,
    to_number_comma,
)
from logis.functions.text import (
    NULL_TOKENS,
    code_prefix,
    file_name,
    is_blank,
    is_null_token,
    month_of_date,
    strip_text,
    year_from_file_name,
    year_of_date,
)

__all__ = [
    "NUMBER_PATTERN", "NULL_TOKENS", "code_prefix", "file_name", "haversine_m", "integral",
    "is_blank", "is_null_token", "month_of_date", "official_district_code", "split_lat_lon",
    "strip_text", "to_int", "to_long", "to_number", "to_number_comma", "year_from_file_name",
    "year_of_date",
]
