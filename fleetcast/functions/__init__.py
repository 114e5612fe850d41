"""Column expressions used across the jobs."""

from fleetcast.functions.keys import (
    aircraft_from_file_name,
    day_token,
    file_day,
    file_day_swapped,
    hours_between,
    line_day,
    line_time,
    month_start,
    name_day_token,
    seconds_between,
    strict_date,
    to_date_of,
)
from fleetcast.functions.labels import decode_prediction, encode_label, label_from_flag

__all__ = [
    "aircraft_from_file_name",
    "day_token",
    "decode_prediction",
    "encode_label",
    "file_day",
    "file_day_swapped",
    "hours_between",
    "label_from_flag",
    "line_day",
    "line_time",
    "month_start",
    "name_day_token",
    "seconds_between",
    "strict_date",
    "to_date_of",
]
