"""Column expressions shared by the jobs; all run inside the JVM."""

from beaconflow.functions.calendar import parse_day_argument, utc_day, sunday_week_of_year
from beaconflow.functions.netaddr import ipv4_number
from beaconflow.functions.shares import half_up_share, int_div
from beaconflow.functions.text import is_blank, split_keep_inner

__all__ = [
    "parse_day_argument",
    "utc_day",
    "sunday_week_of_year",
    "ipv4_number",
    "half_up_share",
    "int_div",
    "is_blank",
    "split_keep_inner",
]
