"""Column-level functions: time parsing and zones, text tests, statistics."""

from homegrid.functions.stats import nan_to_null, round_stat
from homegrid.functions.text import dataset_name, index_folder, is_number
from homegrid.functions.timestamps import (
    DEFAULT_ZONE,
    format_local,
    format_millis,
    localize,
    parse_utc,
    utc_month,
    utc_to_local,
)

__all__ = [
    "DEFAULT_ZONE",
    "dataset_name",
    "format_local",
    "format_millis",
    "index_folder",
    "is_number",
    "localize",
    "nan_to_null",
    "parse_utc",
    "round_stat",
    "utc_month",
    "utc_to_local",
]
