"""Text predicates and path helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A number as written: optional sign, digits, optional decimal part, optional exponent.
NUMBER_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text, untrimmed, is a plain decimal number; NaN and words are not."""
    return _col(c).rlike(NUMBER_REGEX)


def index_folder(path: Column | str) -> Column:
    """The first folder of a relative page path, which names its index."""
    return F.substring_index(_col(path), "/", 1)


def dataset_name(path: Column | str) -> Column:
    """A file's name after its last slash, up to its first dot."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), ".", 1)
