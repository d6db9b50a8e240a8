"""Shared fragments of the DuckDB check SQL used to test the jobs.

The fragments restate the library's rules in plain SQL: strict UTC text,
local time in the trial zone, instant text with three fraction digits.
"""

#: UTC instant of strict date text, else null. ``{c}`` is the text column.
UTC_INSTANT = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:"
    "[0-9]{{2}}\\.[0-9]{{1,6}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%fZ') END)"
)


def instant(c: str) -> str:
    """SQL for the UTC instant of text column ``c``."""
    return UTC_INSTANT.format(c=c)


def local_text(c: str) -> str:
    """SQL for the Pacific/Auckland local time text of UTC text column ``c``."""
    return (
        f"strftime(timezone('Pacific/Auckland', timezone('UTC', {instant(c)})), "
        "'%Y-%m-%dT%H:%M:%S.%fZ')"
    )


def millis_text(ts: str) -> str:
    """SQL rendering an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%S.%gZ')"
