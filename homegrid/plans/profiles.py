"""Column profiles of the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homegrid import session
from homegrid.catalog import read_table
from homegrid.operators import profiling


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name, fixed_schema=False)


def column_types(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and type of every inverter feed column."""
    return profiling.column_types(_table(spark, root, "inverter_readings"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filled and empty counts of every inverter feed column."""
    return profiling.null_counts(_table(spark, root, "inverter_readings"))


def unique_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null values of every hot-water feed column."""
    return profiling.unique_counts(_table(spark, root, "hot_water_readings"))


def numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and deviation of the inverter feed's numeric columns."""
    return profiling.numeric_stats(_table(spark, root, "inverter_readings"))


def length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and longest text of the meter feed's text columns."""
    return profiling.length_stats(_table(spark, root, "meter_readings"))


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Full exact profile of the meter feed."""
    return profiling.profile_table(_table(spark, root, "meter_readings"))


def profile_table_approx(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the meter feed with sketched distinct counts and no text lengths."""
    return profiling.profile_table(_table(spark, root, "meter_readings"), approx=True, with_lengths=False)


def _stack(table: str, cols: list[tuple[str, str]], body: str) -> str:
    parts = [body.format(name=name, c=f'"{name}"', kind=kind) for name, kind in cols]
    return f" UNION ALL ".join(parts)


_INVERTER_COLS = [
    ("id", "string"), ("index", "string"), ("score", "double"), ("acLoadPower", "double"),
    ("backupPower", "double"), ("batteryAvailable", "double"), ("batteryPower", "double"),
    ("batterySoC", "double"), ("cloudRecieveTimeStampUTC", "string"), ("date", "string"),
    ("friendlyName", "string"), ("gridPower", "double"), ("icp", "string"), ("inserted", "string"),
    ("inverterMode", "string"), ("inverterSN", "string"), ("inverterSoftwareVersion", "int"),
    ("localTimeStamp", "string"), ("model", "string"), ("pvPower", "double"),
    ("vendorSoftwareVersion", "string"), ("type", "string"), ("batteryStatus", "string"),
]
_HOT_WATER_COLS = [
    ("ID", "string"), ("Index", "string"), ("Score", "double"), ("Date", "string"), ("ICP", "string"),
    ("Mac", "string"), ("ReadType", "string"), ("Value", "string"), ("Type", "string"), ("Inserted", "string"),
]
_METER_TEXT_COLS = [
    "ID", "Index", "Channel", "Connector", "Date", "Delta", "Device", "ICP", "KinesisSeq", "Property",
    "PropertyName", "SiteName", "StreamName", "Synthetic", "Unit", "UnitType", "Type", "Latest_id",
]


def _filled(c: str, kind: str) -> str:
    # NaN is tested on the text form: DuckDB can fold isnan() away using Parquet statistics.
    return f"(CASE WHEN lower({c}::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END)" if kind == "double" else c


#: DuckDB check SQL: filled and empty counts per inverter column.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count({_filled(chr(34) + n + chr(34), k)}) AS non_empty, "
    f"count(*) - count({_filled(chr(34) + n + chr(34), k)}) AS empty FROM inverter_readings"
    for n, k in _INVERTER_COLS
)

#: DuckDB check SQL: distinct values per hot-water column.
UNIQUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(DISTINCT {_filled(chr(34) + n + chr(34), k)}) AS unique_count "
    "FROM hot_water_readings"
    for n, k in _HOT_WATER_COLS
)


def _num(n: str, k: str) -> str:
    c = _filled(f'"{n}"', k)
    if k in ("double", "int"):
        return (
            f"SELECT '{n}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
            f"round_even(avg({c}), 3) AS mean, round_even(stddev_samp({c}), 3) AS std_dev FROM inverter_readings"
        )
    return f"SELECT '{n}', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"


#: DuckDB check SQL: numeric statistics per inverter column.
NUMERIC_STATS_SQL = " UNION ALL ".join(_num(n, k) for n, k in _INVERTER_COLS)

#: DuckDB check SQL: text lengths per meter text column.
LENGTH_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, min(length(\"{n}\"))::INTEGER AS min_length, "
    f"max(length(\"{n}\"))::INTEGER AS max_length FROM meter_readings"
    for n in _METER_TEXT_COLS
)

_METER_COLS = [
    ("ID", "string"), ("Index", "string"), ("Score", "double"), ("Channel", "string"), ("Connector", "string"),
    ("Date", "string"), ("Delta", "string"), ("Device", "string"), ("ICP", "string"), ("InsertedDate", "timestamp"),
    ("KinesisSeq", "string"), ("Property", "string"), ("PropertyName", "string"), ("SiteName", "string"),
    ("StreamName", "string"), ("Synthetic", "string"), ("Unit", "string"), ("UnitType", "string"),
    ("Value", "double"), ("Type", "string"), ("Latest_id", "string"), ("t", "double"),
    ("tsr_actual", "timestamp"), ("tsr_end", "timestamp"), ("tsrEnd", "timestamp"),
]


def _profile_sql(name: str, kind: str) -> str:
    c = _filled(f'"{name}"', kind)
    numeric = kind == "double"
    stats = (
        f"min({c}) AS min_value, max({c}) AS max_value, round_even(avg({c}), 3) AS mean, "
        f"round_even(stddev_samp({c}), 3) AS std_dev"
        if numeric
        else "NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, NULL::DOUBLE AS std_dev"
    )
    lengths = (
        f"min(length({c}))::INTEGER AS min_length, max(length({c}))::INTEGER AS max_length"
        if kind == "string"
        else "NULL::INTEGER AS min_length, NULL::INTEGER AS max_length"
    )
    return (
        f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
        f"count(DISTINCT {c}) AS unique_count, count({c}) AS non_empty, count(*) - count({c}) AS empty, "
        f"{stats}, {lengths} FROM meter_readings"
    )


#: DuckDB check SQL: full profile of the meter feed.
PROFILE_TABLE_SQL = " UNION ALL ".join(_profile_sql(n, k) for n, k in _METER_COLS)

#: DuckDB check SQL: positions, names and types of the inverter feed.
COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{n}' AS column_name, '{k}' AS data_type"
    for i, (n, k) in enumerate(_INVERTER_COLS)
)
