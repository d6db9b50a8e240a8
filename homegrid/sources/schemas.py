"""Fixed schemas of the landed feeds, in file column order.

Headerless CSV feeds bind to these by position, so the order matters.
Every field is nullable: the feeds are raw and any value may be missing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    """Build a schema from ``name type, ...`` with every field nullable."""
    types = {
        "string": StringType(),
        "double": DoubleType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "timestamp": TimestampType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, types[type_name], True))
    return StructType(fields)


#: Hand-kept list of sites and their inverters.
REGISTRY = _schema("ICP string, Inverter_SN string, Location string, GXP string")

#: Wide inverter feed: one row per device and instant.
INVERTER = _schema(
    "id string, index string, score double, acLoadPower double, backupPower double, "
    "batteryAvailable double, batteryPower double, batterySoC double, "
    "cloudRecieveTimeStampUTC string, date string, friendlyName string, gridPower double, "
    "icp string, inserted string, inverterMode string, inverterSN string, "
    "inverterSoftwareVersion int, localTimeStamp string, model string, pvPower double, "
    "vendorSoftwareVersion string, type string, batteryStatus string"
)

#: Long meter feed: one row per channel, property, stream and instant.
METER = _schema(
    "ID string, Index string, Score double, Channel string, Connector string, Date string, "
    "Delta string, Device string, ICP string, InsertedDate timestamp, KinesisSeq string, "
    "Property string, PropertyName string, SiteName string, StreamName string, "
    "Synthetic string, Unit string, UnitType string, Value double, Type string, "
    "Latest_id string, t double, tsr_actual timestamp, tsr_end timestamp, tsrEnd timestamp"
)

#: Long hot-water feed: one row per site, device, reading type and instant.
HOT_WATER = _schema(
    "ID string, Index string, Score double, Date string, ICP string, Mac string, "
    "ReadType string, Value string, Type string, Inserted string"
)

#: Fields a document's ``_source`` may carry.
DOCUMENT_SOURCE = _schema(
    "date string, inserted string, connector string, icp string, channel string, "
    "property string, propertyName string, siteName string, value double, unit string, "
    "device string, streamName string"
)

#: One search hit.
DOCUMENT = StructType(
    [
        StructField("_index", StringType(), True),
        StructField("_type", StringType(), True),
        StructField("_id", StringType(), True),
        StructField("_score", DoubleType(), True),
        StructField("_source", DOCUMENT_SOURCE, True),
    ]
)

#: One search response (a landed page file holds one per line).
SEARCH_PAGE = StructType(
    [
        StructField("_scroll_id", StringType(), True),
        StructField("took", LongType(), True),
        StructField("timed_out", BooleanType(), True),
        StructField(
            "_shards",
            _schema("total bigint, successful bigint, skipped bigint, failed bigint"),
            True,
        ),
        StructField(
            "hits",
            StructType(
                [
                    StructField("total", LongType(), True),
                    StructField("max_score", DoubleType(), True),
                    StructField("hits", ArrayType(DOCUMENT, True), True),
                ]
            ),
            True,
        ),
    ]
)

#: Landed pages as a table: the page's relative file path, then the response.
SEARCH_PAGE_TABLE = StructType([StructField("page_file", StringType(), True), *SEARCH_PAGE.fields])

#: Raw lines of CSV export files.
EXPORT_LINES = _schema("file_path string, line_no bigint, line string")

#: Flattened export columns read by position.
EXPORT_FIXED = _schema(
    "_id string, _index string, _score double, _source_channel string, _source_date string, "
    "_source_icp string, _source_property string, _source_value double, _type string"
)
