"""Spark jobs that clean, enrich and profile household energy telemetry.

The package turns raw inverter, meter and hot-water feeds and landed search
pages into clean tables, site-level coverage reports and column profiles.
Every operator is a lazy ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from native Spark expressions, so Catalyst can prune columns,
push filters into the scan and plan shuffles for the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
