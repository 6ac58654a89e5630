"""Resolve tenant time zones and convert local times to the commerce APIs' time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logic import case_when

API_ZONE = "America/New_York"

# Maps the abbreviations that tenants enter to IANA time zone names.
ZONE_ABBREVIATIONS = {
    "ICT": "Asia/Bangkok",
    "EST": "America/New_York",
    "PST": "America/Los_Angeles",
    "CST": "America/Chicago",
    "MST": "America/Denver",
    "GMT": "Europe/London",
}


def get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA Area/Location names Spark's JVM supports. Unsupported names fail the job."""
    java = spark.sparkContext._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return sorted(
        name for name in names if "/" in name and not name.startswith("SystemV/")
    )


def zone_name(setting: Column, supported_zones: list[str]) -> Column:
    """Resolve a tenant's setting to an IANA time zone, defaulting to UTC if unset or unknown."""
    is_supported = F.array_contains(
        F.split(F.lit(",".join(supported_zones)), ","), setting
    )
    return case_when(
        setting, ZONE_ABBREVIATIONS, F.when(is_supported, setting).otherwise("UTC")
    )


def to_api_timezone(zone: Column, local_time: Column) -> Column:
    return F.convert_timezone(zone, F.lit(API_ZONE), local_time)
