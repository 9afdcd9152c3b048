"""The outlet roster as a clean dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outlet_roster_load(outlets: DataFrame) -> DataFrame:
    """Non-null ids; unknown activity read as active; geo flag; trimmed lower-case location type."""
    return outlets.where(F.col("outlet_id").isNotNull()).select(
        "outlet_id", "outlet_name", F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"), "latitude",
        "longitude", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_geo"),
        F.lower(F.trim("location_type")).alias("location_type"))
