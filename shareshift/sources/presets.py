"""Built-in region presets for US election returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The states in each region filter. Swing States overlaps the others; Delaware is in none.
US_REGIONS = {
    "Swing States": (
        "PENNSYLVANIA",
        "MICHIGAN",
        "WISCONSIN",
        "ARIZONA",
        "GEORGIA",
        "NEVADA",
        "NORTH CAROLINA",
    ),
    "Northeast": (
        "CONNECTICUT",
        "MAINE",
        "MASSACHUSETTS",
        "NEW HAMPSHIRE",
        "NEW JERSEY",
        "NEW YORK",
        "PENNSYLVANIA",
        "RHODE ISLAND",
        "VERMONT",
    ),
    "Midwest": (
        "ILLINOIS",
        "INDIANA",
        "IOWA",
        "KANSAS",
        "MICHIGAN",
        "MINNESOTA",
        "MISSOURI",
        "NEBRASKA",
        "NORTH DAKOTA",
        "OHIO",
        "SOUTH DAKOTA",
        "WISCONSIN",
    ),
    "South": (
        "ALABAMA",
        "ARKANSAS",
        "FLORIDA",
        "GEORGIA",
        "KENTUCKY",
        "LOUISIANA",
        "MARYLAND",
        "MISSISSIPPI",
        "NORTH CAROLINA",
        "OKLAHOMA",
        "SOUTH CAROLINA",
        "TENNESSEE",
        "TEXAS",
        "VIRGINIA",
        "WEST VIRGINIA",
    ),
    "West": (
        "ALASKA",
        "ARIZONA",
        "CALIFORNIA",
        "COLORADO",
        "HAWAII",
        "IDAHO",
        "MONTANA",
        "NEVADA",
        "NEW MEXICO",
        "OREGON",
        "UTAH",
        "WASHINGTON",
        "WYOMING",
    ),
}


def build_us_region_presets(spark: SparkSession) -> DataFrame:
    """Build a default ``region, state`` presets table for users who don't have their own."""
    rows = [
        (region, state) for region, states in US_REGIONS.items() for state in states
    ]
    return spark.createDataFrame(rows, "region string, state string")
