"""Item dictionaries: item id to feature name and valid range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_key(name: Column) -> Column:
    """'ANION GAP' -> 'anion_gap', 'HeartRate' -> 'heartrate'."""
    return F.regexp_replace(F.lower(F.trim(name)), " ", "_")


def _normalise(items: DataFrame, kind: str) -> DataFrame:
    return items.select(
        F.lit(kind).alias("kind"),
        F.col("itemid").cast("int").alias("itemid"),
        F.trim(F.col("measurement_name")).alias("measurement_name"),
        feature_key(F.col("feature_name")).alias("feature"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        F.col("units").cast("string").alias("units"),
    )


def lab_dictionary(lab_items: DataFrame) -> DataFrame:
    return _normalise(lab_items, "lab")


def vital_dictionary(vital_items: DataFrame) -> DataFrame:
    return _normalise(vital_items, "vital")


def item_dictionary(lab_items: DataFrame, vital_items: DataFrame) -> DataFrame:
    """One lookup over both dictionaries: kind, itemid, measurement_name, feature, min, max, units."""
    return lab_dictionary(lab_items).unionByName(vital_dictionary(vital_items))
