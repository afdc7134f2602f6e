"""Data-quality profiles and the accept/quarantine split of raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.bounded import within_ids

QUARANTINE_REASONS = ["no_admission", "charting_error", "no_value", "unknown_item", "out_of_range"]


def item_range_profile(events: DataFrame, items: DataFrame, source_table: str) -> DataFrame:
    """Per dictionary item: rows, missing values, below, above and inside its range.

    No time, admission or error filter applies; every event of a dictionary
    item counts once.  The four outcome counts add up to ``rows``.
    """
    dic = items.select("itemid", "feature_name", "min", "max")
    v = F.col("valuenum")
    joined = events.where(within_ids(dic, "itemid")).select("itemid", "valuenum").join(dic, "itemid")
    no_value = v.isNull()
    below = ~no_value & (v < F.col("min"))
    above = ~no_value & (v > F.col("max"))
    return joined.groupBy("itemid", "feature_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(no_value).alias("no_value"),
        F.count_if(below).alias("below"),
        F.count_if(above).alias("above"),
        F.count_if(~no_value & ~below & ~above).alias("valid"),
    ).select(F.lit(source_table).alias("source_table"), "*")


def event_status(
    events: DataFrame, admissions: DataFrame, items: DataFrame, source_table: str, has_error_column: bool
) -> DataFrame:
    """Every event row with its first failing check, or 'ok'.

    Checks in order: no_admission (NULL or unknown hadm_id), charting_error
    (error = 1, chart events only), no_value (NULL or NaN value),
    unknown_item (item not in the dictionary), out_of_range (outside the
    item's inclusive range).  All columns of the event are kept.
    """
    known_adm = admissions.select(F.col("hadm_id").alias("_place"), F.lit(True).alias("_adm")).dropDuplicates(["_place"])
    dic = items.select("itemid", F.col("min").alias("_min"), F.col("max").alias("_max"), F.lit(True).alias("_item"))
    # Rows without an admission would all meet in one task of the join, so their row_id stands in for the key.
    placed = events.withColumn("_place", F.coalesce("hadm_id", "row_id")).join(known_adm, "_place", "left")
    e = placed.join(dic, "itemid", "left")
    v = F.col("valuenum")
    status = F.when(F.col("hadm_id").isNull() | F.col("_adm").isNull(), "no_admission")
    if has_error_column:
        status = status.when(F.col("error") == 1, "charting_error")
    status = (
        status.when(v.isNull(), "no_value")
        .when(F.col("_item").isNull(), "unknown_item")
        .when(~v.between(F.col("_min"), F.col("_max")), "out_of_range")
        .otherwise("ok")
    )
    return e.withColumn("status", status).withColumn("source_table", F.lit(source_table)).drop(
        "_place", "_adm", "_item", "_min", "_max"
    )
