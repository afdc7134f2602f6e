"""Classification metrics, ROC and precision-recall curves, interpolation,
bootstrap bands, reliability bins and probability histograms.

Input is a DataFrame of scored rows with an integer ``label`` (0/1), a
double ``score`` and, for thresholded metrics, an integer ``predicted``.

Curves are computed from rows grouped by distinct score (pre-aggregated
counts) and running totals over the score order (``running_totals``), never
from a collected array.  Interpolation onto the grid first reduces each curve
to at most three candidate points per grid cell, so its last window runs over
a table bounded by the grid size.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import CURVE_GRID_POINTS, PROBABILITY_BINS
from cohortspark.operators.ordering import running_totals


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; a zero denominator gives 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    y, p = F.col("label"), F.col("predicted")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def metric_columns() -> list[Column]:
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return [
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, tp, fp, tn, fn, accuracy and positive-class precision, recall and F1 (per group)."""
    counts = confusion_counts(scored, by)
    return counts.select(*by, "n", "tp", "fp", "tn", "fn", *metric_columns())


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four rows (label, predicted, rows), empty cells included with 0."""
    c = confusion_counts(scored)
    return c.select(F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, predicted, rows)")).select(
        F.col("label").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("bigint")
    )


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the highest score down."""
    grouped = scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
        F.lit(1).alias("one"),
    )
    return running_totals(grouped, "score", ["pos", "neg", "one"], descending=True, partition_by=by)


def class_totals(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by).agg(
        F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N")
    )


def _grouped(scored: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Scored rows and group columns; a constant group stands in when there is none."""
    if by:
        return scored, list(by)
    return scored.withColumn("_all", F.lit(0)), ["_all"]


def _with_totals(counts: DataFrame, totals: DataFrame, by: list[str]) -> DataFrame:
    # One totals row per group: groups are few (labels, replicates, patient groups), so it is broadcast.
    return counts.join(F.broadcast(totals), by)


def _drop_all(df: DataFrame) -> DataFrame:
    return df.drop("_all")


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Point 0 at (0, 0), then one point per distinct score in descending order.

    fpr and tpr are NULL when their class is absent; collinear points are kept.
    """
    scored, by = _grouped(scored, by)
    totals = class_totals(scored, by)
    pts = _with_totals(score_counts(scored, by), totals, by)
    points = pts.select(
        *by,
        F.col("cum_one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.try_divide(F.lit(0.0), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.lit(0.0), F.col("P").cast("double")).alias("tpr"),
    )
    return _drop_all(origin.unionByName(points))


def pr_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Point 0 at (recall 0, precision 1), then one point per distinct score in descending order."""
    scored, by = _grouped(scored, by)
    totals = class_totals(scored, by)
    pts = _with_totals(score_counts(scored, by), totals, by)
    points = pts.select(
        *by,
        F.col("cum_one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast("double"), (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias(
            "precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("recall"),
    )
    origin = totals.select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return _drop_all(origin.unionByName(points))


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count one half); NULL when a class is absent."""
    scored, by = _grouped(scored, by)
    counts = score_counts(scored, by)
    # Each distinct score adds a trapezoid of width neg/N and mean height (2 cum_pos - pos) / 2P.
    area = counts.groupBy(*by).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos"))).alias("_twice"),
    )
    totals = class_totals(scored, by)
    return _drop_all(totals.join(area, by, "left").select(
        *by,
        F.try_divide(F.col("_twice").cast("double"), (2.0 * F.col("P") * F.col("N"))).alias("auc"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
    ))


def grid_cell(x: Column, points: int) -> Column:
    """Largest grid index i with i / (points - 1) <= x, clamped to [-1, points - 1]."""
    g = float(points - 1)
    c = F.floor(x * F.lit(g)).cast("int")
    c = F.when(c.cast("double") / F.lit(g) > x, c - 1).otherwise(c)
    c = F.when((c + 1).cast("double") / F.lit(g) <= x, c + 1).otherwise(c)
    return F.least(F.greatest(c, F.lit(-1)), F.lit(points - 1))


def interpolate(curve: DataFrame, by: Sequence[str], points: int = CURVE_GRID_POINTS) -> DataFrame:
    """Linear interpolation of (point, x, y) curves onto x_i = i / (points - 1).

    Points are in curve order with non-decreasing x.  Before the first point
    or after the last, y is that point's value; where several points share
    an x, the last in curve order wins.  A curve whose rates are undefined
    (a class is absent) gives NULL y at every grid point.  Returns
    (*by, i, x, y).

    Each curve is first reduced to four candidate points per grid cell
    (the last and first point of the cell, the last point exactly on the
    grid line and the first point right of it), so the window that finds
    each grid point's neighbours runs over at most ``points + 1`` rows per
    curve, however long the curve is.
    """
    by = list(by)
    if not by:
        raise ValueError("interpolate needs at least one curve key column")
    g = float(points - 1)
    pts = curve.withColumn("cell", grid_cell(F.col("x"), points))
    xc = F.col("cell").cast("double") / F.lit(g)
    xy = F.struct("x", "y")
    cells = pts.groupBy(*by, "cell").agg(
        F.max_by(xy, "point").alias("last_any"),
        F.min_by(xy, "point").alias("first_any"),
        F.max_by(F.when(F.col("x") == xc, xy), F.when(F.col("x") == xc, F.col("point"))).alias("eq_last"),
        F.min_by(F.when(F.col("x") > xc, xy), F.when(F.col("x") > xc, F.col("point"))).alias("gt_first"),
    )
    frame = cells.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(-1), F.lit(points - 1))).alias("i"))
    full = frame.join(cells.withColumnRenamed("cell", "i"), [*by, "i"], "left")
    before = Window.partitionBy(*by).orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy("i").rowsBetween(1, Window.unboundedFollowing)
    sided = full.select(
        *by, "i",
        (F.col("i").cast("double") / F.lit(g)).alias("x"),
        F.coalesce(F.col("eq_last"), F.last("last_any", ignorenulls=True).over(before)).alias("L"),
        F.coalesce(F.col("gt_first"), F.first("first_any", ignorenulls=True).over(after)).alias("R"),
    ).where(F.col("i") >= 0)
    L, R, x = F.col("L"), F.col("R"), F.col("x")
    y = (
        F.when(L.isNull(), R["y"])
        .when(R.isNull(), L["y"])
        .when(L["x"] == x, L["y"])
        .otherwise(L["y"] + (R["y"] - L["y"]) * (x - L["x"]) / (R["x"] - L["x"]))
    )
    return sided.select(*by, "i", "x", y.alias("y"))


def interpolated_curves(scored: DataFrame, by: Sequence[str] = (), points: int = CURVE_GRID_POINTS) -> DataFrame:
    """ROC (tpr at fpr) and PR (precision at recall) on the shared grid: (*by, curve, i, x, y)."""
    by = list(by)
    roc = roc_curve(scored, by).select(*by, F.lit("roc").alias("curve"), "point",
                                        F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    pr = pr_curve(scored, by).select(*by, F.lit("pr").alias("curve"), "point",
                                      F.col("recall").alias("x"), F.col("precision").alias("y"))
    return interpolate(roc.unionByName(pr), [*by, "curve"], points)


def bootstrap_bands(scored: DataFrame, draws: DataFrame, key: str = "hadm_id",
                    points: int = CURVE_GRID_POINTS) -> DataFrame:
    """Full-data curves with +/- one population standard deviation over bootstrap replicates.

    ``draws`` holds (replicate, draw, key) rows from ``bootstrap_resample``.
    """
    center = interpolated_curves(scored, points=points).withColumnRenamed("y", "center")
    resampled = draws.join(scored, key).select("replicate", "label", "score")
    reps = interpolated_curves(resampled, by=["replicate"], points=points)
    band = reps.groupBy("curve", "i").agg(F.stddev_pop("y").alias("band"))
    return center.join(band, ["curve", "i"], "left").select(
        "curve", "i", "x", "center",
        (F.col("center") - F.coalesce("band", F.lit(0.0))).alias("lower"),
        (F.col("center") + F.coalesce("band", F.lit(0.0))).alias("upper"),
    )


def right_closed_bin(s: Column, bins: int = PROBABILITY_BINS) -> Column:
    """Bin b in 1..bins holds ((b-1)/bins, b/bins]; 0 falls in bin 1.  Exact at the edges."""
    n = float(bins)
    c = F.ceil(s * F.lit(n)).cast("int")
    c = F.when(s <= (c - 1).cast("double") / F.lit(n), c - 1).otherwise(c)
    c = F.when(s > c.cast("double") / F.lit(n), c + 1).otherwise(c)
    return F.least(F.greatest(c, F.lit(1)), F.lit(bins))


def left_closed_bin(s: Column, bins: int = PROBABILITY_BINS) -> Column:
    """Bin b in 0..bins-1 holds [b/bins, (b+1)/bins); the last bin also holds 1.0."""
    n = float(bins)
    c = F.floor(s * F.lit(n)).cast("int")
    c = F.when(s < c.cast("double") / F.lit(n), c - 1).otherwise(c)
    c = F.when(s >= (c + 1).cast("double") / F.lit(n), c + 1).otherwise(c)
    return F.least(F.greatest(c, F.lit(0)), F.lit(bins - 1))


def reliability_curve(scored: DataFrame, bins: int = PROBABILITY_BINS, by: Sequence[str] = ()) -> DataFrame:
    """Mean score, positive share and count per non-empty right-closed probability bin."""
    return scored.groupBy(*by, right_closed_bin(F.col("score"), bins).alias("bin")).agg(
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_share"),
        F.count(F.lit(1)).alias("rows"),
    )


def probability_histogram(df: DataFrame, columns: Sequence[str], bins: int = PROBABILITY_BINS) -> DataFrame:
    """Counts per (column_name, bin) over [0, 1] in equal left-closed bins, empty bins with 0."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.select(F.expr(f"stack({len(columns)}, {stack}) AS (column_name, p)")).where(F.col("p").isNotNull())
    counts = long.groupBy("column_name", left_closed_bin(F.col("p"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    frame = spark.createDataFrame([(c, b) for c in columns for b in range(bins)], "column_name string, bin int")
    return frame.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
