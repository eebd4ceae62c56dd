"""Single-pass approximate quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal

# The relative rank error is at most 1 / SKETCH_ACCURACY + 1 / QUANTILE_GRID_STEPS, about 0.00074.
SKETCH_ACCURACY = 4000
QUANTILE_GRID_STEPS = 2048
LANES = 256


def approx_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute `value_count` and `quantiles` of the non-null `value` per group, without interpolation.

    Quantiles 0 and 1 are exact. By default Spark would merge the sketches of all input partitions in one task per
    group. Here each group is salted by partition ID into `LANES` buckets. Each bucket merges its own sketches and
    reduces them to a fixed-size grid of weighted quantiles, and only those grids reach the final aggregation.
    """
    grid = nested_literal(
        [step / QUANTILE_GRID_STEPS for step in range(QUANTILE_GRID_STEPS + 1)],
        "array<double>",
    )
    grid_quantiles = F.percentile_approx("value", grid, SKETCH_ACCURACY)
    salted_df = df.filter(F.isnotnull("value")).withColumn(
        "lane", F.spark_partition_id() % LANES
    )
    sketches_df = salted_df.groupBy(*by, "lane").agg(
        F.count("*").alias("size"), grid_quantiles.alias("steps")
    )
    weighted_df = sketches_df.selectExpr(
        "*", "posexplode(steps) AS (step, value)"
    ).selectExpr(
        *by,
        "value",
        "step",
        f"ceil(step * size / {QUANTILE_GRID_STEPS}) - ceil(greatest(step - 1, 0) * size / {QUANTILE_GRID_STEPS}) AS weight",
    )
    window = Window.partitionBy(*by)
    rank_cols = {
        "rank": F.sum("weight").over(window.orderBy("value")),
        "total": F.sum("weight").over(window),
    }
    quantiles = [
        (
            F.max("value")
            if p == 1
            else F.min(F.when(F.col("rank") >= p * F.col("total"), F.col("value")))
        )
        for p in probabilities
    ]
    # The first and last grid points are a bucket's exact minimum and maximum, so keep them even with zero weight.
    ranked_df = weighted_df.filter(
        f"weight > 0 OR step IN (0, {QUANTILE_GRID_STEPS})"
    ).withColumns(rank_cols)
    return ranked_df.groupBy(*by).agg(
        F.sum("weight").alias("value_count"), F.array(*quantiles).alias("quantiles")
    )
