"""Fit a separate segmentation for each country.

Customers can be heavily skewed towards one country, so a country is never processed in a single task. Instead,
countries are treated as cohorts that share each distributed pass of outlier trimming, scaling and k-means.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.transforms import YEO_JOHNSON
from tillroll.operators.cohorts import COHORT
from tillroll.operators.joins import join_materialized_lookup
from tillroll.operators.outliers import IQR_MULTIPLIER
from tillroll.operators.ranking import with_sort_position
from tillroll.operators.rfm import last_invoice_day, with_rfm
from tillroll.operators.sales import aggregate_sales
from tillroll.operators.segmentation import Features, Segmentation
from tillroll.schemas import RFM_COLUMNS
from tillroll.storage.scratch import materialize

MIN_CUSTOMERS = 20
# Country is free text with unbounded cardinality, so countries are fitted in batches of this size.
COUNTRY_BATCH_SIZE = 256


def segment_each_country(
    sales: DataFrame,
    preset: str = YEO_JOHNSON,
    k: int = 2,
    multiplier: float = IQR_MULTIPLIER,
    min_customers: int = MIN_CUSTOMERS,
    countries_at_once: int = COUNTRY_BATCH_SIZE,
) -> DataFrame:
    """Return RFM features and `cluster_id` per country and customer, using only that country's sales.

    `cluster_id` is null for outliers and for countries with fewer than `min_customers` after trimming.
    """
    totals = materialize(
        aggregate_sales(
            sales.filter(F.col("country").isNotNull()), "country", "customer_id"
        )
    )
    countries = totals.groupBy("country").agg(
        F.count("*").alias("row_count"), last_invoice_day().alias("last_day")
    )
    countries = with_sort_position(countries, [F.desc("row_count"), "country"])
    customers = with_rfm(
        join_materialized_lookup(totals, countries, ["country"], "inner", countries),
        F.col("last_day"),
    )
    customers = materialize(customers.select("country", *RFM_COLUMNS, "sort_position"))

    country_rank = F.col("sort_position")
    num_eligible = countries.filter(F.col("row_count") >= min_customers).count()
    labelled_dfs = [
        customers.filter(country_rank > num_eligible).withColumn(
            "cluster_id", F.lit(None).cast("int")
        )
    ]
    for start_rank in range(1, num_eligible + 1, countries_at_once):
        batch = customers.filter(
            country_rank.between(
                start_rank, min(start_rank + countries_at_once - 1, num_eligible)
            )
        )
        cohorts = batch.withColumn(COHORT, (country_rank - start_rank).cast("int"))
        labelled_dfs.append(
            _segment_cohorts(cohorts, preset, k, multiplier, min_customers)
        )
    return reduce(
        DataFrame.union,
        [df.select("country", *RFM_COLUMNS, "cluster_id") for df in labelled_dfs],
    )


def _segment_cohorts(
    customers: DataFrame, preset: str, k: int, multiplier: float, min_customers: int
) -> DataFrame:
    features = Features.fit(customers, preset, multiplier=multiplier)
    scalers = features.scaling.scalers["recency"]
    eligible_cohorts = [
        cohort for cohort, scaler in scalers.items() if scaler.count >= min_customers
    ]
    features = replace(
        features, points=features.points.filter(F.col(COHORT).isin(eligible_cohorts))
    )
    return Segmentation.fit(features, k).all_customers()
