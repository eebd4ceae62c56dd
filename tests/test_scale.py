"""Scalability tests: data skew, broadcast limits, scan pruning and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.brute_force import is_near_quantile
from tests.query_plans import (
    find_plan_nodes,
    get_physical_plan,
    capture_written_dfs,
    count_scans,
    get_shuffled_columns,
)
from tests.shops import awkward_shop
from tests.tables import (
    assert_same_rows,
    line,
    create_lines_df,
    to_sorted_rows,
    run_sql,
)
from tillroll.operators import segment_reports
from tillroll.operators.cleaning import Cleaner, remove_cancellations
from tillroll.operators.joins import join_lookup
from tillroll.operators.narrowing import (
    apply_bloom_filter,
    filter_matching_rows,
    filter_new_rows,
)
from tillroll.operators.ranking import with_sort_position
from tillroll.operators.rfm import Timeline
from tillroll.operators.segmentation import fit_segmentation
from tillroll.operators.sketches import approx_quantiles
from tillroll.plans.catalog import discover_jobs
from tillroll.sources.tables import LINES_TABLE, read_lines
from tillroll.storage.folders import get_shared_folder
from tillroll.storage.scratch import materialize


def max_codegen_method_size(df: DataFrame) -> int:
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(
        stages.apply(stage)._3().maxMethodCodeSize() for stage in range(stages.size())
    )


def max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where 50% of rows share one key and 10% have a null key, with AQE coalescing disabled."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 <> 1 THEN id END AS key"
    yield materialize(spark.range(0, 8000, numPartitions=8).selectExpr("id", key_expr))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_strategy_does_not_change_result(spark, skewed, large_tables, how):
    lookup_df = spark.range(0, 8000, 7).selectExpr("int(id) AS key", "-id AS found")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_hot_key_is_spread_across_partitions(spark, skewed, large_tables):
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS found")
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_share(join_lookup(skewed, lookup_df, ["key"], "left")) < 0.2


def test_only_hot_keys_are_salted(spark, large_tables, monkeypatch, caplog):
    monkeypatch.setattr("tillroll.operators.joins.HOT_KEY_SHARE", 0.25)
    df = spark.range(8000).selectExpr("if(id < 3000, -1, id % 50) AS key")
    with caplog.at_level("INFO", "tillroll"):
        join_lookup(df, df.distinct(), ["key"], "left_semi")
    assert "with 1 hot values of key" in caplog.text


def test_cleaning_splits_only_hot_customers_across_partitions(skewed, large_tables):
    customer_expr = "if(key = 7, -1, id % 1000) AS customer_id"
    lines_df = skewed.selectExpr(
        customer_expr, "string(id) AS stock_code", "id % 50 - 1 AS quantity"
    )
    partitions_df = (
        remove_cancellations(lines_df)
        .selectExpr("customer_id", "spark_partition_id()")
        .distinct()
    )
    assert to_sorted_rows(
        partitions_df.groupBy("customer_id").count().filter("count > 1")
    ) == [(-1, 8)]


def test_salted_join_scans_lines_once_and_prunes_columns(spark, data_dir, large_tables):
    plan = get_physical_plan(discover_jobs()["revenue_by_country"](spark, data_dir))
    assert "SPARK_PARTITION_ID" in plan and plan.count("invoice_lines.parquet") == 1
    assert "description" not in plan


@pytest.fixture(params=["no hot customer", "a hot customer", "a hot key"])
def large_shop(request, spark, tmp_path):
    """Yield (data_dir, has_hot_customer), with broadcast joins disabled and the default hot key thresholds."""
    is_hot = "false" if request.param == "no hot customer" else "id % 3 = 0"
    is_duplicate = is_hot if request.param == "a hot key" else "false"
    spark.range(0, 300_000, numPartitions=4).selectExpr(
        "'1' AS invoice_no",
        f"string(if({is_duplicate}, 0, id % 701)) AS stock_code",
        "'mug' AS description",
        f"if({is_duplicate}, 1, id % 50 - 1) AS quantity",
        "timestamp_ntz'2021-01-04' AS invoice_date",
        "1::decimal(12,4) AS unit_price",
        f"if({is_hot}, -1, id % 9001) AS customer_id",
        "'Norland' AS country",
    ).write.parquet(str(tmp_path / LINES_TABLE))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path), request.param != "no hot customer"
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_scans_lines_twice_and_shuffles_them_once(
    spark, large_shop, monkeypatch
):
    data_dir, has_hot_customer = large_shop
    written_dfs = capture_written_dfs(monkeypatch)
    cleaner = Cleaner.of(read_lines(spark, data_dir))
    labels_df = spark.range(-1, 9001, 2).selectExpr(
        "id AS customer_id", "int(id % 3) AS cluster_id"
    )
    clean_df = cleaner.clean()
    labelled_df = cleaner.clean(labels_df)
    assert sum(count_scans(df, LINES_TABLE) for df in written_dfs) == 1
    for df in (
        clean_df,
        labelled_df,
        cleaner.with_fate(),
        clean_df.groupBy("customer_id").agg(F.max("description")),
    ):
        assert count_scans(df, LINES_TABLE) == 1
        assert (
            sum("description" in columns for columns in get_shuffled_columns(df)) == 1
        )
        assert ("_salt" in get_physical_plan(df)) == has_hot_customer
    assert len(get_shuffled_columns(clean_df)) == 2

    def count_lines_by_cluster(df: DataFrame) -> list[tuple]:
        return to_sorted_rows(df.groupBy("cluster_id").count())

    assert count_lines_by_cluster(labelled_df) == count_lines_by_cluster(
        clean_df.join(labels_df, "customer_id", "left")
    )


def test_timeline_shuffles_pruned_purchases_by_customer_in_any_session(
    spark, large_shop, monkeypatch
):
    data_dir, has_hot_customer = large_shop
    new_session = spark.newSession()
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    written_dfs = capture_written_dfs(monkeypatch)
    Timeline.of(read_lines(new_session, data_dir), F.lit(0))
    assert new_session.conf.get(conf_key, None) is None

    new_session.conf.set(conf_key, "false")
    shuffles = find_plan_nodes(written_dfs[-1], "Exchange")
    (purchases_shuffle,) = (
        shuffle for shuffle in shuffles if "unit_price" in shuffle.schema().fieldNames()
    )
    partitioning = purchases_shuffle.outputPartitioning().toString()
    assert "customer_id" in partitioning and "stock_code" not in partitioning
    assert "invoice_no:string" not in purchases_shuffle.schema().catalogString()
    # Only a salted join needs an extra shuffle to merge its partial aggregates.
    assert ("_salt" in partitioning) == has_hot_customer and len(
        shuffles
    ) == 2 + has_hot_customer


def test_timeline_joins_only_purchases_but_lists_periods_of_all_lines(
    spark, large_tables
):
    non_purchases = [
        line(None),
        line(None, quantity=-1),
        line(2, price="0"),
        line(1, "B", -1, price="0"),
        line(3, None, -1),
    ]
    purchases = [
        line(1),
        line(1, "B"),
        line(3, None, invoice_no=None),
        line(4, quantity=None, price=None, invoice_no=""),
    ]
    rows = [
        {**row, "country": str(period)}
        for period, row in enumerate(purchases + non_purchases)
    ]
    timeline = Timeline.of(
        create_lines_df(spark, rows * 2), F.col("country").cast("int")
    )
    assert timeline.periods() == list(range(len(rows)))
    sales_df = timeline.sales().select(
        "customer_id", "line_count", "frequency", "revenue"
    )
    assert to_sorted_rows(sales_df) == [(1, 2, 2, 2), (3, 2, 0, 2), (4, 2, 2, 0)]
    assert timeline.sales(until=6).count() == timeline.spans.count() == len(purchases)
    assert Timeline.of(create_lines_df(spark, []), F.lit(0)).periods() == []


def test_rfm_drift_matches_sql_with_large_table_strategies(
    spark, tmp_path, large_tables
):
    data_dir = awkward_shop(tmp_path)
    assert_same_rows(
        discover_jobs()["rfm_drift"](spark, data_dir), run_sql("rfm_drift", data_dir)
    )


@pytest.mark.parametrize(
    "job, scans, wide_shuffles",
    [
        ("label_transactions", 3, 1),
        ("segment_history", 2, 0),
        ("score_with_saved_model", 2, 0),
        ("full_analysis_yeo_johnson", 4, 1),
    ],
)
def test_jobs_avoid_redundant_scans_and_shuffles_of_lines(
    spark, tmp_path, large_tables, monkeypatch, job, scans, wide_shuffles
):
    written_dfs = capture_written_dfs(monkeypatch)
    dfs = [discover_jobs()[job](spark, awkward_shop(tmp_path)), *written_dfs]
    assert sum(count_scans(df, LINES_TABLE) for df in dfs) == scans
    assert (
        sum(
            "description" in columns
            for df in dfs
            for columns in get_shuffled_columns(df)
        )
        == wide_shuffles
    )


def test_two_stage_sketch_merge_preserves_rank_error_bounds(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.sketches.LANES", 4)
    columns = ["id % 30 = 0 AS rare", "exp(sqrt(id % 70001) / 9) AS value"]
    values_df = spark.range(0, 90_000, numPartitions=12).selectExpr(columns)
    quantiles_df = approx_quantiles(values_df, ["rare"], [0, 0.25, 0.5, 0.75, 1])
    probabilities = (0.25, 0.5, 0.75)
    assert ["lane" in columns for columns in get_shuffled_columns(quantiles_df)] == [
        False,
        True,
    ]
    for rare, count, (minimum, *quartiles, maximum) in quantiles_df.collect():
        group_values = (
            values_df.filter(F.col("rare") == rare).toArrow()["value"].to_numpy()
        )
        assert (count, minimum, maximum) == (
            len(group_values),
            group_values.min(),
            group_values.max(),
        )
        assert all(
            is_near_quantile(quartile, group_values, p)
            for quartile, p in zip(quartiles, probabilities)
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10k"])
def test_filter_new_rows_detects_existing_keys_at_batch_range_bounds(
    spark, large_tables, broadcast_limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    existing_df = materialize(spark.range(0, 100_000, 2))
    assert to_sorted_rows(
        filter_new_rows(spark.range(990, 995), existing_df, ["id"])
    ) == [(991,), (993,)]
    assert filter_new_rows(spark.range(0), existing_df, ["id"]).isEmpty()


@pytest.mark.parametrize(
    "max_words, most_kept", [(1000, 1500), (100, 9000), (10, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, large_tables, monkeypatch, max_words, most_kept
):
    monkeypatch.setattr("tillroll.operators.narrowing.MAX_FILTER_WORDS", max_words)
    df = spark.range(100_000).selectExpr("id", "string(id % 7) AS code")
    keys = ["id", "code"]
    keys_df = df.filter("id % 125 = 0").withColumn("id", F.col("id").cast("int"))
    assert apply_bloom_filter(df, keys_df, keys).count() <= most_kept
    assert_same_rows(filter_matching_rows(df, keys_df, keys), keys_df)


def test_lookup_above_threshold_is_not_broadcast(spark):
    df = spark.range(50_000)
    lookup_df = spark.range(50_000).withColumn("found", F.rand(1))
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, lookup_df, ["id"], "left")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        assert "Broadcast" not in get_physical_plan(
            join_lookup(df, lookup_df, ["id"], "left")
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookup(df, lookup_df.filter("id < 10"), ["id"], "left")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_duplicate_sort_keys_are_numbered_across_partitions_without_gaps(skewed):
    numbered_df = with_sort_position(skewed.select("key"), [F.desc_nulls_last("key")])
    expected = sorted(
        (key for (key,) in skewed.select("key").collect()), key=lambda key: -(key or 0)
    )
    assert to_sorted_rows(numbered_df.select("sort_position", "key")) == list(
        enumerate(expected, 1)
    )
    assert (
        numbered_df.filter("key = 7").select(F.input_file_name()).distinct().count() > 2
    )


def test_reports_prune_columns_push_down_filters_and_avoid_python_udfs(spark, data_dir):
    plan = get_physical_plan(discover_jobs()["revenue_by_country"](spark, data_dir))
    assert (
        "description" not in plan
        and "invoice_no" not in plan
        and "invoice_date" not in plan
    )
    assert "LessThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "partial_sum" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_multi_cohort_scoring_codegen_stays_within_jit_method_size_limit(spark):
    features = [
        "id % 97 + 1 AS recency",
        "id % 13 AS frequency",
        "sqrt(id) AS monetary_value",
    ]
    customers_df = materialize(
        spark.range(300).selectExpr(
            "int(id % 3) AS cohort", "id AS customer_id", *features
        )
    )
    assert (
        max_codegen_method_size(fit_segmentation(customers_df).all_customers()) <= 8000
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        discover_jobs()["preview_lines"](spark, data_dir)
    )
    columns = [
        F.col("id").alias(name)
        for name in ("customer_id", "recency", "frequency", "monetary_value")
    ]
    members_df = spark.range(100).select(
        *columns, (F.col("id") % 2).alias("cluster_id")
    )
    assert "3, Partial" in get_physical_plan(
        segment_reports.get_top_members(members_df)
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).root.removeprefix("file:") in path


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
