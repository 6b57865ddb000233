"""Scalability tests covering physical plan structure and partition skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from quotemill import bloom, skew
from quotemill.operators import graph, indicators, ranking
from quotemill.plans import catalog
from tests import markets
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.faults import collect_with_executor_loss


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def get_main_plan_nodes(plan: str) -> list[str]:
    """Return the nodes of a physical plan, excluding subquery subtrees."""
    nodes, subquery_depth = [], None
    for node in filter(None, plan.splitlines()):
        depth = len(node) - len(node.lstrip(" :+-"))
        if subquery_depth is None or depth <= subquery_depth:
            subquery_depth = (
                depth
                if node[depth:].startswith(("Subquery", "ReusedSubquery"))
                else None
            )
            nodes += [node] * (subquery_depth is None)
    return nodes


@pytest.fixture
def plan(spark, settings, sample_dir):
    settings("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(
        catalog.get_queries()[name](spark, sample_dir)
    )


@pytest.fixture
def skewed(spark, settings):
    """Disable AQE partition coalescing and return a DataFrame where half the rows are exact duplicates with key 0."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    value = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    key = nullif(value % 1000, lit(7))
    return spark.range(6000, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


@pytest.mark.parametrize(
    "name", ["top_movers", "sector_trends", "same_trend_groups", "rolling_trend_groups"]
)
def test_reports_scan_four_columns_once_and_aggregate_before_any_shuffle(plan, name):
    nodes = plan(name).splitlines()
    (scan_index,) = [i for i, node in enumerate(nodes) if "prices.parquet" in node]
    assert (
        "ReadSchema: struct<ticker:string,close:double,volume:bigint,date:date>"
        in nodes[scan_index]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,.*LessThanOrEqual\(date,2018-12-31",
        nodes[scan_index],
    )
    first_wide_node = next(
        node
        for node in reversed(nodes[:scan_index])
        if re.search("Aggregate|Exchange|Join", node)
    )
    assert "partial_" in first_wide_node
    assert not re.search(
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop", "".join(nodes)
    )


def test_top_n_queries_apply_limit_before_full_sort(plan):
    assert "TakeOrderedAndProject" in plan("top_movers")
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_movers_by_sector"))


def test_daily_changes_sort_history_once(spark):
    closes = {
        "2015-06-01": 4.0,
        "2015-06-02": 5.0,
        "2017-06-01": 10.0,
        "2017-06-02": 20.0,
        "2017-12-31": 5.0,
    }
    prices = markets.create_market_df(
        spark,
        "prices",
        [markets.make_quote("A", date, close) for date, close in closes.items()],
    )
    changes = indicators.daily_changes(prices)
    assert get_physical_plan(changes).count("Sort [") == 1
    expected = [(None, 0.0), (25.0, 25.0), (100.0, 0.0), (100.0, 100.0), (-75.0, -50.0)]
    assert_rows_equal(
        changes.orderBy("date").select("pct_change", "ytd_pct_change"),
        expected,
        ordered=True,
    )


@pytest.mark.parametrize("n_rows", [3000, 12_000])
def test_partition_size_stays_bounded_as_history_grows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300)
    ticker = floor(col("id") / 3).cast("string")
    date = date_from_unix_date((col("id") % 3).cast("int"))
    prices = spark.range(n_rows).select(
        ticker.alias("ticker"), date.alias("date"), lit(1.0).alias("close")
    )
    assert (
        get_largest_partition_share(indicators.daily_changes(prices)) * n_rows
        < 1.5 * skew.ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_changes",
        "smoothed_closes",
        "volume_spikes",
        "annual_volatility",
        "price_trend_fit",
    ],
)
def test_small_partitions_do_not_change_results(spark, monkeypatch, awkward_dir, name):
    query = catalog.get_queries()[name]
    expected = collect_rows(query(spark, awkward_dir))
    monkeypatch.setattr(
        skew,
        "ROWS_PER_TASK",
        spark.read.parquet(f"{awkward_dir}/prices.parquet").count() // 10,
    )
    assert expected
    assert_rows_equal(query(spark, awkward_dir), expected)


def test_csv_line_is_split_only_once(plan):
    assert plan("typed_prices").count("split(") == 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1MB", True), ("1k", False)])
def test_lookup_is_broadcast_only_within_threshold(
    spark, settings, skewed, limit, is_broadcast
):
    settings("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = skew.join_lookup(skewed, spark.range(1000).toDF("key"), ["key"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


def test_group_totals_are_not_broadcast_when_few_rows_explode_into_many_groups(spark):
    df = spark.range(3).select("id", explode(sequence(lit(1), lit(1000))).alias("key"))
    with_totals = skew.with_group_totals(
        df, ["key"], spread="id", total=(F.sum, col("id"))
    )
    assert "Broadcast" not in get_physical_plan(with_totals)
    assert_rows_equal(
        with_totals, [(row_id, key, 3) for row_id in range(3) for key in range(1, 1001)]
    )


def test_trend_groups_fuzzy_match_names_without_broadcasting_variants(
    spark, tmp_path, monkeypatch
):
    plans = []

    def spy_edges_within(*args):
        edges = graph.edges_within(*args)
        plans.append(get_physical_plan(edges))
        return edges

    monkeypatch.setattr("quotemill.operators.identity.edges_within", spy_edges_within)
    # These company names are fictional.
    names = {"A": "ACME MINING", "A.B": "ACME MINNING", "Z": "ZENITH"}
    stocks = [markets.make_listing(ticker, name) for ticker, name in names.items()]
    prices = [
        row for ticker in names for row in markets.make_yearly_quotes(ticker, 1, 2, 3)
    ]
    data_dir = markets.write_market(tmp_path, {"stocks": stocks, "prices": prices})
    groups = catalog.get_queries()["same_trend_groups_matched"](spark, data_dir)
    assert_rows_equal(
        groups, [("2016: +1%, 2017: +2%, 2018: +3%", "ACME MINING; ZENITH", 2)]
    )
    (edges_plan,) = plans
    assert not re.search(r"BroadcastHashJoin \[variant", edges_plan)


@pytest.mark.parametrize(
    ("max_words", "most_others"),
    [(bloom.MAX_WORDS, 200), (8, 18_000)],
    ids=["roomy", "full"],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    candidates = spark.range(20_000).where(bloom.might_match(spark.range(2000)))
    n_true_positives, n_false_positives = candidates.agg(
        count_if(col("id") < 2000), count_if(col("id") >= 2000)
    ).first()
    assert n_true_positives == 2000 and n_false_positives <= most_others


@pytest.mark.usefixtures("no_broadcast")
class TestWithoutBroadcast:
    @pytest.mark.parametrize(
        "name",
        [
            "sector_trends_point_in_time",
            "restated_ticker_stats",
            "approx_sector_quantiles",
            "suspect_quotes",
            "ticker_stats_cleaned",
        ],
    )
    def test_quotes_are_aggregated_before_lookup_join(self, plan, monkeypatch, name):
        # Skip ranking because its checkpoint would truncate the plan under test.
        monkeypatch.setattr("quotemill.models.anomalies.rank_by_change", lambda df: df)
        nodes = [
            node
            for node in get_main_plan_nodes(plan(name))
            if re.search("Aggregate|Exchange|Join|Scan", node)
        ]
        (scan_index,) = [i for i, node in enumerate(nodes) if "prices.parquet" in node]
        assert "partial_" in nodes[scan_index - 1]

    def test_sparse_join_matches_plain_join_and_avoids_shuffling_most_rows(
        self, spark, skewed
    ):
        lookup = spark.range(5).select(
            col("id").alias("key"), lit("found").alias("label")
        )
        joined = skew.join_sparse(skewed, lookup, ["key"])
        last_branch = [
            node
            for node in get_main_plan_nodes(get_physical_plan(joined))
            if not node.lstrip().startswith(":")
        ]
        assert "Union" in last_branch[2] and "Exchange" not in "".join(last_branch)
        assert_rows_equal(joined, skewed.join(lookup, "key", "left"))

    @pytest.mark.parametrize(
        ("max_words", "n_scans"), [(bloom.MAX_WORDS, 2), (1, 3)], ids=["roomy", "full"]
    )
    def test_sparse_join_materializes_only_small_candidate_sets(
        self, spark, skewed, monkeypatch, max_words, n_scans
    ):
        monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
        n_rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                n_rows_read.add(batch.num_rows)
                yield batch

        lookup = spark.range(10).select(
            nullif("id", lit(7)).alias("key"), lit("found").alias("label")
        )
        joined = skew.join_sparse(
            skewed.mapInArrow(count_rows, skewed.schema), lookup, ["key"]
        )
        assert_rows_equal(joined, skewed.join(lookup, "key", "left"))
        assert n_rows_read.value == n_scans * skewed.count()

    def test_sparse_join_distributes_duplicates_across_partitions(self, spark, skewed):
        assert (
            get_largest_partition_share(
                skew.join_sparse(skewed, spark.range(5).toDF("key"), ["key"])
            )
            < 0.3
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, spark, skewed, how):
        lookup = spark.range(600).select(
            (col("id") % 500).alias("key"), col("id").alias("label")
        )
        assert_rows_equal(
            skew.join_lookup(skewed, lookup, ["key"], how),
            skewed.join(lookup, "key", how),
        )

    def test_salted_join_distributes_duplicates_across_partitions(self, spark, skewed):
        lookup = spark.range(1000).toDF("key")
        assert get_largest_partition_share(skewed.join(lookup, "key")) > 0.5
        assert (
            get_largest_partition_share(skew.join_lookup(skewed, lookup, ["key"])) < 0.3
        )

    def test_salted_join_preserves_rows_when_shuffle_is_recomputed(self, spark, skewed):
        lookup = spark.range(1000).toDF("key")
        assert_rows_equal(
            collect_with_executor_loss(skew.join_lookup(skewed, lookup, ["key"])),
            skewed.join(lookup, "key"),
        )

    def test_group_totals_match_window_sum_without_partition_skew(self, skewed):
        df = skewed.dropna().withColumn("id", monotonically_increasing_id())
        with_totals = skew.with_group_totals(
            df, ["key"], spread="id", total=(F.sum, col("id"))
        )
        assert_rows_equal(
            with_totals,
            df.withColumn("total", F.sum("id").over(Window.partitionBy("key"))),
        )
        assert get_largest_partition_share(with_totals) < 0.3

    def test_ranks_match_row_number_when_group_spans_partitions(self, skewed):
        df = skewed.dropna().withColumn("id", monotonically_increasing_id())
        sort_columns = [desc("value"), col("id")]
        ranked = ranking.with_global_rank(df, sort_columns)
        assert_rows_equal(
            ranked,
            df.select(row_number().over(Window.orderBy(*sort_columns)), "*"),
            ordered=True,
        )
        assert get_largest_partition_share(ranked) < 0.3
        window = Window.partitionBy("key")
        expected = df.select(
            row_number().over(window.orderBy(*sort_columns)),
            "*",
            count("*").over(window),
        )
        assert_rows_equal(ranking.with_group_rank(df, ["key"], sort_columns), expected)
