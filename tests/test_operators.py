"""Test generic operators against brute-force implementations, with and without hot keys."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    first,
    hour,
    last,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from shopstrata.operators.graph import connected_components, page_rank
from shopstrata.operators.pairs import find_frequent_pairs
from shopstrata.operators.ranking import with_running_totals, top_n_per_group
from shopstrata.operators.skew import (
    SALT,
    HotKeys,
    lookup_join,
    many_to_many_join,
    transform_by_key,
)
from shopstrata.operators.timeline import transform_timelines, asof_join
from shopstrata.plans.corrections import merge_events
from shopstrata.session import settings_applied
from tests.rows import at, to_multiset, make_df, get_physical_plan

START = at("2024-03-10 00:00:00")


def _max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, with AQE disabled."""
    with settings_applied(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _make_skewed_df(spark, hot_key):
    """Build 60,000 rows at one-second intervals, a third of which have the hot key."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("bigint")).otherwise(
        col("id") % 999
    )
    time = lit("2024-01-01").cast("timestamp_ntz") + make_dt_interval(secs=col("id"))
    return spark.range(60_000, numPartitions=16).select(
        "id", key.alias("key"), time.alias("time")
    )


@pytest.mark.parametrize("hot_key", [5, None])
def test_sampling_detects_only_the_hot_key(spark, hot_key):
    facts_df = _make_skewed_df(spark, hot_key)
    hot_keys = HotKeys.measure(facts_df, ["key"])
    assert to_multiset(
        facts_df.filter(hot_keys.is_hot()).select("key").distinct()
    ) == to_multiset([(hot_key,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how, key_type):
    facts_df = make_df(
        spark,
        "key bigint, n int",
        [([5, 5, None, n % 7][n % 4], n) for n in range(400)],
    )
    lookup_df = make_df(
        spark,
        f"key {key_type}, tag string",
        [(5, "a"), (5, "b"), (1, "c"), (None, "d")],
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert SALT in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["hot key", "exact copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_huge, columns):
    lookup_df = spark.range(1000).select(col("id").alias("key"))
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            _make_skewed_df(spark, 5).select(columns), lookup_df, ["key"], "inner"
        )
        assert _max_partition_fraction(joined_df) < 0.12


@pytest.mark.parametrize("hot_side", [0, 1])
def test_many_to_many_join_handles_skew_on_either_side(spark, as_if_huge, hot_side):
    sides = [spark.range(1000).selectExpr("id AS key", "id AS other")]
    sides.insert(hot_side, _make_skewed_df(spark, 5).drop("time"))
    join_condition = col("id") >= col("other")
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = many_to_many_join(*sides, ["key"], join_condition)
        assert _max_partition_fraction(joined_df) < 0.12
        assert to_multiset(joined_df) == to_multiset(
            sides[0]
            .join(sides[1], "key")
            .filter(join_condition)
            .select(joined_df.columns)
        )


def test_many_to_many_join_balances_small_inputs_with_high_fanout(spark):
    carts_df, purchases_df = (
        spark.range(2000).selectExpr("1 AS key", f"id AS {n}") for n in ("a", "b")
    )
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = many_to_many_join(
            carts_df, purchases_df, ["key"], col("a") <= col("b")
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2_001_000 and max(sizes) < 0.12 * sum(sizes)


def test_merge_distributes_duplicates_from_single_input_partition(spark, as_if_huge):
    events_df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 7, id) AS event_id"
    )
    updates_df = spark.range(1, 2).selectExpr("id AS event_id")
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        merged_df = merge_events(events_df, updates_df)
        assert merged_df.count() == 30_000 and _max_partition_fraction(merged_df) < 0.12


def test_transform_by_key_shuffles_unskewed_keys_once(spark):
    def count_distinct_hours(df):
        return df.select("key", hour("time")).distinct().groupBy("key").count()

    df = _make_skewed_df(spark, 5)
    assert to_multiset(
        transform_by_key(df, ["key"], count_distinct_hours)
    ) == to_multiset(count_distinct_hours(df))
    assert (
        get_physical_plan(
            transform_by_key(df.filter("key > 5"), ["key"], count_distinct_hours)
        ).count("Exchange")
        == 1
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        lookup_join(_make_skewed_df(spark, 5), spark.range(9).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and SALT not in plan


def test_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_range_partitioned_timeline_matches_single_window_per_key(spark, as_if_huge):
    rng = random.Random(1)
    df = make_df(
        spark,
        "key int, time timestamp_ntz, no int, value int",
        [
            (
                rng.choice([1, 1, None, rng.randrange(60)]),
                rng.choice(
                    [None] + [START + timedelta(minutes=rng.randrange(300))] * 20
                ),
                row_id,
                rng.choice([None] * 9 + [row_id]),
            )
            for row_id in range(900)
        ],
    )
    value = col("value")
    paths_taken = set()

    def add_window_columns(timeline, subset_df):
        paths_taken.add(timeline.in_ranges)
        lag_lead_df = timeline.following(
            timeline.previous(subset_df, before=value), after=value
        )
        return timeline.count_before(lag_lead_df, seen=value.isNotNull())

    actual_df = transform_timelines(df, ["key"], ["time", "no"], add_window_columns)
    assert paths_taken == {False, True}

    window = Window.partitionBy("key").orderBy("time", "no")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        last(value, ignorenulls=True).over(preceding_window),
        first(value, ignorenulls=True).over(following_window),
        F.count(value).over(preceding_window),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("one_instant", [False, True])
def test_timeline_distributes_hot_key_across_partitions(spark, one_instant):
    def add_lag(timeline, subset_df):
        return timeline.previous(subset_df, last=col("id"))

    df = _make_skewed_df(spark, 5)
    if one_instant:
        df = df.withColumn("time", lit("1970-01-01").cast("timestamp_ntz"))
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "32"}):
        lagged_df = transform_timelines(df, ["key"], ["time"], add_lag)
        assert _max_partition_fraction(lagged_df.filter(col("last").isNotNull())) < 0.1


def test_asof_join_matches_brute_force(spark, as_if_huge):
    rng = random.Random(2)

    def generate_key_and_time():
        key = rng.choice([1, 1, None, rng.randrange(40)])
        return key, START + timedelta(minutes=rng.randrange(200))

    left_rows = [generate_key_and_time() for _ in range(500)]
    right_rows = {generate_key_and_time(): row_id for row_id in range(120)}

    def find_asof_match(key, time):
        candidates = [
            (time - right_time, row_id)
            for (right_key, right_time), row_id in right_rows.items()
            if key is not None and right_key == key and right_time <= time
        ]
        return min(candidates)[1] if candidates else None

    actual_df = asof_join(
        make_df(spark, "key int, time timestamp_ntz", left_rows),
        make_df(
            spark,
            "key int, time timestamp_ntz, no int",
            [(*k, row_id) for k, row_id in right_rows.items()],
        ),
        ["key"],
        "time",
    )
    assert to_multiset(actual_df) == to_multiset(
        [(*row, find_asof_match(*row)) for row in left_rows]
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_match_single_window_per_group(spark, group):
    rng = random.Random(3)
    values = [
        (rng.choice(["a", "a", "b", None]), row_id, rng.randrange(-5, 9))
        for row_id in range(400)
    ]
    df = make_df(spark, "team string, no int, value int", values)
    order_by = [desc("value"), "no"]
    group_window = Window.partitionBy(*group)
    expected_df = df.select(
        "*",
        F.sum("value").over(group_window.orderBy(*order_by)),
        F.sum("value").over(group_window),
    )
    assert to_multiset(
        with_running_totals(df, group, order_by, value=col("value"))
    ) == to_multiset(expected_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        _make_skewed_df(spark, 5), ["key"], [desc("id")], 2, "rank"
    )
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    assert top_df.filter("key = 5").count() == 2


@pytest.mark.parametrize("tile_size", [3, 128])
def test_frequent_pairs_match_brute_force(spark, tile_size):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 2, 3, 5, 25])))
        for _ in range(40)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    actual_df = find_frequent_pairs(
        make_df(spark, "no int, item bigint", basket_items), ["no"], "item", tile_size
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ]
    )


def test_huge_basket_is_counted_without_enumerating_its_pairs(spark):
    # The huge basket has five billion pairs, too many to enumerate; only small baskets generate pairs.
    items_df = spark.range(100_000).toDF("item")
    basket_items_df = items_df.withColumn("no", lit(-1)).union(
        items_df.withColumn("no", expr("item DIV 2"))
    )
    counts_df = (
        find_frequent_pairs(basket_items_df, ["no"], "item")
        .groupBy("pair_baskets")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset([(2, 50_000)])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(1000, 1600)]
    edges += [(2000, leaf) for leaf in range(2001, 2100)] + [(-7, -7)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        make_df(spark, "source bigint, target bigint", edges)
    )
    assert to_multiset(actual_df) == to_multiset(
        [(node, min(nodes), len(nodes)) for node, nodes in components.items()]
    )


@pytest.mark.parametrize("dead_ends", [0, 6])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    rng = random.Random(6)
    nodes = range(20 + dead_ends)
    weights = {
        (a, b): rng.randint(1, 5) for a in range(20) for b in rng.sample(nodes, 3)
    }
    out_weights = Counter()
    for (a, _), weight in weights.items():
        out_weights[a] += weight

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (a, b), weight in weights.items():
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual_df = page_rank(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        make_df(
            spark,
            "source bigint, target bigint, weight int",
            [(*e, w) for e, w in weights.items()],
        ),
        iterations=7,
    )
    assert dict(actual_df.collect()) == pytest.approx(scores, rel=1e-12)
