"""Hot key detection and skew-aware joins and aggregations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    unix_date,
    xxhash64,
    zeroifnull,
)

from shopstrata.session import materialize, get_shuffle_partitions
from shopstrata.sizing import limit_task_size, estimate_task_count

SALT = "_salt"

SAMPLE_FRACTION = 0.02
# A key is hot once it would fill more than a quarter of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLE_COUNT = 5
# A many-to-many join key is split into tiles if it produces more row pairs than this.
_PAIRS_PER_TILE = 1000
# A fixed bucket count caps the Bloom filter at tens of megabytes.
_BLOOM_FILTER_BUCKETS = 1 << 22
# A period gets its own lookup replica once it has this many fact rows per lookup row.
_FACTS_PER_REPLICATED_ROW = 8
# Represents a null date and sorts before all real dates.
_NULL_DAY_SENTINEL = -(1 << 30)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Catalyst's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def salt_hash(columns: Sequence[str]) -> Column:
    """Return a deterministic salt by hashing the columns and the input partition ID.

    The partition ID spreads out exact duplicates. Unlike a random salt, the hash is stable across
    task retries, so no rows are lost or duplicated.
    """
    return xxhash64(spark_partition_id(), *columns)


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task. ``pieces`` maps each key's hash to its salt bucket count.

    Hot keys only affect partitioning, never results.
    ``row_count`` is the estimated number of rows across all keys.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]
    row_count: int = 0

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of the key columns, treating null as a regular key.

        At most four keys per shuffle partition can be hot, which bounds the rows collected to the
        driver. If the estimated task count exceeds the shuffle partition count, it is used instead.
        """
        num_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
            df.sparkSession
        )
        ranked_keys = (
            df.select(xxhash64(*keys).alias("key_hash"))
            .sample(fraction=SAMPLE_FRACTION, seed=0)
            .rollup("key_hash")
            .count()
            .orderBy(desc("count"), asc_nulls_first("key_hash"))
        )
        sample_counts = dict(ranked_keys.take(num_buckets + 1))
        sample_size = sample_counts.get(None, 0)
        row_count = round(sample_size / SAMPLE_FRACTION)
        required_buckets = _SALT_BUCKETS_PER_PARTITION * estimate_task_count(row_count)
        if (
            required_buckets > num_buckets
            and min(sample_counts.values()) * required_buckets > sample_size
        ):
            sample_counts = dict(ranked_keys.take(required_buckets + 1))
        num_buckets = max(num_buckets, required_buckets)
        sample_counts.pop(None, None)
        bucket_counts = {
            key_hash: 2 ** math.ceil(math.log2(count * num_buckets / sample_size))
            for key_hash, count in sample_counts.items()
            if count >= _MIN_SAMPLE_COUNT and count * num_buckets > sample_size
        }
        return cls(tuple(keys), bucket_counts, row_count)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return expr(self._has_hash_in(self.pieces)) if self else lit(False)

    def spread(
        self, df: DataFrame, columns: Sequence[str], part_copies: bool = True
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``columns``."""
        row_hash = salt_hash(columns) if part_copies else xxhash64(*columns)
        return df.withColumn(SALT, pmod(row_hash, self._piece_count()).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key, adding the salt column."""
        return df.withColumn(SALT, explode(sequence(lit(0), self._piece_count() - 1)))

    def _piece_count(self) -> Column:
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[count].append(key_hash)
        cases = [
            f"WHEN {self._has_hash_in(hashes)} THEN {n}"
            for n, hashes in hashes_by_count.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)

    def _has_hash_in(self, hashes: Iterable[int]) -> str:
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return f"xxhash64({columns}) IN ({', '.join(map(str, hashes))})"


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
    profile: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Apply a multi-step per-key transformation, shuffling non-hot keys only once.

    Multi-stage aggregation is safe for hot keys but costs a shuffle per step. Only hot keys incur
    that cost here; the rest are partitioned by key up front and every step reuses the partitioning.
    A task buffers its rows once per step, so the task count scales with the row count.

    Args:
        hot_transform: Alternative for hot keys, if ``transform`` would process a key in one task.
        profile: A DataFrame with the same key distribution as ``df`` that is cheaper to read.
        row_count: Approximate row count of ``df``, if ``profile`` is much smaller.
    """
    hot_keys = HotKeys.measure(df if profile is None else profile, keys)
    non_hot_result = transform(
        _repartition_by_key(
            df.filter(~hot_keys.is_hot()), keys, row_count or hot_keys.row_count
        )
    )
    if not hot_keys:
        return non_hot_result
    return non_hot_result.unionByName(
        (hot_transform or transform)(df.filter(hot_keys.is_hot()))
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    hot_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate to a few rows per key with ``transform_by_key``, also limiting hot key task sizes.

    Hot key rows would otherwise use the session's shuffle partition count regardless of volume.
    Task sizes are session settings, so hot key aggregates are materialized eagerly.
    """

    def aggregate_hot_keys(hot_df: DataFrame) -> DataFrame:
        with limit_task_size(hot_df):
            return materialize((hot_aggregate or aggregate)(hot_df))

    return transform_by_key(df, keys, aggregate, aggregate_hot_keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    spread_by: Sequence[str] | None = None,
    part_copies: bool = True,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` table with few rows per key.

    No broadcast is forced. If the lookup is within the session's threshold, Spark broadcasts it
    and the facts are not shuffled. Otherwise, hot keys are salted across several tasks and only
    their lookup rows are replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: An additional join condition, using column names unique to one side.
        spread_by: Fact columns to salt by, which should vary within a key. Defaults to all.
        part_copies: Whether to include the input partition ID in the salt. This spreads out exact
            duplicates but prevents predicate pushdown of later filters to the fact table scan.
        profile: A DataFrame with the same key distribution as ``facts`` that is cheaper to read.

    Returns:
        The columns of ``facts``, followed by the non-key columns of ``lookup``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return repeated lookup rows")
    join_keys = list(keys)
    profile = facts if profile is None else profile
    if not (profile.isStreaming or can_broadcast(lookup) or can_broadcast(profile)):
        hot_keys = HotKeys.measure(profile, keys)
        if hot_keys:
            facts = hot_keys.spread(facts, spread_by or facts.columns, part_copies)
            lookup = _cast_and_replicate_lookup(facts, lookup, hot_keys)
            join_keys.append(SALT)

    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    on = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        on.append(condition)
    return facts.join(lookup.withColumnsRenamed(key_aliases), on, how).drop(
        SALT, *key_aliases.values()
    )


def lookup_join_by_day(
    facts: DataFrame, lookup: DataFrame, key: str, day_column: str, profile: DataFrame
) -> DataFrame:
    """Left join so that the result can be written partitioned by day without another shuffle.

    Days are grouped into periods. Each period gets partitions in proportion to its row count and
    one lookup replica, distributed across those partitions by key. Hot keys are salted per period.

    Args:
        profile: A cheaper-to-read DataFrame with the keys and at least the days of ``facts``.
    """
    day = coalesce(unix_date(day_column), lit(_NULL_DAY_SENTINEL))
    rows_per_day = dict(profile.groupBy(day).count().collect())
    lookup_count = lookup.count()
    total_rows = sum(rows_per_day.values())
    rows_per_task = total_rows // max(
        estimate_task_count(total_rows),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    period_by_day, period_sizes = _group_days_into_periods(
        rows_per_day, max(rows_per_task, _FACTS_PER_REPLICATED_ROW * lookup_count)
    )
    # These tasks only sort, so they take twice the usual rows and write half as many files.
    task_counts = [
        estimate_task_count((size + lookup_count) / 2) for size in period_sizes
    ]

    period = col("_period")
    first_task = _int_array_literal(accumulate(task_counts, initial=0))[period]
    task_count = _int_array_literal(task_counts)[period]
    task_offset = (
        pmod(_cast_and_hash_key(facts, key), task_count) + col(SALT)
    ) % task_count

    def repartition_by_task(df: DataFrame) -> DataFrame:
        assigned = df.withColumn("_task", (first_task + task_offset).cast("int")).drop(
            "_period", SALT
        )
        return assigned.repartitionById(sum(task_counts), "_task")

    hot_keys = HotKeys.measure(profile, [key])
    period_map = map_from_arrays(
        _int_array_literal(period_by_day), _int_array_literal(period_by_day.values())
    )
    salted_facts = hot_keys.spread(facts, facts.columns).withColumn(
        "_period", zeroifnull(period_map[day])
    )
    replicated_lookup = (
        _cast_and_replicate_lookup(facts, lookup, hot_keys)
        .withColumn("_period", explode(_int_array_literal(range(len(period_sizes)))))
        .filter(col(SALT) < task_count)
    )
    key_aliases = {name: f"_lookup_{name}" for name in (key, "_task")}
    on = [col(name) == col(alias) for name, alias in key_aliases.items()]
    partitioned_lookup = (
        repartition_by_task(replicated_lookup)
        .withColumnsRenamed(key_aliases)
        .hint("merge")
    )
    return (
        repartition_by_task(salted_facts)
        .join(partitioned_lookup, on, "left")
        .drop("_task", *key_aliases.values())
    )


def filter_bloom_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    Uses a fixed-size Bloom filter with one hash function, so a very large key set matches all rows.
    """
    return _apply_bloom_filter(df, keys_df, key, "left_semi")


def exclude_bloom_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows ``filter_bloom_matches`` drops. None has a key in ``keys_df``."""
    return _apply_bloom_filter(df, keys_df, key, "left_anti")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Small inputs can produce many pairs, so skew is measured by the pair count per key. Hot keys
    are salted on both sides, and each combination of left and right buckets is joined as one tile.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left_count = F.count("is_left")
    right_count = count_if(col("is_left").isNull())
    pair_count = left_count.cast("double") * right_count
    num_tiles = (
        least(ceil(pair_count / _PAIRS_PER_TILE), lit(num_partitions))
        * _SALT_BUCKETS_PER_PARTITION
    )
    left_buckets = least(
        ceil(sqrt(try_divide(num_tiles * left_count, right_count))), num_tiles
    )
    hot_keys_df = materialize(
        left.select(*keys, lit(True).alias("is_left"))
        .unionByName(right.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            pair_count.alias("_pairs"),
            num_tiles.alias("_tiles"),
            left_buckets.alias("_left"),
        )
        .filter(col("_pairs") > _PAIRS_PER_TILE)
        .select(*keys, "_left", ceil(col("_tiles") / col("_left")).alias("_right"))
    )
    if hot_keys_df.isEmpty():
        return left.join(right, list(keys)).filter(condition)
    join_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            lookup_join(df, hot_keys_df, keys)
            .fillna(1, [salt_column, replica_column])
            .withColumn(salt_column, pmod(xxhash64(*df.columns), col(salt_column)))
            .withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )
            .repartition(num_partitions, *join_keys)
        )

    left = salt_and_replicate(left, "_left", "_right")
    right = salt_and_replicate(right, "_right", "_left")
    return left.join(right, join_keys).filter(condition).drop("_left", "_right")


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    bucket = pmod(_cast_and_hash_key(df, key), lit(_BLOOM_FILTER_BUCKETS))
    buckets = keys_df.select(bucket.alias("_bucket")).distinct()
    return df.join(broadcast(buckets), bucket == col("_bucket"), how)


def _cast_and_hash_key(df: DataFrame, key: str) -> Column:
    return xxhash64(col(key).try_cast(df.schema[key].dataType))


def _group_days_into_periods(
    rows_per_day: Mapping[int, int], min_rows: int
) -> tuple[dict[int, int], list[int]]:
    """Group consecutive days, returning the day-to-period mapping and each period's row count."""
    period_by_day, period_sizes = {}, [0]
    for day, row_count in sorted(rows_per_day.items()):
        if period_sizes[-1] > min_rows:
            period_sizes.append(0)
        period_by_day[day] = len(period_sizes) - 1
        period_sizes[-1] += row_count
    return period_by_day, period_sizes


def _int_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<int>")


def _repartition_by_key(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, letting AQE coalesce partitions only if one task per core is enough."""
    spark = df.sparkSession
    task_count = estimate_task_count(row_count)
    if task_count < min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(task_count, *keys)


def _cast_and_replicate_lookup(
    facts: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replicate hot lookup rows, casting keys to the fact types because hashes depend on type."""
    cast_keys = {
        f"_typed_{key}": col(key).try_cast(facts.schema[key].dataType)
        for key in hot_keys.keys
    }
    return (
        HotKeys(tuple(cast_keys), hot_keys.pieces)
        .replicate(lookup.withColumns(cast_keys))
        .drop(*cast_keys)
    )
