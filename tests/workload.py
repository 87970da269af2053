"""Synthetic workload generators and helpers for collecting Spark stage metrics."""

import uuid
from contextlib import contextmanager

EVENT_COUNT = 24_000


def generate_events(spark):
    """Generate synthetic events for 600 users and 200 products over twelve days."""
    return spark.range(EVENT_COUNT, numPartitions=4).selectExpr(
        "id AS event_id",
        "pmod(xxhash64(id, 1), 600) AS user_id",
        "if(id % 50 = 0, 'purchase', 'view') AS event_type",
        "pmod(xxhash64(id, 2), 200) AS product_id",
        "double(id % 7) AS amount",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id * 43) AS event_time",
    )


def generate_catalog(spark):
    """Generate the catalog of products referenced by ``generate_events``."""
    return spark.range(200, numPartitions=1).selectExpr(
        "id AS product_id",
        "string(id) AS name",
        "string(id % 3) AS category",
        "1d AS price",
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for every stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict stages from the status store, starting with skipped ones.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    attempts = map(jvm_sc.statusStore().lastStageAttempt, retained_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]


def peak_avg_rows_per_task(stages):
    """Return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages
    )


def count_shuffled_rows(stages):
    """Return the total number of shuffle records written across all stages."""
    return sum(stage.shuffleWriteRecords() for stage in stages)
