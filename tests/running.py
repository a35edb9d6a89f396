"""Test helpers for overriding Spark config, running jobs concurrently and collecting metrics."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import functions as F

from coverdesk.operators.joins import BROADCAST_BYTES_CONF

# Disable broadcasting so that every join runs as it would with two large inputs.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONF: "0",
}


@contextmanager
def changed_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_checks_concurrently(request, check):
    """Submit `check` for the `name` parameter of each selected test in the fixture's scope.

    Checks run concurrently because a job on tiny tables leaves most cores idle. Yields futures
    keyed by name, from which each test gets its result.
    """
    tests = [test for test in request.session.items if request.node in test.listchain()]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def get_largest_task_share(df):
    """Return the fraction of the DataFrame's rows in its largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Run `action` and return the metrics for each stage of the Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def count_shuffled_rows(spark, action):
    """Run `action` and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_input_rows(spark, action):
    """Run `action` and return the number of rows its Spark jobs read from storage."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
