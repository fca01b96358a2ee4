"""Test how many times each job scans and shuffles the sales lines without broadcast joins."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager

import pytest

from smeltery.jobs.registry import JOBS
from smeltery.operators.skew import DEFAULT_MIN_COPIES, MIN_COPIES_SETTING
from smeltery.session import settings
from smeltery.sources.feeds import SALES
from tests.support import generated_source_dir, layer_row_counts

RECORDS_READ_METRIC = "internal.metrics.input.recordsRead"
SHUFFLE_RECORDS_METRIC = "internal.metrics.shuffle.write.recordsWritten"


@contextmanager
def logged_stages(spark, folder):
    """Capture metrics for each stage run in the block, using an event log in ``folder``.

    The yielded list is populated when the block exits.
    """
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    stages = []
    conf = spark_context.getConf()
    for setting in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(setting, "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = spark_context.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield stages
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events") as event_log:
        for line in event_log:
            if line.startswith('{"Event":"SparkListenerStageCompleted"'):
                metrics = json.loads(line)["Stage Info"]["Accumulables"]
                stages.append(
                    Counter({metric.get("Name"): metric["Value"] for metric in metrics})
                )


@pytest.mark.parametrize(
    ("job", "reads", "shuffles"),
    [
        ("silver_quality_suite", 2, 0),
        ("fact_sales", 3, 2),
        ("gold_quality_gate", 5, 2),
        ("fact_sales_conformed", 8, 2),
        # One shuffle comes from writing the job's input CSV files.
        ("warehouse_end_to_end", 14, 5),
        # One shuffle per dimension and one for all four rollup levels. Each samples its key first.
        ("sales_category_rollup", 4, 3),
        # Surrogate key lookups take two shuffles. The stored fact table is read once per key and
        # once in full.
        ("warehouse_consolidation", 5, 2),
    ],
)
def test_job_stays_within_read_and_shuffle_budget(
    as_if_large, tmp_path, job, reads, shuffles
):
    source_dir = generated_source_dir("sf0.01")
    default_fan_out_conf = {MIN_COPIES_SETTING: str(DEFAULT_MIN_COPIES)}
    sales_row_count = layer_row_counts(
        source_dir, landed=job == "warehouse_end_to_end"
    )["silver"][SALES.name]
    with settings(as_if_large, default_fan_out_conf), logged_stages(
        as_if_large, tmp_path
    ) as stages:
        JOBS[job](as_if_large, source_dir).write.format("noop").mode("overwrite").save()
    passes = {
        name: sum(stage[name] // sales_row_count for stage in stages)
        for name in (RECORDS_READ_METRIC, SHUFFLE_RECORDS_METRIC)
    }
    assert (
        0 < passes[RECORDS_READ_METRIC] <= reads
        and passes[SHUFFLE_RECORDS_METRIC] <= shuffles
    ), passes
