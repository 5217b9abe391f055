"""Scalability tests: physical plan shapes and the skew-handling code paths for oversized groups."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, desc, median

from fleetgauge.operators import calibration
from fleetgauge.operators.baselines import clipped_baselines
from fleetgauge.operators.calibration import sensor_bias
from fleetgauge.operators.distributions import distribution_shift
from fleetgauge.operators.medians import compute_group_medians
from fleetgauge.operators.ordering import with_row_number
from fleetgauge.operators.serving import get_sensor_history
from fleetgauge.operators.skew import join_lookup
from fleetgauge.plans import get_all_plans
from fleetgauge.schema import CHANNEL_KEY, FEATURE_SCHEMA
from fleetgauge.sources.scratch import materialize, release, shared_folder
from tests.support import assert_rows, get_final_plan, reading, make_valid_readings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_initial_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return valid readings skewed toward one sensor and one location, with tied and long-tailed values."""
    rng = random.Random(0)
    rows = [
        reading(
            rng.choice(["busy"] * 9 + list("abcdefg")),
            rng.randrange(25, 40),
            rng.choice(["Main"] * 6 + ["Annex"]),
            rng.choice(["Noise", "Offset"]),
            round(rng.paretovariate(0.8), 1),
        )
        for _ in range(900)
    ]
    return materialize(
        make_valid_readings(
            spark, rows + [reading("stuck", 30, "Main", value=0.1)] * 200
        )
    )


def test_skew_join_splits_hot_key_against_unmaterialized_aggregate(spark, settings):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS load"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_final_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    with settings(NO_COALESCE_CONF):
        numbered_df = with_row_number(spark.range(1000), [desc("id")], "row_no")
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df, [(1000 - i, i) for i in range(1000)])


def test_medians_of_oversized_groups_are_exact(lopsided, settings):
    expected = lopsided.groupBy(*CHANNEL_KEY).agg(count("*"), median("value"))
    with settings(NO_COALESCE_CONF):
        assert_rows(
            compute_group_medians(lopsided, CHANNEL_KEY, max_group_rows=26), expected
        )


@pytest.mark.parametrize(
    ("operator", "max_group_rows", "options"),
    [
        (clipped_baselines, 100, {"max_passes": 3}),
        (distribution_shift, 100, {}),
        (sensor_bias, 7, {"sweeps": 2}),
    ],
)
def test_oversized_group_path_matches_default_path(
    lopsided, settings, operator, max_group_rows, options
):
    with settings(NO_COALESCE_CONF):
        assert_rows(
            operator(lopsided, max_group_rows=max_group_rows, **options),
            operator(lopsided, **options),
        )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles", "joins"),
    [
        ("clean_readings", 1, 0, 0),
        ("daily_wide", 1, 2, 0),
        ("daily_trends", 1, 2, 0),
        ("report_view", 1, 3, 0),
        ("feature_table", 2, 7, 2),
        ("stuck_values", 1, 2, 0),
        ("peer_deviation", 1, 7, 2),
    ],
)
def test_plans_have_expected_scan_shuffle_and_join_counts(
    spark, small_dir, settings, name, scans, shuffles, joins
):
    with settings(NO_BROADCAST_CONF):
        plan = get_final_plan(get_all_plans()[name](spark, small_dir))
    assert [plan.count(node) for node in ("FileScan", "- Exchange ", "Join")] == [
        scans,
        shuffles,
        joins,
    ]
    assert not re.search("SinglePartition|EvalPython|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, tmp_path):
    plan = get_final_plan(get_all_plans()["sensor_reliability"](spark, small_dir))
    assert "ReadSchema: struct<sensor_id:string,date:string,status:string>" in plan
    features_df = spark.read.schema(FEATURE_SCHEMA).parquet(str(tmp_path))
    assert "EqualTo(sensor_id,s1)" in get_final_plan(
        get_sensor_history(features_df, "s1")
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(1)).inputFiles()
    )


def test_median_polish_shuffles_once_per_sweep_and_releases_intermediates(
    spark, lopsided, settings, monkeypatch
):
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    plans = []
    existing_paths = set(scratch_dir.iterdir())

    def count_shuffles(node):
        children = node.children()
        return (node.nodeName() == "Exchange") + sum(
            count_shuffles(children.apply(i)) for i in range(children.size())
        )

    monkeypatch.setattr(
        calibration,
        "materialize",
        lambda df: plans.append(get_initial_plan(df)) or materialize(df),
    )
    with settings(NO_BROADCAST_CONF):
        biases = sensor_bias(lopsided, sweeps=3)
    assert [count_shuffles(plan) for plan in plans[1:]] == [1, 1, 1, 0]
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert_rows(sensor_bias(lopsided, sweeps=3, max_broadcast_levels=0), biases)


def test_median_polish_shuffles_once_per_sweep_above_broadcast_limit(
    spark, lopsided, settings, monkeypatch
):
    expected = sensor_bias(lopsided, sweeps=3)
    plans = []
    assert_rows(
        sensor_bias(
            lopsided, sweeps=3, max_broadcast_levels=0, max_broadcast_sensors=0
        ),
        expected,
    )
    assert_rows(
        sensor_bias(lopsided, sweeps=3, max_broadcast_levels=0, max_group_rows=7),
        expected,
    )

    def count_shuffles(node):
        children = node.children()
        return (node.nodeName() == "Exchange") + sum(
            count_shuffles(children.apply(i)) for i in range(children.size())
        )

    monkeypatch.setattr(
        calibration,
        "materialize",
        lambda df: plans.append(get_initial_plan(df)) or materialize(df),
    )
    with settings(NO_BROADCAST_CONF):
        assert_rows(sensor_bias(lopsided, sweeps=3, max_broadcast_levels=0), expected)
    assert [count_shuffles(plan) for plan in plans[1:]] == [1, 1, 1, 0]


def test_release_only_deletes_dataframes_returned_by_materialize(spark):
    materialized_df = materialize(spark.range(3))
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    release(spark.read.parquet(str(table_dir)), materialized_df.filter("id > 0"), None)
    assert table_dir.exists()
    release(materialized_df)
    assert not table_dir.exists()


def test_plans_do_not_leak_catalog_tables(spark, empty_dir):
    assert get_all_plans()["append_load"](spark, empty_dir).collect() == []
    assert spark.sql("SHOW TABLES LIKE 'fleetgauge*'").collect() == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
