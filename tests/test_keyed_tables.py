"""Keyed tables that store upserts as segments, and published tables bucketed by sensor."""

import random

import pytest
from pyspark.sql.functions import expr

from fleetgauge.operators import serving
from fleetgauge.operators.deliveries import conform
from fleetgauge.schema import FEATURE_SCHEMA
from fleetgauge.sources import partitioned
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.sources.targets import CatalogTable
from tests.support import assert_rows, get_final_plan, rows_written, table

PAIR_SCHEMA = "name string, amount int"


def keyed(spark, path, **options):
    return KeyedTable(spark, str(path), PAIR_SCHEMA, ["name"], "name", **options)


def test_upserts_and_segment_merges_are_correct_without_rewriting_large_segment(
    spark, tmp_path
):
    rng = random.Random(0)
    keyed_table = keyed(spark, tmp_path, max_segments=3)
    expected = {name: [0] for name in [None, *map(str, range(500))]}
    keyed_table.replace(table(spark, [(name, 0) for name in expected], PAIR_SCHEMA))
    with rows_written(tmp_path) as written_counts:
        for version in range(1, 9):
            updated_key, deleted_key = rng.sample([None, "1", "2", "new"], 2)
            rows = table(
                spark, [(updated_key, version), (updated_key, -version)], PAIR_SCHEMA
            )
            keyed_table.put(
                rows,
                table(spark, [(updated_key,), (deleted_key,)], "name string"),
                version,
            )
            expected |= {updated_key: [version, -version], deleted_key: []}
    assert sum(written_counts) < 100 and len(list(tmp_path.glob("segment-*"))) <= 6
    rows = [(name, amount) for name, amounts in expected.items() for amount in amounts]
    assert_rows(keyed_table.read(), rows)
    keys_df = table(
        spark, [("7",), ("7",), (updated_key,), (deleted_key,)], "name string"
    )
    assert_rows(
        keyed_table.rows_of(keys_df), [("7", 0), (updated_key, 8), (updated_key, -8)]
    )
    keyed_table.compact()
    assert_rows(keyed_table.read(), rows)
    assert keyed_table.version == 8 and "Join" not in get_final_plan(keyed_table.read())


def test_truncated_manifest_falls_back_to_previous_commit(spark, tmp_path):
    keyed_table = keyed(spark, tmp_path)
    for amount in (1, 2):
        keyed_table.put(table(spark, [("a", amount)], PAIR_SCHEMA))
    # Truncate the manifest to simulate a crash mid-write.
    (tmp_path / "_manifest-0.json").write_text('{"commit": 2, "vers')
    assert_rows(keyed_table.read(), [("a", 1)])
    keyed_table.put(table(spark, [("b", 3)], PAIR_SCHEMA))
    assert_rows(keyed_table.read(), [("a", 1), ("b", 3)])


def test_bucket_count_scales_with_table_size_and_is_persisted(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "_BYTES_PER_BUCKET", 800)
        keyed(spark, tmp_path).replace(
            spark.range(1100).selectExpr("id AS name", "1 AS amount")
        )
    assert len(list(tmp_path.glob("segment-0/part=*"))) == 11
    pruned_df = keyed(spark, tmp_path).read(near=table(spark, [("7",)], "name string"))
    assert len(pruned_df.inputFiles()) == 1 and ("7", 1) in pruned_df.collect()


@pytest.mark.parametrize(
    "forgotten", [False, True], ids=["same session", "catalog forgot"]
)
def test_sensor_lookup_prunes_buckets_and_full_read_avoids_shuffle(
    spark, tmp_path, forgotten
):
    days = spark.range(400).select(
        expr("id % 100 AS sensor_id"), expr("DATE '2024-01-01' + int(id) AS ts_date")
    )
    target = CatalogTable(f"bucketed_{forgotten}", str(tmp_path), buckets=8)
    target.write(conform(days.filter("id < 200"), FEATURE_SCHEMA))
    if forgotten:
        spark.sql(f"DROP TABLE {target.name}")
    CatalogTable(target.name, target.path).write(
        conform(days.filter("id >= 200"), FEATURE_SCHEMA), "append"
    )
    published_df = target.read(spark)
    assert "Exchange" not in get_final_plan(serving.get_sensor_histories(published_df))

    sensor_files = {
        row[0]
        for row in published_df.filter("sensor_id = '7'")
        .select("_metadata.file_name")
        .collect()
    }
    other_files = [
        file for file in tmp_path.glob("*.parquet") if file.name not in sensor_files
    ]
    # Corrupt the other buckets' files so the lookup fails if it opens any of them.
    for file in other_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert (len(sensor_files), len(other_files)) == (2, 14)
    assert serving.get_sensor_history(published_df, "7").count() == 4
    assert serving.summarize_sensors(published_df, "7").first().days_of_data == 4


def test_small_key_sets_are_broadcast_and_match_sort_merge_join(
    spark, tmp_path, settings, monkeypatch
):
    keyed_table = keyed(spark, tmp_path)
    keyed_table.replace(
        table(spark, [("a", 0), ("b", 0), ("c", 0), (None, 0)], PAIR_SCHEMA)
    )
    for updates in ([("a", 1), (None, 1)], [("a", 2), ("a", 3)]):
        keyed_table.put(table(spark, updates, PAIR_SCHEMA))
    keys_df = table(spark, [("b",), (None,), ("unknown",)], "name string")
    for max_broadcast_keys, expect_shuffle in ((3, False), (0, True)):
        monkeypatch.setattr(
            "fleetgauge.sources.keyed._MAX_BROADCAST_KEYS", max_broadcast_keys
        )
        with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
            full_df, matched_df = keyed_table.read(), keyed_table.rows_of(keys_df)
            assert [
                "SortMergeJoin" in get_final_plan(df) for df in (full_df, matched_df)
            ] == [expect_shuffle] * 2
        assert_rows(full_df, [("a", 2), ("a", 3), ("b", 0), ("c", 0), (None, 1)])
        assert_rows(matched_df, [("b", 0), (None, 1)])


def test_prebucketed_input_keeps_its_partitioning(spark, tmp_path):
    keyed_table = keyed(spark, tmp_path)
    keyed_table.replace(
        table(spark, [(str(name), 1) for name in range(100)], PAIR_SCHEMA).repartition(
            7, "name"
        ),
        buckets=7,
    )
    assert len(list(tmp_path.glob("segment-0/part=*/*.parquet"))) == 7
    assert_rows(keyed_table.rows_of(table(spark, [("7",)], "name string")), [("7", 1)])
