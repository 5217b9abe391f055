"""Merge-on-read Parquet tables whose upserts and deletes write only the changed rows."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetgauge.functions.columns import all_of
from fleetgauge.operators.skew import join_lookup
from fleetgauge.sources.filesystem import exists, read_text, write_text
from fleetgauge.sources.partitioned import (
    Partitioning,
    estimate_bucket_count,
    by_hash_of,
)

_EMPTY_MANIFEST = {"commit": 0, "version": 0, "buckets": 1, "segments": []}
# Broadcast up to this many keys. Spark cannot estimate the key count and would otherwise shuffle the stored rows.
_MAX_BROADCAST_KEYS = 1_000_000


class KeyedTable:
    """A log-structured table in which a key's rows in a newer segment supersede those in all older segments.

    Each change is written once as a new segment and is committed when the manifest lists it, so an interrupted
    write leaves the table unchanged. Above `max_segments`, the newest segments of similar size are compacted.
    A compacted segment's directory is reused two commits later, which bounds storage use. Concurrent writers
    are not supported.

    The base (oldest) segment holds most rows and is partitioned by `layout`: either a `Partitioning` or the name
    of a column to hash. For a column name, the bucket count scales with data size and is stored in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        layout: Partitioning | str,
        max_segments: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.layout = layout
        self.max_segments = max_segments

    @property
    def version(self) -> int:
        """The last `version` passed to `put`, committed atomically with its rows. Reset to 0 by `replace`."""
        return self._manifests()[-1]["version"]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions that the rows of `near` map to."""
        manifest = self._manifests()[-1]
        return self._newest(manifest, 0, near).filter("NOT removed").drop("removed")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching any row of `keys`, whose columns must determine the partition."""
        manifest = self._manifests()[-1]
        if not manifest["segments"]:
            return self.read()
        df = (
            self._newest(manifest, 0, keys, narrow=True)
            .filter("NOT removed")
            .drop("removed")
        )
        return (
            df
            if keys.columns == self._hashed_key()
            else join_lookup(df, keys.distinct(), keys.columns, "semi")
        )

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the table. Pass `buckets` to skip the shuffle if `df` is already bucketed by the hash column."""
        self._commit(
            df.withColumn("removed", lit(False)), keep=0, version=0, buckets=buckets
        )

    def clear(self) -> None:
        """Truncate the table by publishing an empty manifest."""
        self._publish(_EMPTY_MANIFEST)

    def put(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `df`, replacing all stored rows for its keys. Existing rows for keys in `cleared` are deleted."""
        changes = df.withColumn("removed", lit(False))
        if cleared is not None:
            changes = changes.unionByName(
                cleared.withColumn("removed", lit(True)), allowMissingColumns=True
            )
        self._add(changes, version)

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the diff. Both must be unique by key."""
        row = struct(*self.schema.names)
        join_condition = all_of(f"old.{name} <=> new.{name}" for name in self.key)
        joined = old_df.select(row.alias("old")).join(
            new_df.select(row.alias("new")), expr(join_condition), "full"
        )
        changes = joined.filter("NOT old <=> new").selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS removed"
        )
        self._add(changes.select("row.*", "removed"), None)

    def compact(self, start: int = 0) -> None:
        """Merge the segments from index `start` onward (all by default) into one, preserving the table's contents."""
        merged = self._newest(self._manifests()[-1], start)
        self._commit(merged if start else merged.filter("NOT removed"), keep=start)

    def _add(self, changes: DataFrame, version: int | None) -> None:
        self._commit(changes, keep=None, version=version)
        row_counts = [segment["rows"] for segment in self._manifests()[-1]["segments"]]
        if len(row_counts) > self.max_segments:
            # Limit write amplification: include a segment only if it is no larger than all newer ones combined.
            start = len(row_counts) - 2
            while start and row_counts[start - 1] <= sum(row_counts[start:]):
                start -= 1
            self.compact(start)

    def _commit(
        self,
        df: DataFrame,
        keep: int | None,
        version: int | None = None,
        buckets: int | None = None,
    ) -> None:
        """Write a segment and publish a manifest listing it after the oldest `keep` segments (all if None)."""
        manifests = self._manifests()
        used_slots = {
            segment["slot"]
            for manifest in manifests
            for segment in manifest["segments"]
        }
        slot = next(candidate for candidate in count() if candidate not in used_slots)
        manifest = manifests[-1] | ({} if version is None else {"version": version})
        retained = manifest["segments"][:keep]
        part_cols = []
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._stored_schema())
        )
        if not retained:
            manifest["buckets"], part_cols = buckets or estimate_bucket_count(df), [
                "part"
            ]
            df = df.withColumn("part", expr(self._partitioning(manifest).expression))
            df = df if buckets else df.hint("rebalance", "part")
        observation = Observation()
        metrics = [
            F.count("*").alias("rows"),
            *([_approx_distinct_count(self.key).alias("keys")] if retained else []),
        ]
        observed_df = df.observe(observation, *metrics)
        observed_df.write.option("partitionOverwriteMode", "static").parquet(
            self._folder(slot), "overwrite", part_cols
        )
        new_segments = (
            [{"slot": slot, **observation.get}] if observation.get["rows"] else []
        )
        self._publish(manifest | {"segments": retained + new_segments})

    def _publish(self, manifest: dict) -> None:
        commit_id = self._manifests()[-1]["commit"] + 1
        write_text(
            self.spark,
            self._manifest_path(commit_id % 2),
            json.dumps(manifest | {"commit": commit_id}),
        )

    def _manifests(self) -> list[dict]:
        """Return manifests in commit order. Two files alternate, so a torn write cannot corrupt the current one."""
        manifests = [_EMPTY_MANIFEST]
        for index in (0, 1):
            try:
                manifests.append(
                    json.loads(read_text(self.spark, self._manifest_path(index)))
                )
            except json.JSONDecodeError:
                continue
        return sorted(manifests, key=lambda manifest: manifest["commit"])

    def _newest(
        self,
        manifest: dict,
        start: int,
        near: DataFrame | None = None,
        narrow: bool = False,
    ) -> DataFrame:
        """Return each key's latest rows or tombstone across the segments from index `start` onward.

        If `narrow` is set, rows are first filtered by a semi join with `near` on `_hashed_key`.
        """
        partition_expr, partitions, lookup_keys = (
            self._partitioning(manifest).expression,
            None,
            None,
        )
        if near is not None and manifest["segments"]:
            # Cast to the table schema because hash values depend on the input type.
            casts = {
                f.name: col(f.name).cast(f.dataType)
                for f in self.schema
                if f.name in near.columns
            }
            hash_cols = self._hashed_key() if narrow else []
            by_partition = near.withColumns(casts).groupBy(expr(partition_expr))
            counts = dict(
                by_partition.agg(
                    _approx_distinct_count(hash_cols) if hash_cols else F.count("*")
                ).collect()
            )
            partitions = list(counts)
            if hash_cols:
                lookup_keys = _broadcast_if_small(
                    near.select(hash_cols).distinct(), sum(counts.values())
                )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if lookup_keys is None
                else join_lookup(df, lookup_keys, lookup_keys.columns, "semi")
            )

        partition_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        base_dfs, delta_dfs = [], []
        for index, segment in list(enumerate(manifest["segments"]))[start:]:
            if index:
                df = self._load(self._folder(segment["slot"])).withColumn(
                    "age", lit(index)
                )
                delta_dfs.append(
                    df
                    if partitions is None
                    else df.filter(expr(partition_expr).isin(partitions))
                )
            elif exists(
                self.spark,
                path_glob := f"{self._folder(segment['slot'])}/part={partition_glob}",
            ):
                base_dfs.append(filter_by_keys(self._load(path_glob)))
        if not delta_dfs:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._stored_schema()
            )
            return (
                base_dfs[0]
                if base_dfs
                else self.spark.range(0).filter("false").select(*null_cols)
            )
        changes = filter_by_keys(reduce(DataFrame.union, delta_dfs))
        key_count = sum(
            segment.get("keys", segment["rows"])
            for segment in manifest["segments"][max(start, 1) :]
        )
        latest_by_key = _broadcast_if_small(
            changes.groupBy(self.key).agg(F.max("age").alias("age")), key_count
        )
        latest_changes = (
            join_lookup(changes, latest_by_key, [*self.key, "age"], "semi")
            if delta_dfs[1:]
            else changes
        )
        unchanged_dfs = [
            join_lookup(df, latest_by_key, self.key, "anti") for df in base_dfs
        ]
        return reduce(DataFrame.union, [*unchanged_dfs, latest_changes.drop("age")])

    def _hashed_key(self) -> list[str]:
        """Return the hash partitioning column in a list, or an empty list if it is not part of the key."""
        return [name for name in self.key if name == self.layout]

    def _partitioning(self, manifest: dict) -> Partitioning:
        return (
            by_hash_of(self.layout, manifest["buckets"])
            if isinstance(self.layout, str)
            else self.layout
        )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("removed", BooleanType())])

    def _load(self, path_glob: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(path_glob)

    def _folder(self, slot: int) -> str:
        return f"{self.path}/segment-{slot}"

    def _manifest_path(self, index: int) -> str:
        return f"{self.path}/_manifest-{index}.json"


def _approx_distinct_count(columns: Sequence[str]) -> Column:
    """Return an approximate distinct count over the columns, including nulls."""
    return approx_count_distinct(xxhash64(*columns))


def _broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    return broadcast(keys) if key_count <= _MAX_BROADCAST_KEYS else keys
