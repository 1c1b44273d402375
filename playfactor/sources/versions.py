"""Versioned outputs with atomic commits, which stay readable if a write is interrupted.

Each version is written to its own numbered folder, followed by an empty commit marker. Readers see
only folders with a marker. Only one writer at a time is supported.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, to_json
from pyspark.sql.types import StructType

from playfactor.functions.randomness import hash_bucket
from playfactor.operators.ranking import first_per_group
from playfactor.runtime import (
    Limit,
    get_parallelism,
    count_partitions_needed,
    create_small_df,
    checkpoint_with_metrics,
)
from playfactor.sources import files

_COMMIT_MARKER = "_COMMITTED"

# A table's data folders, oldest first, by bucket (or by compaction level if it has no keys).
_Layers = dict[int, list[str]]


class NumberedFolders:
    """Tracks the version folders committed before this instance was created, or through it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        markers = files.glob_paths(spark, f"{folder}/[0-9]*/{_COMMIT_MARKER}")
        self._numbers = sorted(int(marker.split("/")[-2]) for marker in markers)

    def path(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self.folder}/{version:08d}"

    def commit(self, version: int) -> None:
        """Write the commit marker that makes a version visible to readers."""
        files.write_text_file(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}")
        self._numbers.append(version)

    def committed(self, max_version: int | None = None) -> list[int]:
        """Return the committed versions in ascending order."""
        return [
            version
            for version in self._numbers
            if max_version is None or version <= max_version
        ]

    @contextmanager
    def next_step(self) -> Iterator[str]:
        """Yield an unused version folder and commit it unless the block raises an error."""
        existing_paths = files.glob_paths(self.spark, f"{self.folder}/[0-9]*")
        version = (
            max((int(path.rpartition("/")[2]) for path in existing_paths), default=-1)
            + 1
        )
        yield self.path(version)
        self.commit(version)

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        if not self._numbers:
            raise FileNotFoundError(f"nothing has been committed in {self.folder}")
        return self.path(self._numbers[-1])

    def claim(self, lineage: Mapping[str, str | None]) -> None:
        """Record the settings and inputs, or raise if existing versions used different ones.

        None marks a missing input. Committed versions no longer need it, so it is not a mismatch.
        """
        lineage_path = f"{self.folder}/_recipe.json"
        if not self._numbers:
            files.write_text_file(self.spark, lineage_path, json.dumps(lineage))
        recorded = json.loads(files.read_text_file(self.spark, lineage_path) or "{}")
        for name, value in lineage.items():
            if value is not None and value != recorded.get(name):
                raise ValueError(
                    f"{self.folder} was made with other {name}; use a new folder"
                )


class VersionedTable:
    """A Parquet table with idempotent writes: each numbered batch is applied at most once.

    With ``keys``, rows are upserted, hash-bucketed by the first key and sorted. A version stores
    only its own rows. A bucket touched by more than ``compact_after`` versions is compacted into a
    snapshot so readers need not merge them. A batch's cost therefore depends on the buckets it
    touches. A batch that updates most of their rows can :meth:`rewrite` them instead.

    Without keys, rows are appended. Every ``compact_after`` versions are compacted into a snapshot,
    as are that many snapshots of one level. Nothing is deleted, so earlier versions stay readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.compact_after = compact_after
        self.keys = list(keys)
        self.schema = StructType.fromDDL(f"{schema}, version bigint")
        self.changes = NumberedFolders(spark, f"{folder}/changes")
        self.buckets = (
            self._index(None)["buckets"] or buckets or Limit.TABLE_BUCKETS.within(spark)
        )

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max(self.changes.committed(), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether the table has reached this version."""
        return version < self.next_version()

    def spread(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition rows by a ``shard`` hashed from the first key. Each shard maps to one bucket.

        The result can be grouped by shard and other columns, then written, without another shuffle.
        Only small shards share a task.
        """
        n_blocks = max(
            count_partitions_needed(n_rows, Limit.BLOCK_ROWS.of(df)),
            get_parallelism(df),
        )
        shards_per_bucket = count_partitions_needed(n_blocks, self.buckets)
        max_tasks = max(
            count_partitions_needed(n_rows, Limit.GROUP_ROWS.of(df)), n_blocks
        )
        n_tasks = min(self.buckets * shards_per_bucket, max_tasks)
        return df.withColumn("shard", self._bucket(shards_per_bucket)).repartitionById(
            n_tasks, "shard"
        )

    def write(self, df: DataFrame, version: int, is_spread: bool = False) -> None:
        """Commit rows, unique by key, as a version, unless the table has already reached it.

        Set ``is_spread`` to skip the shuffle if ``df`` is already partitioned by :meth:`spread`.
        """
        if self.has(version):
            return
        typed_df = self._typed(df.withColumn("version", lit(version)))
        if self.keys:
            layers = self._add_layer(typed_df, version, is_spread)
        else:
            layers = self._append(typed_df, version)
        self._commit(layers, version)

    def rewrite(self, df: DataFrame, version: int) -> None:
        """Like :meth:`write`, but replace the affected buckets so readers have nothing to merge.

        Rows must be partitioned by :meth:`spread` and carry the ``version`` that last changed them.
        """
        if self.has(version):
            return
        new_layers = self._write_buckets(
            self._typed(df), f"changes/{version:08d}", is_spread=True
        )
        self._commit(dict(self._index(None)["layers"]) | new_layers, version)

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of an earlier version.

        ``among`` must contain the first key column and may contain others. The result is filtered
        to its values before any shuffle, and buckets that cannot match are pruned.
        """
        return self.read_versioned(as_of, among).drop("version")

    def read_versioned(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``version`` that last wrote each row."""
        return self._merged(*self._touched(as_of, among))

    def read_for_update(self, among: DataFrame) -> tuple[DataFrame, bool]:
        """Like :meth:`read_versioned`, but keep superseded rows, for callers that aggregate anyway.

        If at least half the rows in the affected buckets match, return all their rows and True:
        a :meth:`rewrite` then costs less than merging one more layer on every later read.
        """
        layers, key_filter = self._touched(None, among)
        paths = [
            f"{self.folder}/{subdir}"
            for subdirs in layers.values()
            for subdir in subdirs
        ]
        df = self._scan(paths)
        if not paths:
            return df, False
        match_counts = (
            df.groupBy(key_filter.columns)
            .count()
            .join(key_filter, key_filter.columns, "left_semi")
        )
        if 2 * (match_counts.agg(F.sum("count")).first()[0] or 0) >= df.count():
            return df, True
        return self._scan(paths, key_filter), False

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a version."""
        df = self._scan([self.changes.path(version)])
        return df.where(col("version") == version).drop("version")

    def expired(self, keep_versions: int) -> list[str]:
        """List folders unused by the last ``keep_versions`` versions, for the caller to delete."""
        versions = self.changes.committed()
        old_versions = versions[:-keep_versions]
        retained_versions = versions[-keep_versions:]
        layers = (
            subdir
            for v in retained_versions
            for _, subdirs in self._index(v)["layers"]
            for subdir in subdirs
        )
        referenced = {subdir.partition("/bucket=")[0] for subdir in layers}
        unused = {
            f"{kind}/{v:08d}" for kind in ("changes", "snapshots") for v in old_versions
        } - referenced
        paths = (f"{self.folder}/{subdir}" for subdir in sorted(unused))
        return [path for path in paths if files.exists(self.spark, path)]

    def _index(self, as_of: int | None) -> dict:
        if not (versions := self.changes.committed(as_of)):
            return {"buckets": None, "layers": []}
        index_path = f"{self.changes.path(versions[-1])}/_index.json"
        return json.loads(files.read_text_file(self.spark, index_path))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _commit(self, layers: _Layers, version: int) -> None:
        index = {"buckets": self.buckets, "layers": [*layers.items()]}
        files.write_text_file(
            self.spark, f"{self.changes.path(version)}/_index.json", json.dumps(index)
        )
        self.changes.commit(version)

    def _bucket(self, shards_per_bucket: int = 1) -> Column:
        key_field = self.schema[self.keys[0]]
        return hash_bucket(
            self.buckets * shards_per_bucket,
            col(key_field.name).cast(key_field.dataType),
        )

    def _add_layer(self, df: DataFrame, version: int, is_spread: bool) -> _Layers:
        layers = dict(self._index(None)["layers"])
        for bucket, new_subdirs in self._write_buckets(
            df, f"changes/{version:08d}", is_spread
        ).items():
            layers[bucket] = layers.get(bucket, []) + new_subdirs
        to_compact = {
            bucket: subdirs
            for bucket, subdirs in layers.items()
            if len(subdirs) > self.compact_after
        }
        if to_compact:
            layers |= self._write_buckets(
                self._merged(to_compact), f"snapshots/{version:08d}"
            )
        return layers

    def _append(self, df: DataFrame, version: int) -> _Layers:
        layers = dict(self._index(None)["layers"])
        subdir = f"changes/{version:08d}"
        to_compact = {}
        files.write_table(df, f"{self.folder}/{subdir}")
        while len(layers.get(len(to_compact), [])) >= max(1, self.compact_after - 1):
            to_compact[len(to_compact)] = layers.pop(len(to_compact))
        if to_compact:
            merged = self._merged(to_compact | {len(to_compact): [subdir]})
            subdir = f"snapshots/{version:08d}"
            files.write_table(merged, f"{self.folder}/{subdir}")
        return layers | {len(to_compact): [*layers.get(len(to_compact), []), subdir]}

    def _write_buckets(
        self, df: DataFrame, subdir: str, is_spread: bool = False
    ) -> _Layers:
        bucketed = df.withColumn("bucket", self._bucket())
        if not is_spread:
            bucketed = bucketed.hint("rebalance", "bucket")
        path = f"{self.folder}/{subdir}"
        files.write_table(
            bucketed.sortWithinPartitions("bucket", *self.keys), path, ["bucket"]
        )
        bucket_ids = (
            bucket_path.split("=")[-1]
            for bucket_path in files.glob_paths(self.spark, f"{path}/bucket=*")
        )
        return {int(bucket): [f"{subdir}/bucket={bucket}"] for bucket in bucket_ids}

    def _touched(
        self, as_of: int | None, among: DataFrame | None
    ) -> tuple[_Layers, DataFrame | None]:
        """Return the layers of the buckets ``among`` hashes to, and its distinct keys for a join."""
        layers, key_filter = dict(self._index(as_of)["layers"]), None
        if layers and among is not None:
            lookup_keys = checkpoint_with_metrics(
                among.distinct(), touched=to_json(collect_set(self._bucket()))
            )
            bucket_ids = json.loads(lookup_keys.measures["touched"])
            key_filter = lookup_keys.for_join()
            layers = {
                bucket: layers[bucket] for bucket in bucket_ids if bucket in layers
            }
        return layers, key_filter

    def _merged(
        self, layers: _Layers, key_filter: DataFrame | None = None
    ) -> DataFrame:
        def scan_layers(layer_slice: slice) -> DataFrame:
            paths = [
                f"{self.folder}/{subdir}"
                for subdirs in layers.values()
                for subdir in subdirs[layer_slice]
            ]
            return self._scan(paths, key_filter)

        max_layers = max(map(len, layers.values()), default=0)
        if max_layers < 2 or not self.keys:
            return scan_layers(slice(None))
        # A bucket's base layer is usually by far the largest, so it is only anti-joined, not ranked.
        base = scan_layers(slice(1))
        updates = scan_layers(slice(1, None))
        unchanged = base.join(updates.select(self.keys), self.keys, "left_anti")
        if max_layers > 2:
            updates = first_per_group(updates, self.keys, [desc("version")])
        return updates.unionByName(unchanged)

    def _scan(self, paths: list[str], key_filter: DataFrame | None = None) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if key_filter is None:
            return df
        return df.join(key_filter, key_filter.columns, "left_semi").select(
            self.schema.names
        )
