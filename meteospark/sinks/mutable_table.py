"""Atomic upserts and deletes on Parquet tables, safe to interrupt and retry."""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from meteospark import files
from meteospark.sinks.partitioned import PartitionedTable, by_expression

_COPY_COLUMN = "copy"


@dataclass(frozen=True)
class _Manifest:
    """Table metadata, including (partition, active copy) pairs and the last committed streaming batch ID."""

    schema: str
    partitioned_by: str
    version: int = 0
    copies: list[tuple[int, int]] = field(default_factory=list)
    batch_id: int = -1


class MutableTable(PartitionedTable):
    """A copy-on-write Parquet table in which an update rewrites only the affected partitions, in a single write.

    Each partition has two directories. An update is written to the inactive one and committed atomically across
    partitions by publishing a small manifest. A failure before the commit leaves the table unchanged, and a
    reader is unaffected by the next update. Read the table through this class or ``read_current``.
    """

    def partitions(self) -> list[int]:
        """Return the non-empty partitions."""
        return [partition for partition, _ in self._manifest().copies]

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return the committed rows, or an empty DataFrame before the first write."""
        copies = dict(self._manifest().copies)
        selected = (
            copies.keys() if partitions is None else copies.keys() & set(partitions)
        )
        return self._scan(
            [
                f"{self._folder(partition)}/{_COPY_COLUMN}={copies[partition]}"
                for partition in sorted(selected)
            ]
        )

    def overwrite(self, df: DataFrame, partitions: Sequence[int] | None = None) -> None:
        """Overwrite the given partitions with ``df``. All rows must belong to those partitions."""
        self.update(partitions, lambda existing_df: df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self.replace(df.select(*keys), df)

    def replace(
        self, delete_keys: DataFrame, df: DataFrame, is_clustered: bool = False
    ) -> None:
        """Delete existing rows that match a row of ``delete_keys`` on all its columns, then insert ``df``.

        Every new row must match a row of ``delete_keys``. See ``update`` for ``is_clustered``.
        """

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            retained_df = self._with_folder(existing_df).join(
                delete_keys, delete_keys.columns, "left_anti"
            )
            return retained_df.select(self.columns).union(self._as_declared(df))

        self.update(
            self.partitions_of(delete_keys) if self.partitions() else None,
            delete_and_insert,
            is_clustered,
        )

    def update(
        self,
        partitions: Sequence[int] | None,
        transform: Callable[[DataFrame], DataFrame],
        is_clustered: bool = False,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        Set ``is_clustered`` to skip a shuffle when each task of the result holds only a few table partitions. Pass
        ``batch_id`` when adding a streaming batch to running totals, so that the batch is never applied twice.
        """
        manifest = self._manifest()
        if (partitions is not None and not partitions) or (
            batch_id is not None and batch_id <= manifest.batch_id
        ):
            return
        if not manifest.version:
            self._publish(manifest)
        copies = dict(manifest.copies)
        partition_col = self.partitioning.name
        inactive_copy = (
            col(partition_col)
            .isin([partition for partition, copy in copies.items() if copy == 0])
            .cast("int")
        )
        write_metrics = Observation()
        output_df = self._as_stored(
            transform(self.read(partitions)), is_clustered
        ).withColumn(_COPY_COLUMN, inactive_copy)
        writer = output_df.observe(
            write_metrics, collect_set(partition_col).alias("partitions")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", [partition_col, _COPY_COLUMN]
        )

        unchanged_copies = (
            {}
            if partitions is None
            else {key: copies[key] for key in copies.keys() - set(partitions)}
        )
        active_copies = unchanged_copies | {
            key: 1 - copies.get(key, 1) for key in write_metrics.get["partitions"]
        }
        last_batch_id = manifest.batch_id if batch_id is None else batch_id
        manifest = replace(
            manifest,
            version=manifest.version + 1,
            copies=sorted(active_copies.items()),
            batch_id=last_batch_id,
        )
        self._publish(manifest)

    def _manifest(self) -> _Manifest:
        manifest = _read_latest_manifest(self.spark, self.path)
        if manifest is None and not files.exists(self.spark, f"{self.path}/_SUCCESS"):
            return _Manifest(self.schema, self.partitioning.name)
        if manifest is None or manifest.partitioned_by != self.partitioning.name:
            raise ValueError(
                f"{self.path} holds a table in another layout than by {self.partitioning.name}"
            )
        return manifest

    def _publish(self, manifest: _Manifest) -> None:
        """Write the manifest, alternating between two files so an interrupted write leaves the previous one intact."""
        files.write_text(
            self.spark,
            _manifest_path(self.path, manifest.version),
            json.dumps(asdict(manifest)),
        )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, whether it is a ``MutableTable`` or plain Parquet."""
    manifest = _read_latest_manifest(spark, path)
    if manifest is None:
        return spark.read.parquet(path)
    partitioning = by_expression(manifest.partitioned_by, manifest.partitioned_by)
    return MutableTable(spark, path, manifest.schema, partitioning).read()


def _manifest_path(path: str, version: int) -> str:
    return f"{path}/_MANIFEST_{version % 2}"


def _read_latest_manifest(spark: SparkSession, path: str) -> _Manifest | None:
    valid_manifests = []
    for manifest_path in (_manifest_path(path, 0), _manifest_path(path, 1)):
        if files.exists(spark, manifest_path):
            with suppress(json.JSONDecodeError):
                valid_manifests.append(
                    _Manifest(**json.loads(files.read_text(spark, manifest_path)))
                )
    return max(valid_manifests, key=lambda manifest: manifest.version, default=None)
