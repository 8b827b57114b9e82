"""Parquet tables: standard inputs, and outputs with atomic commits."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, desc, expr, lit, rank
from pyspark.sql.types import StructType

from barcast.schemas import COMPRESSION, TABLE_SCHEMAS
from barcast.sources.locations import Location
from barcast.sources.versions import VersionLog

# Number of same-tier appended partitions, or of delta folders, that triggers a merge.
MERGE_AT = 32
# Compact deltas into their partitions once they reach this fraction of those partitions' rows.
_COMPACTION_THRESHOLD = 0.25
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class TableLayout:
    """A table's upsert key and partitioning.

    ``part`` is a SQL expression over the ``key`` columns that yields a low-cardinality string.
    """

    key: Sequence[str]
    part: str


@dataclass(frozen=True)
class _Manifest:
    schema: dict
    parts: dict[str, str]
    key: Sequence[str] = ()
    part: str | None = None
    changes: list[str] = field(default_factory=list)
    changed_parts: list[str] = field(default_factory=list)
    batch: str | None = None

    @property
    def folders(self) -> list[str]:
        return [*self.parts.values(), *self.changes]


class Table:
    """An output table made of named partitions, such as months or micro-batches.

    Each partition is a plain Parquet folder, and the manifest lists the current folders. An upsert
    writes only a delta, which is merged on read until it is compacted into the partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current() is not None

    def parts(self) -> dict[str, str]:
        """Map each current partition to its folder, relative to the table path."""
        return (self._versions.current() or {}).get("parts", {})

    def folders(self) -> list[str]:
        """Return the folders in use, relative to the table path. Any others are superseded."""
        return self._current().folders

    def last_batch(self) -> str | None:
        """Return the name of the last appended or upserted batch."""
        return (self._versions.current() or {}).get("batch")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        manifest = self._current()
        requested_parts = (
            {*manifest.parts, *manifest.changed_parts}
            if partitions is None
            else set(partitions)
        )
        changed_parts = requested_parts.intersection(manifest.changed_parts)
        df = self._scan_parts(manifest, requested_parts - changed_parts)
        if not changed_parts:
            return df
        changes = self._scan_changes(manifest).filter(
            expr(manifest.part).isin(changed_parts)
        )
        unchanged_df = self._scan_parts(manifest, changed_parts).join(
            changes, manifest.key, "anti"
        )
        latest_df = _get_latest_changes(changes, manifest.key).filter("NOT _deleted")
        return df.unionByName(unchanged_df).unionByName(latest_df.select(df.columns))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``keys_df``, pruning the scan by partition and key range."""
        manifest = self._current()
        # Collect bounds as strings to avoid Python's time zone conversion of timestamps.
        range_exprs = (
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in manifest.key
        )
        partitions, *key_ranges = keys_df.agg(
            collect_set(expr(manifest.part)), *range_exprs
        ).collect()[0]
        df = self.read(partitions)
        for name, bounds in zip(manifest.key, key_ranges):
            low, high = (lit(bound).cast(df.schema[name].dataType) for bound in bounds)
            df = df.filter(col(name).between(low, high))
        return df.join(keys_df, manifest.key, "semi")

    def replace(
        self, rows: DataFrame, layout: TableLayout | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the table with ``rows``. Pass a ``layout`` to enable upserts.

        Without ``rebalance`` there is no shuffle, and each task writes its own file per partition.
        """
        self._publish(self._store(rows, layout, rebalance))

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows`` as a partition named ``batch``. Replaying the last batch is a no-op."""
        if batch != self.last_batch():
            self._merge_appended()
            partitions = self.parts() | {batch: self._write(rows)}
            self._publish(_Manifest(rows.schema.jsonValue(), partitions, batch=batch))

    def upsert(
        self,
        rows: DataFrame,
        layout: TableLayout,
        deleted: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows with a matching key, and drop the ``deleted`` keys.

        A table that does not exist yet is treated as empty.
        """
        if not self.exists():
            return self._publish(replace(self._store(rows, layout), batch=batch))
        manifest = self._current()
        changes = rows.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.selectExpr(*layout.key, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write(changes.withColumn("_change", lit(len(manifest.changes))))
        affected_parts = (
            self._scan(changes.schema, [folder])
            .selectExpr(layout.part)
            .distinct()
            .collect()
        )
        changed_parts = sorted(
            {*manifest.changed_parts, *(name for (name,) in affected_parts)}
        )
        delta_folders = [*manifest.changes, folder]
        self._publish(
            replace(
                manifest,
                changes=delta_folders,
                changed_parts=changed_parts,
                batch=batch,
            )
        )
        if len(delta_folders) >= MERGE_AT:
            self._merge_changes()

    def compact(self) -> None:
        """Compact deltas into their partitions, or merge appended partitions. Data is unchanged."""
        manifest = self._current()
        if manifest.changes:
            compacted = self._write_parts(
                self.read(manifest.changed_parts), manifest.part
            )
            unchanged = {
                n: f
                for n, f in manifest.parts.items()
                if n not in manifest.changed_parts
            }
            self._publish(
                replace(
                    manifest, parts=unchanged | compacted, changes=[], changed_parts=[]
                )
            )
        elif not manifest.key and len(manifest.parts) > 2:
            # Keep the last batch separate because a restarted stream may read it again.
            *older_parts, last_part = manifest.parts
            merged_folder = self._write(self.read(older_parts).hint("rebalance"))
            self._publish(
                replace(
                    manifest,
                    parts={"all": merged_folder, last_part: manifest.parts[last_part]},
                )
            )

    def remove_superseded(self, keep_versions: int = 1) -> None:
        """Delete folders and manifests written by this process that no retained version needs.

        Files from earlier runs are kept. DataFrames read from older versions become invalid.
        """
        self._versions.remove_superseded(
            lambda manifest: _Manifest(**manifest).folders, keep_versions
        )

    def _merge_appended(self) -> None:
        """Apply tiered compaction to appended partitions, rewriting each row only O(log n) times.

        A partition's name encodes its tier, with one "+" for each time its rows were merged.
        """
        while len(recent_parts := list(self.parts())[-MERGE_AT:]) == MERGE_AT:
            if (
                "all" in recent_parts
                or len({name.count("+") for name in recent_parts}) > 1
            ):
                return
            manifest = self._current()
            merged = {
                f"{recent_parts[-1]}+": self._write(
                    self.read(recent_parts).hint("rebalance")
                )
            }
            unchanged = {
                name: folder
                for name, folder in manifest.parts.items()
                if name not in recent_parts
            }
            self._publish(replace(manifest, parts=unchanged | merged))
            self.remove_superseded(MERGE_AT)

    def _merge_changes(self) -> None:
        """Merge deltas into one, or compact them once they are large enough to justify the cost."""
        manifest = self._current()
        changes = self._scan_changes(manifest)
        base_df = self._scan_parts(manifest, manifest.changed_parts)
        if changes.count() >= _COMPACTION_THRESHOLD * base_df.count():
            self.compact()
        else:
            merged_df = _get_latest_changes(changes, manifest.key).withColumn(
                "_change", lit(0)
            )
            self._publish(replace(manifest, changes=[self._write(merged_df)]))
        self.remove_superseded(MERGE_AT)

    def _current(self) -> _Manifest:
        manifest = self._versions.current()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self._path}")
        return _Manifest(**manifest)

    def _publish(self, manifest: _Manifest) -> None:
        self._versions.publish(asdict(manifest))

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{f}" for f in folders)
        )

    def _scan_parts(
        self, manifest: _Manifest, partitions: Collection[str]
    ) -> DataFrame:
        folders = (
            folder for name, folder in manifest.parts.items() if name in partitions
        )
        return self._scan(StructType.fromJson(manifest.schema), folders)

    def _scan_changes(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("_deleted", "boolean")
        return self._scan(schema.add("_change", "integer"), manifest.changes)

    def _store(
        self, rows: DataFrame, layout: TableLayout | None, rebalance: bool = True
    ) -> _Manifest:
        if layout is None:
            return _Manifest(rows.schema.jsonValue(), {"all": self._write(rows)})
        partitions = self._write_parts(rows, layout.part, rebalance)
        return _Manifest(rows.schema.jsonValue(), partitions, layout.key, layout.part)

    def _write(self, rows: DataFrame) -> str:
        folder = self._versions.fresh_folder()
        rows.write.parquet(f"{self._path}/{folder}", compression=COMPRESSION)
        return folder

    def _write_parts(
        self, rows: DataFrame, partition_expr: str, rebalance: bool = True
    ) -> dict[str, str]:
        folder = self._versions.fresh_folder()
        df = rows.withColumn(_PARTITION_COLUMN, expr(partition_expr))
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = df.hint("rebalance", _PARTITION_COLUMN) if rebalance else df
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._path}/{folder}", compression=COMPRESSION
        )
        entries = Location(self._spark, f"{self._path}/{folder}").names()
        prefix = f"{_PARTITION_COLUMN}="
        return {
            n.removeprefix(prefix): f"{folder}/{n}"
            for n in entries
            if n.startswith(prefix)
        }


def _get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows from the most recent upsert of each key."""
    recency_rank = rank().over(
        Window.partitionBy(*key_columns).orderBy(desc("_change"))
    )
    return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the output table of a job, or any plain Parquet file or folder."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the standard table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
