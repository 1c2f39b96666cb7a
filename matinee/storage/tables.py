"""Output tables backed by plain files in a `VersionStore`, safe against job failure and retry."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.operators.ranking import first_per_group
from matinee.session import run_concurrently
from matinee.storage.files import OwnedFolder, SharedPath
from matinee.storage.scratch import materialize, create_scratch_folder, scratch_scope
from matinee.storage.versions import (
    CHANGES,
    FULL,
    COMMIT_MARKER,
    MERGED,
    Version,
    VersionStore,
    get_required_versions,
)

TOMBSTONE_COLUMN = "_removed"
MAX_LAYERS = 12
REWRITE_SHARE = 0.2
MAX_LOOKUPS = 10_000


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise and prune."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


class Table:
    """A versioned table where each write is a full snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return self.has(0)

    def has(self, version: int) -> bool:
        """Return whether the table has reached `version`."""
        return version < self.versions.next_number()

    def is_replay(self, version: int | None) -> bool:
        """Return whether `version` is the latest commit; raise if older (writer is out of sync)."""
        if version is None:
            return False
        latest = self.versions.next_number() - 1
        if version < latest:
            raise ValueError(
                f"{self.versions.path} is at version {latest} and cannot go back to {version}. "
                "A stream's tables must be kept or removed together with its checkpoint."
            )
        return version == latest

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one earlier than `before`."""
        versions = self.versions.complete(before)
        return self._load(versions[-1].path) if versions else self._nothing()

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with `df`, unless this is a replay, and read it back."""
        self.schema = self.schema or df.schema
        if self.is_replay(version):
            return self.read()
        return self._load(self._write(df, version, FULL))

    def _description(self) -> dict:
        return {
            "schema": self.schema.toNullable().toDDL(),
            "file_format": self.file_format,
        }

    def _write(self, df: DataFrame, version: int | None, kind: str) -> str:
        with self.versions.publish(self._description(), version, kind) as folder:
            df.write.save(folder, self.file_format, "append", ignoreNullFields=False)
        return folder

    def _load(self, folder: str) -> DataFrame:
        return self.spark.read.load(folder, self.file_format, self.schema)

    def _nothing(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(
                f"Nothing complete has been written to {self.versions.path}"
            )
        return empty_frame(self.spark, self.schema)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key.

    An upsert writes only the changed rows, and readers merge them with the last snapshot. Every
    `MAX_LAYERS` upserts, the writer compacts the changes into one layer, or into a new snapshot
    once they reach `REWRITE_SHARE` of its size. With an empty key, the table is append-only.
    Snapshots are sorted by `sorted_by` to enable data skipping in `near`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.sorted_by = sorted_by

    def read(self, before: int | None = None) -> DataFrame:
        return self._overlay(self._layers(before))

    def near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the stored rows that match `df` on the integer `sorted_by` column.

        Up to `MAX_LOOKUPS` values are pushed down to Parquet, which then reads only matching pages.
        """
        lookup_keys = (
            df.select(self.sorted_by).dropna().distinct().take(MAX_LOOKUPS + 1)
        )
        if len(lookup_keys) > MAX_LOOKUPS:
            return self.read(before)
        values = ", ".join(f"{value}L" for (value,) in lookup_keys) or "NULL"
        return self.read(before).filter(f"{self.sorted_by} IN ({values})")

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort by `sorted_by`, then by a row hash so that a hot key can span several files."""
        return df.orderBy(self.sorted_by, F.xxhash64(*df.columns))

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
        is_sorted: bool = False,
    ) -> DataFrame:
        """Upsert `df` and delete the keys in `removed`, unless this is a replay.

        Returns the upserted rows from storage to avoid recomputation downstream. With `is_sorted`,
        the first version is assumed to be sorted by `sorted_by` and is written without sorting.
        """
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.is_replay(version):
            return materialize(df)
        layers = self._layers()
        if not layers:
            write = super()._write if is_sorted else self._write
            return self._load(write(df, version, FULL))
        if len(layers) < MAX_LAYERS:
            folder = self._write(self._as_changes(df, removed), version, CHANGES)
            return (
                self._load_changes(folder)
                .filter(~F.col(TOMBSTONE_COLUMN))
                .drop(TOMBSTONE_COLUMN)
            )

        df = materialize(df)
        changes = self._as_changes(df, removed)
        if self._size(layers[1:]) < REWRITE_SHARE * self._size(layers[:1]):
            self._write(self._latest_changes(layers[1:], changes), version, MERGED)
        else:
            self._write(self._overlay(layers, changes), version, FULL)
        return df

    def _description(self) -> dict:
        return {
            "schema": self.schema.toDDL(),
            "key": self.key,
            "sorted_by": self.sorted_by,
        }

    def _write(self, df: DataFrame, version: int | None, kind: str) -> str:
        if kind != FULL or not self.sorted_by:
            return super()._write(df, version, kind)
        with scratch_scope(self.spark):
            # Materialize first, because a global sort reads its input twice.
            return super()._write(self.in_order(materialize(df)), version, kind)

    def _as_changes(self, df: DataFrame, removed: DataFrame | None) -> DataFrame:
        changes = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if removed is None:
            return changes
        tombstones = removed.select(*self.key, F.lit(True).alias(TOMBSTONE_COLUMN))
        return changes.unionByName(tombstones, allowMissingColumns=True)

    def _load_changes(self, folder: str) -> DataFrame:
        schema = StructType(list(self.schema)).add(TOMBSTONE_COLUMN, "boolean")
        return self.spark.read.schema(schema).parquet(folder)

    def _layers(self, before: int | None = None) -> list[Version]:
        return get_required_versions(self.versions.complete(before))

    def _size(self, layers: list[Version]) -> int:
        return sum(SharedPath(self.spark, layer.path).size() for layer in layers)

    def _overlay(self, layers: list[Version], *pending_changes: DataFrame) -> DataFrame:
        if not layers:
            return self._nothing()
        base = self._load(layers[0].path)
        if len(layers) == 1 and not pending_changes:
            return base
        changes = self._latest_changes(layers[1:], *pending_changes)
        if self.key:
            base = base.join(changes, self.key, "left_anti")
        return (
            changes.filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
            .unionByName(base)
        )

    def _latest_changes(
        self, layers: list[Version], *pending_changes: DataFrame
    ) -> DataFrame:
        layer_dfs = [
            *(self._load_changes(layer.path) for layer in layers),
            *pending_changes,
        ]
        changes = reduce(
            DataFrame.unionByName,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layer_dfs)),
        )
        if self.key and len(layer_dfs) > 1:
            changes = first_per_group(changes, self.key, [F.desc("_layer")])
        return changes.drop("_layer")


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using the schema, format and key in its latest commit metadata."""
    store = VersionStore(spark, path)
    metadata = store.description(store.latest())
    return (KeyedTable if "key" in metadata else Table)(spark, path, **metadata)


class Output:
    """A job's output folder. Without a path, it uses scratch space that lasts for the session."""

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark = spark
        self.root = path.rstrip("/") if path else create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> Table:
        return Table(self.spark, self.path(name), schema, file_format)

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], sorted_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, sorted_by)

    def export_json(self, name: str, df: DataFrame) -> str:
        """Export JSON Lines to an unversioned folder for external tools, and return its path.

        The output is staged, then renamed into place. A previous export is moved to `_retired`;
        anything else at the target path is left untouched and raises `FileExistsError`.
        """
        path = self.path(name)
        unique_name = f"{name}-{uuid.uuid4().hex[:12]}"
        target = SharedPath(self.spark, path)
        if target.exists() and not target.glob(COMMIT_MARKER):
            raise FileExistsError(f"{path} exists and is not an earlier export.")
        staging = OwnedFolder(self.spark, self.path(f"_drafts/{unique_name}"))
        df.write.json(staging.path, "append", ignoreNullFields=False)
        staging.add_file(COMMIT_MARKER, "")
        if target.exists():
            target.move_to(self.path(f"_retired/{unique_name}"))
        staging.move_to(path)
        return path

    def replace_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several Parquet tables concurrently and read them back."""
        return run_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
