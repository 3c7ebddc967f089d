"""Versioned Parquet result tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a job that fails midway
loses the table, and a job can't overwrite a table that it is reading. Here each write goes to a
new folder, and a small version file then records which folders make up the table::

    traffic_zone_stats/
        data-<id>/[<partition>=<value>/]part-*.parquet
        _versions/0000000001.json

A table supports one writer at a time and any number of readers. Tables that change every few
seconds are append-only, and their ``MergeSpec`` defines how each key's rows are merged on read.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from roadpulse.session import cached
from roadpulse.sources.folders import Folder, Load

_DATA_PREFIX = "data-"
_UNPARTITIONED_KEY = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of appended folders in one generation that are compacted into one folder of the next.
_GENERATION_SIZE = 8
_EXPORT_MARKER = "_exported"


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging appended rows that have the same ``keys``.

    Each column uses its SQL expression in ``aggregates``, and defaults to its latest value. Keys
    whose merged row fails the SQL predicate ``keep`` are treated as deleted.
    """

    keys: Sequence[str]
    aggregates: dict[str, str] = field(default_factory=dict)
    keep: str = "true"

    def apply(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge ``layers`` (oldest first, each with unique keys) into one row per key."""
        if len(layers) == 1:
            return layers[0]
        columns = layers[0].columns
        agg_exprs = [
            expr(self.aggregates.get(name, f"max_by(`{name}`, _layer)")).alias(name)
            for name in columns
            if name not in self.keys
        ]
        numbered = (
            layer.withColumn("_layer", lit(n)) for n, layer in enumerate(layers)
        )
        return _union(numbered).groupBy(*self.keys).agg(*agg_exprs).select(*columns)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    # Maps each partition folder name to the data folder that holds its current rows.
    folders: dict[str, str] = field(default_factory=dict)
    # Maps each source to the number of its last committed load.
    loads: dict[str, int] = field(default_factory=dict)
    # Maps each appended data folder to its compaction generation, oldest folder first.
    appended: dict[str, int] = field(default_factory=dict)
    fold: dict | None = None

    @property
    def data_folders(self) -> set[str]:
        return {*self.folders.values(), *self.appended}

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"


class PublishedTable:
    """A result table, optionally partitioned by a date, integer or simple string column.

    A long-running writer retains its last ``keep_versions`` versions for in-flight readers,
    and deletes the older ones that it wrote. Files from earlier runs are never touched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_versions: int = 100,
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._data = Folder(spark, path)
        self._versions = Folder(spark, f"{self._data.path}/_versions")
        self._recent: deque[_Version] = deque(maxlen=keep_versions)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._versions.names())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(
                f"No table has been published at {self._data.path}."
            )
        return self._read(version)

    def loads(self) -> list[Load]:
        """Return the last committed load for each source."""
        return [
            Load(source, number) for source, number in self._current().loads.items()
        ]

    def includes(self, load: Load) -> bool:
        """Return whether ``load`` has already been applied."""
        return self._current().loads.get(load.source, -1) >= load.number

    def current_folders(self) -> list[str]:
        """Return the Parquet folders that make up the current version, for external tools."""
        version = self._current()
        if version.fold:
            raise ValueError(
                "This table's files hold changes, not rows. Export it instead."
            )
        return self._paths(version) + [
            f"{self._data.path}/{name}" for name in version.appended
        ]

    def superseded(self) -> list[str]:
        """Return the data folders unused by the current version, for a retention job to delete."""
        in_use = self._current().data_folders
        names = (name for name in self._data.names() if name.startswith(_DATA_PREFIX))
        return [f"{self._data.path}/{name}" for name in names if name not in in_use]

    def replace(self, df: DataFrame, load: Load | None = None) -> DataFrame:
        """Overwrite the table with ``df``, and return the new version read from storage."""
        return self._read(self._publish(self._current(), df, {}, load))

    def append(
        self,
        df: DataFrame,
        merge_spec: MergeSpec | None = None,
        load: Load | None = None,
    ) -> None:
        """Append ``df``, unless ``load`` has already been applied.

        ``df`` must be unique on the keys of ``merge_spec``. Existing rows are only read and
        rewritten when a full generation is compacted, so write amplification and the number of
        folders per read both grow logarithmically.
        """
        if load and self.includes(load):
            return
        base = self._current()
        retained = dict(base.appended)
        layers = [df]
        generation = 0
        while list(retained.values()).count(generation) == _GENERATION_SIZE - 1:
            for _ in range(_GENERATION_SIZE - 1):
                layers.insert(
                    0, self._scan(base, [f"{self._data.path}/{retained.popitem()[0]}"])
                )
            generation += 1
        df = merge_spec.apply(layers) if merge_spec else _union(layers)
        if merge_spec and not retained and not base.folders:
            df = df.filter(merge_spec.keep)
        appended = retained | {self._write(df): generation}
        self._commit(
            replace(base, appended=appended, fold=merge_spec and asdict(merge_spec)),
            df,
            load,
        )

    def rewrite_partitions(
        self,
        values: Collection,
        rewrite: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Overwrite only the partitions in ``values``, applying ``rewrite`` to their rows."""
        base = self._current()
        if base.appended:
            raise ValueError(
                "A table that is appended to can only be replaced as a whole."
            )
        names = {
            f"{self._partition_by}={_NULL_PARTITION if v is None else v}"
            for v in values
        }
        affected = {
            name: folder for name, folder in base.folders.items() if name in names
        }
        retained = {
            name: folder for name, folder in base.folders.items() if name not in names
        }
        stored = self._read(_Version(base.number, base.schema, affected))
        self._publish(base, rewrite(stored), retained, load)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Replace the rows with ``combine(stored, changes)``, unless ``load`` was already applied.

        Only the partitions present in ``changes`` are read and rewritten. If the table doesn't
        exist yet, ``changes`` is written as is.
        """
        if load and self.includes(load):
            return
        base = self._current()
        if not base.number:
            self._publish(base, changes, {}, load)
            return
        with cached(changes):
            if self._partition_by:
                values = [
                    row[0]
                    for row in changes.select(self._partition_by).distinct().collect()
                ]
                self.rewrite_partitions(
                    values, lambda stored: combine(stored, changes), load
                )
            else:
                self._publish(base, combine(self._read(base), changes), {}, load)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes`` into the table, matching on ``keys`` with null-safe equality."""

        def build_join_key(alias: str) -> Column:
            return struct(*[f"{alias}.{key}" for key in keys])

        def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
            condition = build_join_key("stored") == build_join_key("new")
            return (
                stored.alias("stored")
                .join(new.alias("new"), condition, "anti")
                .unionByName(new)
            )

        self.merge(changes, combine)

    def _current(self) -> _Version:
        names = self._versions.names()
        return (
            _Version(**json.loads(self._versions.read_text(names[-1])))
            if names
            else _Version()
        )

    def _paths(self, version: _Version) -> list[str]:
        folders = version.folders.items()
        return [
            f"{self._data.path}/{folder}/{name}".rstrip("/") for name, folder in folders
        ]

    def _scan(self, version: _Version, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self._spark.read.schema(schema)
        if version.folders and _UNPARTITIONED_KEY not in version.folders:
            reader = reader.options(
                basePath=self._data.path, ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*paths).select(*schema.names)

    def _read(self, version: _Version) -> DataFrame:
        layers = [
            self._scan(version, [f"{self._data.path}/{name}"])
            for name in version.appended
        ]
        if version.folders or not layers:
            layers.insert(0, self._scan(version, self._paths(version)))
        if not version.fold:
            return _union(layers)
        merge_spec = MergeSpec(**version.fold)
        return merge_spec.apply(layers).filter(merge_spec.keep)

    def _write(self, df: DataFrame) -> str:
        data_folder = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        writer = df.write
        if self._partition_by:
            # Rebalance to avoid small files and to split large partitions across several tasks.
            writer = df.hint("rebalance", self._partition_by).write
            writer = writer.partitionBy(self._partition_by)
        self._data.create_in_place(data_folder, writer.parquet)
        return data_folder

    def _publish(
        self, base: _Version, df: DataFrame, retained: dict[str, str], load: Load | None
    ) -> _Version:
        data_folder = self._write(df)
        written = (
            self._data.names(data_folder)
            if self._partition_by
            else [_UNPARTITIONED_KEY]
        )
        if conflicts := retained.keys() & written:
            raise ValueError(
                f"Rows fall into partitions that weren't being rewritten: {conflicts}"
            )
        folders = retained | dict.fromkeys(written, data_folder)
        return self._commit(
            replace(base, folders=folders, appended={}, fold=None), df, load
        )

    def _commit(self, pending: _Version, df: DataFrame, load: Load | None) -> _Version:
        loads = pending.loads | ({load.source: load.number} if load else {})
        version = replace(
            pending,
            number=pending.number + 1,
            schema=df.schema.jsonValue(),
            loads=loads,
        )
        self._versions.create_text(version.file_name, json.dumps(asdict(version)))

        self._recent.append(version)
        self._versions.discard_own(keep={recent.file_name for recent in self._recent})
        self._data.discard_own(
            keep={d for recent in self._recent for d in recent.data_folders}
        )
        return version


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, and return the new version read from storage."""
    return PublishedTable(df.sparkSession, path, partition_by).replace(df)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``."""
    return PublishedTable(spark, path).read()


def export(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as plain Parquet to ``folder/name``, and return the data read from storage.

    Any tool can read the export by path. It is missing only briefly between two renames, while the
    previous export is archived in the sibling ``_earlier/`` folder. Raises ``FileExistsError`` if
    the target holds anything other than an export.
    """
    spark = df.sparkSession
    exports = Folder(spark, folder)
    if exports.count(f"{name}/*") and not exports.exists(f"{name}/{_EXPORT_MARKER}"):
        raise FileExistsError(
            f"{exports.path}/{name} holds something other than an export."
        )

    def write(staging_path: str) -> None:
        df.write.parquet(staging_path)
        Folder(spark, staging_path).create_text(_EXPORT_MARKER, "")
        if exports.exists(name):
            exports.rename(name, f"_earlier/{name}-{uuid.uuid4().hex}")

    exports.create(name, write)
    return spark.read.parquet(f"{exports.path}/{name}")
