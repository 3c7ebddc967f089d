"""File operations that DataFrame writers lack, for any Hadoop-compatible file system."""

import re
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import DataStreamReader

from roadpulse.session import get_shuffle_partitions

# Session config key for the maximum bytes that one micro-batch reads from a backlog of files.
BATCH_BYTES_SETTING = "spark.roadpulse.maxBytesPerBatch"
LOAD_PATTERN = "load=*"

_BATCH_BYTES_PER_PARTITION = 128 * 2**20
_GLOB_METACHARACTER = re.compile(r"[\\{}\[\]*?]")


class Load(NamedTuple):
    """Idempotency key for one data load, used to detect retries.

    A batch load is identified by its ``source`` alone. Streaming loads use the stream's id as
    their source and have increasing numbers.
    """

    source: str
    number: int = 0

    @property
    def folder_name(self) -> str:
        """The name of this load's folder in an append-only zone."""
        return f"load={quote(self.source, safe='')}-{self.number:08d}"


def _get_hadoop_filesystem(spark: SparkSession, path: str) -> tuple:
    """Return Hadoop's ``Path`` class and the ``FileSystem`` for ``path``."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_class, path_class(path).getFileSystem(spark._jsc.hadoopConfiguration())


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time.

    A backlog is processed oldest first, by default in batches of 128 MB per shuffle partition.
    """
    default_max_bytes = str(get_shuffle_partitions(spark) * _BATCH_BYTES_PER_PARTITION)
    # By default Spark silently skips a file that is a week older than the newest it has seen.
    return spark.readStream.options(
        maxFileAge="36500d",
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, default_max_bytes),
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, including empty files that Spark skips."""
    spark = df.sparkSession
    # Keep the URIs in the JVM; fetching them into Python would take one Py4J call each.
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def resolve_base_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, or its enclosing folder if it is a file or glob."""
    path_class, fs = _get_hadoop_filesystem(spark, path)
    folder = fs.makeQualified(path_class(path))
    while _GLOB_METACHARACTER.search(folder.toUri().getPath()) or fs.isFile(folder):
        folder = folder.getParent()
    return folder.toString().rstrip("/")


def relative_name(uri: Column, base: str) -> Column:
    """Return ``uri`` relative to ``base``, so file names stay valid if the folder is moved.

    ``base`` is a result of ``resolve_base_folder``.
    """
    scheme_authority_pattern = r"^[^:/]+:(?://[^/]*)?"
    depth = re.sub(scheme_authority_pattern, "", base).count("/")
    return regexp_replace(uri, rf"{scheme_authority_pattern}(?:/[^/]+){{{depth}}}/", "")


def build_escaped_path(base: str, name: str) -> str:
    """Build the full path for a ``relative_name``, glob-escaped to match only that file."""
    return base + "/" + _GLOB_METACHARACTER.sub(r"\\\g<0>", unquote(name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    path_class, fs = _get_hadoop_filesystem(spark, path)
    return fs.isFile(path_class(path))


class Folder:
    """A folder on a local disk, on HDFS or on another file system with atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path, self._files = _get_hadoop_filesystem(spark, path)
        self._created: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` in it, exists."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the non-hidden entries in the folder or a subfolder."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a glob ``pattern``."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def stamp_in_order(self) -> None:
        """Set increasing modification times so that file streams read the entries in name order."""
        names, now = self.names(), int(time.time() * 1000)
        for millis, name in enumerate(names, now - len(names)):
            self._files.setTimes(self._child(name), millis, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file using ``create``."""

        def write(path: str) -> None:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.create(name, write)

    def create(self, name: str, write: Callable[[str], None]) -> None:
        """Atomically create an entry, without overwriting an existing one.

        ``write`` receives a hidden staging path, which is renamed once ``write`` returns.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        self.rename(staging_name, name)
        self._created.add(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. Raise if the target exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._child(name), target):
            raise FileExistsError(f"Another writer has created {self.path}/{new_name}.")

    def create_in_place(self, name: str, write: Callable[[str], None]) -> None:
        """Create an entry without the staging rename. Only safe if no reader looks for it yet."""
        if self.exists(name):
            raise FileExistsError(f"Another writer has created {self.path}/{name}.")
        self._created.add(name)
        write(f"{self.path}/{name}")

    def discard_own(self, keep: set[str]) -> None:
        """Delete the entries created by this instance, except those in ``keep``."""
        for name in self._created - keep:
            self._files.delete(self._child(name), True)
        self._created &= keep

    def add_load(self, load: Load, write: Callable[[str], None]) -> str:
        """Write the folder for ``load`` unless it already exists, and return its path."""
        if not self.exists(load.folder_name):
            self.create(load.folder_name, write)
        return f"{self.path}/{load.folder_name}"
