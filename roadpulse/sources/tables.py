"""Readers for the input tables, each stored as a Parquet file or a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schema import TABLE_SCHEMAS
from roadpulse.sources.folders import is_file, create_file_stream_reader
from roadpulse.sources.published import PublishedTable


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of the input table ``name``.

    ``path`` may also be a table that a job published, such as the clean readings.
    """
    published = PublishedTable(spark, path)
    if not is_file(spark, path) and published.exists():
        return published.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving Parquet files at ``path``.

    Raises ``ValueError`` for a published table, which is overwritten rather than appended to.
    """
    if not is_file(spark, path) and PublishedTable(spark, path).exists():
        raise ValueError(
            f"{path} is a published table. Stream a folder that only gains files."
        )
    if is_file(spark, path):
        # The file stream source requires a folder or a glob, so wrap the file name in braces.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    return create_file_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<name>.parquet`` from ``data_dir``."""
    return read_with_schema(spark, f"{data_dir}/{name}.parquet", name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the input table ``<name>.parquet`` from ``data_dir``."""
    return stream_with_schema(spark, f"{data_dir}/{name}.parquet", name)
