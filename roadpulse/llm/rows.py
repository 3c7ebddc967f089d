"""Helpers for keying rows that may lack unique ids and for avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so they can't collide with intermediate columns."""
    return docs.select(struct("*").alias("row"))


def unpack_rows(packed_rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the struct from ``pack_rows``, adding or replacing the columns in ``result_cols``."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return packed_rows.select(row.alias("row")).select("row.*")


def row_key() -> Column:
    """Build a non-null key for a row from ``pack_rows``. Only duplicate rows share a key.

    Keys sort by ``doc_id`` with nulls last, then by a hash of all columns.
    """
    doc_id = col("row.doc_id").cast("bigint")
    digest = xxhash64("row.text", col("row").cast("string"))
    return struct(coalesce(doc_id, lit(2**63 - 1)).alias("id"), digest.alias("digest"))
