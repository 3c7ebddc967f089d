"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!!!",
    "null",
    "日本語のテキスト 🙂",
    "a\0b İ ß",
    "word " * 60_000,
]


def words(rng: Random, n_words: int) -> list[str]:
    """Generate random words of one to three syllables, so that short words recur often."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_sentence(rng: Random, n_words: int) -> str:
    """Generate a random sentence of ``n_words`` words."""
    return " ".join(words(rng, n_words)).capitalize() + "."


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples using the given schema."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, empty_table.schema))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, "doc_id bigint, text string", rows)


def labels(spark: SparkSession, values) -> DataFrame:
    """Create a labels DataFrame, using each value's index as its ``doc_id``."""
    return table(spark, "doc_id bigint, label int", enumerate(values))


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by the first column of ``df``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def find_connected_components(size: int, edges) -> list[int]:
    """Label each of ``size`` nodes with the smallest node ID in its connected component."""
    component_ids, edges = list(range(size)), list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
