"""Parsing and reconciliation of raw zone files. Input uses the ``raw_files`` table schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    inline,
    lit,
    nvl2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roadpulse.functions.wire import array_fields, decode_array
from roadpulse.operators.generic.grouping import apply_per_key
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.generic.ordering import rows_before, scan
from roadpulse.operators.messages import decode_valid_messages
from roadpulse.schema import POSITION_COLUMNS, READING_FIELDS
from roadpulse.session import materialize

WHOLE_FILE_ELEMENT_NO = -1


def parse_file_elements(files: DataFrame) -> DataFrame:
    """Parse each array element into a row with its reading, or ``rejected_text`` if ``rejected``.

    ``element_no`` is zero-based. A file that isn't a well-formed array produces a single rejected
    row with the index ``WHOLE_FILE_ELEMENT_NO``.
    """
    indexed_elements = transform(
        decode_array(col("file_text")),
        lambda element, index: element.withField("element_no", index),
    )
    malformed_file = struct(
        lit(None).alias("reading"),
        col("file_text").alias("rejected_text"),
        lit(WHOLE_FILE_ELEMENT_NO).alias("element_no"),
    )
    elements = files.select(
        "file_name", inline(coalesce(indexed_elements, array(malformed_file)))
    )
    is_rejected = col("reading").isNull().alias("rejected")
    return elements.select(
        "file_name", "element_no", is_rejected, "reading.*", "rejected_text"
    )


def accepted(elements: DataFrame) -> DataFrame:
    """Return the accepted readings from ``parse_file_elements``, with their source file name."""
    return elements.filter(~col("rejected")).select("file_name", *READING_FIELDS)


def get_rejected_elements(elements: DataFrame) -> DataFrame:
    """Return the location and text of files and elements rejected by ``parse_file_elements``."""
    return elements.filter("rejected").select(
        "file_name", "element_no", "rejected_text"
    )


def file_readings(files: DataFrame) -> DataFrame:
    """Parse ``files`` and return the accepted readings."""
    return accepted(parse_file_elements(files))


def infer_schema(files: DataFrame) -> DataFrame:
    """Infer the type and count the nulls of each top-level object field in ``files``.

    Integers mixed with other numbers widen to ``double``. Other mixed types and all-null fields
    become ``string``. Unlike Spark's inference, this returns a DataFrame for any number of fields.
    """
    fields = files.select(inline(array_fields(col("file_text"))))
    observed_types = sort_array(collect_set("kind"))
    field_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    counts = fields.groupBy(col("name").alias("field_name"), "kind").count()
    return counts.groupBy("field_name").agg(
        field_type.alias("field_type"),
        F.sum("count").alias("n_present"),
        F.sum(nvl2("kind", lit(0), "count")).alias("n_null"),
    )


def reconcile(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Find topic readings with too few (``missing``) or too many (``surplus``) raw zone rows.

    Readings are matched on ``sensor_id`` and the unparsed ``event_time``. Readings found only in
    the raw zone aren't reported, since topic retention removes old messages.
    """
    key_columns = ["sensor_id", "event_time"]
    topic_readings = decode_valid_messages(messages).select(
        *key_columns, lit(True).alias("is_sent")
    )
    raw_readings = file_readings(files).select(
        *key_columns, lit(False).alias("is_sent")
    )
    counts = (
        topic_readings.unionByName(raw_readings)
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            count_if("is_sent").alias("in_topic"),
            count_if(~col("is_sent")).alias("in_raw"),
        )
    )
    mismatch_type = when(col("in_raw") < col("in_topic"), "missing").otherwise(
        "surplus"
    )
    return counts.filter("in_topic > 0 AND in_topic != in_raw").withColumn(
        "verdict", mismatch_type
    )


def find_lost_readings(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the position and reading of each consumed message that is missing from ``files``.

    Readings are compared on all fields. Rows in the files are matched to the earliest messages by
    position, so only readings with fewer file rows than messages need to be sorted.
    """
    topic_readings = materialize(
        decode_valid_messages(messages).select(*POSITION_COLUMNS, *READING_FIELDS)
    )
    is_from_topic = col("msg_offset").isNotNull()
    shortfalls = (
        topic_readings.unionByName(
            file_readings(files).drop("file_name"), allowMissingColumns=True
        )
        .groupBy(*READING_FIELDS)
        .agg(
            count_if(is_from_topic).alias("n_sent"),
            count_if(~is_from_topic).alias("n_landed"),
        )
        .filter("n_landed < n_sent")
    )
    add_row_index = partial(scan, order=POSITION_COLUMNS, n_earlier=rows_before())
    indexed = apply_per_key(
        materialize(join_lookup(topic_readings, shortfalls, READING_FIELDS)),
        READING_FIELDS,
        add_row_index,
    )
    return indexed.filter("n_earlier >= n_landed").select(*topic_readings.columns)
