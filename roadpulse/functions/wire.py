"""Encoding and decoding of the JSON wire format used for readings in the topic and raw zone.

A valid reading is a single JSON object whose ``vehicleCount`` is a 32-bit integer literal and
whose speed and occupancy are numbers or ``"NaN"``, which decodes to null. Any field may be null
or missing, and unknown fields are ignored.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadpulse.schema import READING_SCHEMA

# Mapping from JSON field names to column names, in serialization order.
WIRE_FIELDS = {
    "sensorId": "sensor_id",
    "roadId": "road_id",
    "roadType": "road_type",
    "zone": "zone_name",
    "vehicleCount": "vehicle_count",
    "averageSpeed": "average_speed",
    "occupancyRate": "occupancy_rate",
    "eventTime": "event_time",
}
WIRE_SCHEMA = (
    "sensorId string, roadId string, roadType string, zone string, vehicleCount int, "
    "averageSpeed double, occupancyRate double, eventTime string"
)
KEEP_NULLS = {"ignoreNullFields": "false"}


class _Shape(NamedTuple):
    """A Spark type to parse, a JSON template that embeds a sentinel, and its extractor function."""

    type: str
    carrier: str
    carried: Callable[[Column], Column]

    def in_array(self) -> "_Shape":
        return _Shape(
            f"array<{self.type}>",
            f"[{self.carrier}]",
            lambda items: self.carried(get(items, 0)),
        )


_READING_TYPE = f"struct<{READING_SCHEMA}>"
_TEXT = _Shape("string", '"#"', lambda text: text)
_STRICT_OBJECT = _Shape(
    f"struct<{WIRE_SCHEMA}>", '{"zone":"#"}', lambda fields: fields["zone"]
)
# Parse speed and occupancy as variants to distinguish "NaN" from other strings.
_LENIENT_OBJECT = _STRICT_OBJECT._replace(
    type=_STRICT_OBJECT.type.replace("double", "variant")
)
_LENIENT_FIELDS = ("averageSpeed", "occupancyRate")
_ANY_OBJECT = _STRICT_OBJECT._replace(type="map<string, string>")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}


def wire_columns() -> list[Column]:
    """Return the eight reading columns, aliased to their JSON field names."""
    return [col(column).alias(field) for field, column in WIRE_FIELDS.items()]


def encode_reading(*lineage_cols: str) -> Column:
    """Serialize a reading as compact JSON, including null fields and ``lineage_cols``."""
    text = to_json(struct(*wire_columns(), *lineage_cols), KEEP_NULLS)
    # JSON has no infinity literal, but a number that overflows a double decodes to infinity.
    is_infinite = (F.abs("average_speed") == math.inf) | (
        F.abs("occupancy_rate") == math.inf
    )
    inf_pattern = f'("(?:{"|".join(_LENIENT_FIELDS)})":)"(-?)Infinity"'
    return when(
        is_infinite, regexp_replace(text, inf_pattern, r"$1$2\1e999")
    ).otherwise(text)


def decode_reading(text: Column) -> Column:
    """Parse ``text`` into a struct of the eight reading columns, or null if it is invalid.

    The lenient parse, which handles ``"NaN"``, runs only if the strict parse fails.
    """
    return coalesce(
        _parse_value(text, _STRICT_OBJECT).cast(_READING_TYPE),
        _evaluate_once(_parse_value(text, _LENIENT_OBJECT), _cast_numeric_fields).cast(
            _READING_TYPE
        ),
    )


def decode_array(text: Column) -> Column:
    """Return ``(reading, rejected_text)`` per element, or null if ``text`` isn't a JSON array.

    Arrays that match the strict schema are parsed in a single pass. Others fall back to
    per-element parsing, so a malformed element doesn't invalidate the rest.
    """

    def build_result(reading: Column, element: Column) -> Column:
        rejected_text = when(reading.isNull(), element)
        return struct(reading.alias("reading"), rejected_text.alias("rejected_text"))

    def decode_element(element: Column) -> Column:
        return _evaluate_once(
            decode_reading(element), lambda reading: build_result(reading, element)
        )

    strict_items = _parse_value(text, _STRICT_OBJECT.in_array())
    return coalesce(
        transform(
            strict_items,
            lambda item: build_result(item.cast(_READING_TYPE), lit("null")),
        ),
        transform(_element_texts(text), decode_element),
    )


def array_fields(text: Column) -> Column:
    """Return ``(name, kind)`` for each field of each object in a JSON array; null for non-arrays.

    ``kind`` is the inferred column type, or null for a JSON null. If an object has duplicate
    keys, the last value is used.
    """

    def infer_element_fields(element: Column) -> Column:
        return _infer_field_types(
            *(
                _parse_value(payload, _ANY_OBJECT)
                for payload in (element, _pad_quotes(element))
            )
        )

    objects = (
        _parse_value(payload, _ANY_OBJECT.in_array())
        for payload in (text, _pad_quotes(text))
    )
    fields = coalesce(
        zip_with(*objects, _infer_field_types),
        transform(_element_texts(text), infer_element_fields),
    )
    return flatten(array_compact(fields))


def _infer_field_types(values: Column, spaced_values: Column) -> Column:
    def infer_field(entry: Column, spaced_value: Column) -> Column:
        value = entry["value"]
        data_type = (
            when(spaced_value.startswith(" "), "string")
            .when(value.startswith("{"), "struct")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(
                value.rlike(r"^-?\d+$") & value.try_cast("bigint").isNotNull(), "bigint"
            )
            .when(value.isNotNull(), "double")
        )
        return struct(entry["key"].alias("name"), data_type.alias("kind"))

    def deduplicate_fields(fields: Column) -> Column:
        names, size = fields["name"], F.size(fields)
        last_occurrences = F.filter(
            fields,
            lambda field, i: ~array_contains(
                F.slice(names, i + 2, size), field["name"]
            ),
        )
        return when(F.size(array_distinct(names)) < size, last_occurrences).otherwise(
            fields
        )

    typed_fields = zip_with(map_entries(values), map_values(spaced_values), infer_field)
    return _evaluate_once(typed_fields, deduplicate_fields)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` references it repeatedly."""
    return transform(array(value), fn)[0]


def _parse_value(text: Column, shape: _Shape) -> Column:
    """Parse ``text`` as exactly one JSON value of ``shape.type``, or return null if it is invalid.

    Spark ignores trailing content after a complete value. To detect it, the text is wrapped between
    two sentinels in an array that must parse to exactly three items. The sentinel is the hash of
    the text, so the input can't forge it.
    """
    sentinel = xxhash64(text).cast("string")
    prefix, suffix = shape.carrier.split("#")
    envelope = concat(
        lit('{"items":[' + prefix),
        sentinel,
        lit(suffix + ","),
        text,
        lit("," + prefix),
        sentinel,
        lit(suffix + "]}"),
    )

    def extract_value(parsed: Column) -> Column:
        first, value, last = (get(parsed["items"], i) for i in range(3))
        is_well_formed = parsed["corrupt"].isNull() & (F.size(parsed["items"]) == 3)
        sentinels_match = (shape.carried(first) == sentinel) & (
            shape.carried(last) == sentinel
        )
        return when(is_well_formed & sentinels_match, value)

    schema = f"items array<{shape.type}>, corrupt string"
    return _evaluate_once(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_value
    )


def _cast_numeric_fields(loose: Column) -> Column:
    """Return ``loose`` with speed and occupancy cast to double, or null if either is mistyped."""
    fields = {field: loose[field] for field in WIRE_FIELDS}
    is_valid = loose.isNotNull()
    for field in _LENIENT_FIELDS:
        literal = coalesce(to_json(loose[field]), lit("null"))
        # A number that overflows a double becomes infinite and no longer serializes as a number.
        is_double = schema_of_variant(loose[field]) == "DOUBLE"
        fields[field] = when(is_double, loose[field].cast("double")).otherwise(
            literal.try_cast("double")
        )
        is_valid &= literal.isin("null", '"NaN"') | fields[field].isNotNull()
    return when(
        is_valid, struct(*[value.alias(field) for field, value in fields.items()])
    )


def _pad_quotes(text: Column) -> Column:
    """Insert a space after every double quote, marking string values with a leading space.

    The JSON stays valid. Spark strips the quotes from values parsed as strings, so without this
    marker a JSON string could be mistaken for any other type.
    """
    return replace(text, lit('"'), lit('" '))


def _element_texts(text: Column) -> Column:
    """Split the JSON array in ``text`` into the JSON text of each element."""

    def restore_quotes(element: Column, spaced_element: Column) -> Column:
        quoted = btrim(to_json(array(element)), lit("[]"))
        return when(spaced_element.startswith(" "), quoted).otherwise(
            coalesce(element, lit("null"))
        )

    elements = (
        _parse_value(payload, _TEXT.in_array()) for payload in (text, _pad_quotes(text))
    )
    return zip_with(*elements, restore_quotes)
