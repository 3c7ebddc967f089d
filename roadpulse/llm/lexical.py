"""Lexical string features as column expressions. All return 0 for an empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    replace,
)


def matches(text: Column, pattern: str) -> Column:
    """Count the matches of the regular expression ``pattern`` in ``text``."""
    return regexp_count(text, lit(pattern))


def match_rate(text: Column, pattern: str) -> Column:
    """Return the number of ``pattern`` matches per character of ``text``."""
    return matches(text, pattern) / greatest(length(text), lit(1))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return coalesce(aggregate(distinct_chars, lit(0.0), add_entropy_term), lit(0.0))
