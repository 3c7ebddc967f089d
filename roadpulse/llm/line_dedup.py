"""Passage deduplication using content-defined chunking of lines, in pure Spark SQL.

Each pair of adjacent lines gets a rolling hash of its two line hashes. A chunk boundary falls
between the lines if that hash is a strict local minimum or is unique in the corpus. Neither rule
depends on a passage's position, so all its occurrences are chunked the same way. The first rule
splits long passages so that partial duplicates can match. The second places a boundary exactly
between a repeated passage and the surrounding text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    flatten,
    get,
    inline,
    lag,
    lead,
    length,
    lit,
    min_by,
    pmod,
    rank,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from roadpulse.llm.rows import pack_rows, row_key, unpack_rows
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.session import materialize

# Frequent chunks are salted into groups of about this size to limit skew.
_COPIES_PER_SALT = 256


def dedup_lines(
    docs: DataFrame, min_characters: int = 50, paragraph_words: int | None = 50
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add the removed line count as ``lines_removed``.

    Lines are split on line feeds. A multi-line chunk is a duplicate if it is byte-identical to an
    earlier chunk, or to the lines at the earliest occurrence of its first line pair. Occurrences
    are ordered by ``doc_id`` (nulls last), then line number, so the corpus keeps every line at
    least once. A line of more than ``paragraph_words`` words is treated as an unwrapped paragraph
    and also forms its own chunk; ``None`` disables this. Other single lines are kept. A run of
    identical lines is one chunk because its pair hashes all tie. Adjacent duplicates, however
    short, are removed together if they total at least ``min_characters`` non-whitespace characters.

    Every row is returned. Null and empty texts are unchanged, and a fully duplicated text becomes
    empty. Rows that are equal in all columns count as one document and get the same result. Other
    columns pass through, but an existing ``lines_removed`` column is overwritten.
    """
    rows = _with_removals(docs, min_characters, paragraph_words)
    return unpack_rows(rows, text=_remaining_text(), lines_removed=_n_removed())


def drop_repeated_chunks(
    docs: DataFrame, min_characters: int = 50, paragraph_words: int | None = 50
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but keep the schema and drop rows with no lines left."""
    rows = _with_removals(docs, min_characters, paragraph_words)
    all_lines_removed = _n_removed().eqNullSafe(array_size("lines"))
    return unpack_rows(rows.filter(~all_lines_removed), text=_remaining_text())


def _with_removals(
    docs: DataFrame, min_characters: int, paragraph_words: int | None
) -> DataFrame:
    """Pack each row and add its ``lines`` and ``removed`` line numbers, if it has any removals.

    Both joins compute the join key from whole rows, so their corpus shuffles are identical and
    Spark reuses a single exchange.
    """
    rows = pack_rows(docs)
    spans = _chunk_spans(_find_repeated_hashes(rows, paragraph_words))
    chunks = _chunk_texts(rows.join(spans, row_key() == col("key")))
    duplicates = _find_duplicate_chunks(
        chunks.withColumn("weight", _count_non_whitespace(min_characters))
    )
    removals = _select_lines_to_remove(duplicates, min_characters)

    joined = rows.join(removals, row_key() == col("key"), "left")
    return joined.withColumn("lines", when(col("removed").isNotNull(), _split_lines()))


def _split_lines() -> Column:
    return split("row.text", "\n")


def _chunk_position() -> Column:
    return struct("key", "first_line")


def _find_repeated_hashes(rows: DataFrame, paragraph_words: int | None) -> DataFrame:
    """Find repeated line pair (``n_lines`` 2) and paragraph (1) hashes and where each first occurs."""

    def build_fingerprint(index: Column, n_lines: int, hash_col: Column) -> Column:
        first_line = (index + 1).alias("first_line")
        return struct(first_line, lit(n_lines).alias("n_lines"), hash_col.alias("hash"))

    def fingerprint_line_pair(line_hash: Column, index: Column) -> Column:
        # Cyclic polynomial hash (Buzhash): rotate this line's hash, then XOR it with the next.
        rotated = shiftleft(line_hash, 1).bitwiseOR(shiftrightunsigned(line_hash, 63))
        return build_fingerprint(index, 2, rotated.bitwiseXOR(get("hashes", index + 1)))

    def fingerprint_paragraph(line: Column, index: Column) -> Column:
        is_paragraph = line.rlike(rf"^\s*+(?:\S++\s++){{{paragraph_words}}}\S")
        return build_fingerprint(index, 1, when(is_paragraph, get("hashes", index)))

    fingerprint_arrays = [transform("hashes", fingerprint_line_pair)]
    if paragraph_words is not None:
        fingerprint_arrays.append(transform("lines", fingerprint_paragraph))
    fingerprints = materialize(
        rows.select(row_key().alias("key"), _split_lines().alias("lines"))
        .withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
        .select("key", inline(concat(*fingerprint_arrays)))
        .filter(col("hash").isNotNull())
    )
    stats = fingerprints.groupBy("hash").agg(
        F.min(_chunk_position()).alias("earliest"),
        F.max(_chunk_position()).alias("latest"),
        ceil(count("*") / _COPIES_PER_SALT).alias("salts"),
    )
    return join_lookup(
        fingerprints, stats.filter("earliest != latest").drop("latest"), ["hash"]
    ).distinct()


def _chunk_spans(fingerprints: DataFrame) -> DataFrame:
    """Collect each document's ``spans``: its chunks and the line ranges later chunks may repeat."""
    window = Window.partitionBy("key", "n_lines").orderBy("first_line")
    line = col("first_line")
    hash_col = col("hash")
    is_interior = lead(line).over(window) - lag(line).over(window) == 2
    is_local_min = (hash_col < lag(hash_col).over(window)) & (
        hash_col < lead(hash_col).over(window)
    )
    is_line_pair = col("n_lines") == 2
    non_boundaries = (
        fingerprints.repartition("key")
        .withColumn(
            "cut", coalesce(is_line_pair & is_interior & is_local_min, lit(False))
        )
        .filter("NOT cut")
    )
    # Gaps and islands: consecutive line pairs share a chunk id, and each paragraph gets its own.
    chunk_id = when(is_line_pair, line - row_number().over(window)).otherwise(line)
    chunks = (
        non_boundaries.withColumn("chunk", chunk_id)
        .groupBy("key", "n_lines", "chunk")
        .agg(
            F.min(line).alias("first_line"),
            *(min_by(name, line).alias(name) for name in ("earliest", "salts")),
            (F.max(line) - F.min(line) + col("n_lines")).alias("size"),
        )
    )

    def build_span(position: Column, is_chunk: bool) -> Column:
        span = struct(
            position["first_line"].alias("first_line"),
            col("size").alias("n_lines"),
            lit(is_chunk).alias("is_chunk"),
            "salts",
        )
        return struct(position["key"].alias("key"), span.alias("span"))

    spans = array(
        build_span(_chunk_position(), True), build_span(col("earliest"), False)
    )
    return (
        chunks.select(inline(spans))
        .groupBy("key")
        .agg(collect_set("span").alias("spans"))
    )


def _chunk_texts(rows_with_spans: DataFrame) -> DataFrame:
    def with_content(span: Column) -> Column:
        lines = F.slice("lines", span["first_line"], span["n_lines"])
        return span.withField("content", array_join(lines, "\n"))

    lines = rows_with_spans.select("key", "spans", _split_lines().alias("lines"))
    return lines.select("key", inline(transform("spans", with_content)))


def _count_non_whitespace(limit: int) -> Column:
    """Count the non-whitespace characters in ``content``, capped at ``limit``."""
    reaches_limit = col("content").rlike(rf"^(?:\s*+\S){{{limit}}}")
    return when(reaches_limit, limit).otherwise(
        length(regexp_replace("content", r"\s+", ""))
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return the position, ``n_lines`` and ``weight`` of each chunk that repeats earlier content.

    Chunks are partitioned by content, with frequent ones salted. Only the first chunk per salt
    keeps its content for the second shuffle, which deduplicates across salts.
    """

    def is_first_in(*partition_cols: Column | str) -> Column:
        return (
            rank().over(
                Window.partitionBy(*partition_cols).orderBy("key", "first_line")
            )
            == 1
        )

    salt = pmod(xxhash64("key", "first_line"), "salts")
    return (
        chunks.withColumn("is_first", is_first_in("content", salt))
        .withColumn(
            "content", when(col("is_first") & (col("salts") > 1), col("content"))
        )
        .filter("content IS NOT NULL OR NOT is_first")
        .withColumn(
            "stays", is_first_in("content", when(~col("is_first"), _chunk_position()))
        )
        .filter("is_chunk AND NOT (is_first AND stays)")
        .select("key", "first_line", "n_lines", "weight")
    )


def _select_lines_to_remove(duplicates: DataFrame, min_characters: int) -> DataFrame:
    """Collect each document's sorted line numbers from duplicate runs meeting ``min_characters``."""
    window = Window.partitionBy("key").orderBy("first_line", desc("n_lines"))
    prev_max_line = F.max("last_line").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        duplicates.withColumn("last_line", col("first_line") + col("n_lines") - 1)
        .withColumn("reach", zeroifnull(prev_max_line))
        # Avoid double-counting a paragraph inside a duplicate chunk, or a chunk of a duplicate row.
        .filter("last_line > reach")
        .withColumn("run", count_if(col("first_line") > col("reach") + 1).over(window))
        .groupBy("key", "run")
        .agg(
            sequence(F.min("first_line"), F.max("last_line")).alias("numbers"),
            F.sum("weight").alias("weight"),
        )
        .filter(col("weight") >= min_characters)
    )
    removed = array_sort(flatten(collect_list("numbers")))
    return runs.groupBy("key").agg(removed.alias("removed"))


def _n_removed() -> Column:
    return zeroifnull(array_size("removed"))


def _remaining_text() -> Column:
    """Rebuild the text from ``lines``, skipping the line numbers in ``removed``."""
    lower_bounds = concat(array(lit(0)), "removed")
    upper_bounds = concat("removed", array(size("lines") + 1))
    slices = zip_with(
        lower_bounds, upper_bounds, lambda a, b: F.slice("lines", a + 1, b - a - 1)
    )
    return coalesce(array_join(flatten(slices), "\n"), "row.text")
