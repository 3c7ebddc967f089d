"""Credential detection in text, using only Spark SQL on the executors.

A broad regex extracts *candidates*. Most are long words, checksums, ids or placeholders, so a
random forest trained on labelled findings classifies which are secrets. A long value may be a
single secret, or a URL or list of settings that contains one, so its *parts* are also extracted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from roadpulse.llm.lexical import entropy, matches, match_rate
from roadpulse.llm.training import bounded_sample
from roadpulse.llm.trees import Ensemble, fit_random_forest

# Candidates longer than this many characters are also scanned for parts.
_LONG_VALUE_THRESHOLD = 64

_CANDIDATE_FORMS = (
    # A quoted value that could be a password.
    r"""(?<=["'])[!#-&(-~]{8,}+(?=["'])""",
    # The password in a URL or a connection string.
    r"(?<=:)[!$-&(-.0-9;=A-Z_a-z~]{8,}+(?=@)",
    # An unquoted value in a shell or config file assignment.
    r"(?<=[A-Za-z0-9_]=)[!#-&(-~]{8,}+(?![!-~])",
    # A long sequence of the characters used in keys and tokens.
    r"[A-Za-z0-9_+/-]{16,}+={0,2}",
)
# Match a long unquoted value even if it ends at a quote, to avoid rescanning from each "=" in it.
_LONG_BARE_VALUE = rf"(?<=[A-Za-z0-9_]=)[!#-&(-~]{{{_LONG_VALUE_THRESHOLD + 1},}}+"
CANDIDATE_PATTERN = "|".join([_LONG_BARE_VALUE, *_CANDIDATE_FORMS])
# Match only short values inside a long one, so another long match can't mask the nested tokens.
_PART_PATTERN = "|".join(_CANDIDATE_FORMS).replace(
    "{8,}", f"{{8,{_LONG_VALUE_THRESHOLD}}}"
)
FINDING_COLUMNS = ("candidate", "before", "after", "path")
_DOCUMENT_KEY = ("doc_id", "path", "digest")

# Context keywords that suggest a value is a credential, an identifier or a placeholder.
_CREDENTIAL_WORDS = "auth|bearer|credential|key|passw|private|pwd|secret|token"
_IDENTIFIER_WORDS = (
    "checksum|commit|digest|etag|hash|md5|revision|sha[0-9]|uuid|(?<![a-z])id\\b"
)
_PLACEHOLDER_WORDS = "changeme|dummy|example|placeholder|sample|xxxx|your"
_URL_USER_PATTERN = r"://[^\s/:@]*:$"
# Path substrings that usually indicate real credentials and dummy credentials, respectively.
_SETTINGS_PATHS = "conf|credential|env|properties|secret|settings|ya?ml"
_SAMPLE_PATHS = "docs|example|fixture|lock|readme|sample|test|vendor"

_CONTEXT_CHARACTERS = 40
# The context spans two adjacent candidates, since a secret's long name is itself a candidate.
_CONTEXT_PIECES = 5
_SHORTEST_WORD, _LONGEST_WORD = 3, 12


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: Ensemble
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being a secret, to rows from ``find_candidates``."""
        features_df = findings.withColumns(_build_features(self.dictionary))
        return features_df.select(
            *findings.columns, self.forest.probability().alias("score")
        )


def find_common_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 12 letters (a-z) in the corpus."""
    pattern = (
        rf"(?<![\p{{L}}\d])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\p{{L}}\d])"
    )
    words = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    ranked = words.groupBy("word").count().orderBy(desc("count"), "word")
    return [row.word for row in ranked.limit(size).collect()]


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 24,
    max_depth: int = 6,
    max_examples: int = 20_000,
) -> SecretModel:
    """Train on rows with the ``FINDING_COLUMNS`` and a ``label`` (1 for secret, 0 for non-secret).

    Samples up to ``max_examples`` distinct rows. Null strings are treated as empty, and other
    labels are ignored. With no examples, every candidate scores 0.5 and is therefore reported.
    """
    string_cols = (coalesce(name, lit("")).alias(name) for name in FINDING_COLUMNS)
    valid_findings = findings.filter(col("label").isin(0, 1)).select(
        *string_cols, "label"
    )
    words = tuple(sorted({word.lower() for word in dictionary if word.isalpha()}))
    features = _build_features(words)
    examples = bounded_sample(valid_findings, max_examples).withColumns(features)
    return SecretModel(
        fit_random_forest(examples, list(features), n_trees, max_depth), words
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and the ``FINDING_COLUMNS`` for every candidate.

    Character offsets are zero-based and ``end`` is exclusive. ``path`` names the column holding
    each text's source path. Only candidates and their context are shuffled.
    """
    return _find(docs, path, with_parts=False).select(
        "doc_id", "start", "end", *FINDING_COLUMNS
    )


def _find(docs: DataFrame, path: str | None, with_parts: bool) -> DataFrame:
    """Extract candidates as in ``find_candidates``, including each text's ``digest``.

    If ``with_parts`` is set, a text with a long candidate gets a second pass, which duplicates
    its short candidates.
    """

    def split_by(pattern: str) -> Column:
        # A single regex pass yields pieces that alternate between unmatched text and candidates.
        text = replace("text", lit("\0"), lit(" "))
        return split(regexp_replace(text, pattern, "\0$0\0"), "\0")

    def build_scan_passes(pieces: Column) -> Column:
        long_values = F.filter(
            pieces, lambda x, i: (i % 2 == 1) & (length(x) > _LONG_VALUE_THRESHOLD)
        )
        both_passes = array(pieces, split_by(_PART_PATTERN))
        return when(lit(with_parts) & (F.size(long_values) > 0), both_passes).otherwise(
            array(pieces)
        )

    source_path = coalesce(col(path).cast("string"), lit("")) if path else lit("")
    scan_passes = flatten(
        transform(array(split_by(CANDIDATE_PATTERN)), build_scan_passes)
    )
    texts = docs.select(
        "doc_id",
        source_path.alias("path"),
        xxhash64("text").alias("digest"),
        posexplode(scan_passes).alias("reading", "pieces"),
    )

    def build_finding(candidate: Column, index: Column) -> Column:
        def get_context(offset: int) -> Column:
            offsets = range(offset, offset + _CONTEXT_PIECES)
            return concat_ws("", *(get("pieces", index + step) for step in offsets))

        before = get_context(-_CONTEXT_PIECES)
        after = get_context(1)
        fields = struct(
            index.alias("number"),
            (length(get("pieces", index - 1)) + length(candidate)).alias("advance"),
            candidate.alias("candidate"),
            right(before, lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(after, lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        return when(index % 2 == 1, fields)

    key_cols = [*_DOCUMENT_KEY, "reading"]
    findings = texts.select(
        *key_cols, inline(array_compact(transform("pieces", build_finding)))
    )
    end = F.sum("advance").over(Window.partitionBy(*key_cols).orderBy("number"))
    start = end - length("candidate")
    return findings.distinct().select(
        "doc_id", "digest", start.alias("start"), end.alias("end"), *FINDING_COLUMNS
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, start, end, score)`` for each candidate scoring at least ``threshold``.

    Texts are scanned in full, and the output omits the secret values. Null and empty texts yield
    no findings, a null path is treated as empty, and a null id is reported as null. Rows are
    deduplicated on id, path and text. Other columns are ignored. A value is scored whole
    regardless of length, and its parts are reported only if the whole value is not.
    """
    scored = model.score(_find(docs, path, with_parts=True))
    # A plain filter would be pushed down, duplicating the feature expressions in every tree branch.
    secret_score = when(col("score") >= threshold, array("score"))
    secrets = scored.select(
        *_DOCUMENT_KEY, "start", "end", explode(secret_score).alias("score")
    )

    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
        "start", desc("end"), desc("score")
    )
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = secrets.withColumn("reach", zeroifnull(max_previous_end)).filter(
        "`end` > reach"
    )
    return outermost.select("doc_id", "start", "end", "score")


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    candidate = col("candidate")
    path = lower("path")
    # Only context on the same line as the candidate is relevant to classifying it.
    before = lower(substring_index("before", "\n", -1))
    context = concat_ws(" ", before, lower(substring_index("after", "\n", 1)))
    return {
        "length": length(candidate),
        "entropy": entropy(candidate),
        "digits": match_rate(candidate, r"\d"),
        "case_transitions": match_rate(candidate, "[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": match_rate(candidate, r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "symbol_transitions": match_rate(
            candidate, r"\p{Alnum}(?=\p{Punct})|\p{Punct}(?=\p{Alnum})"
        ),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        "placeholder_parts": matches(lower(candidate), _PLACEHOLDER_WORDS),
        "assigned": matches(before, r"""[=:]\s*["']?$"""),
        "credential_words": matches(before, f"{_CREDENTIAL_WORDS}|{_URL_USER_PATTERN}"),
        "identifier_words": matches(context, _IDENTIFIER_WORDS),
        "placeholder_words": matches(context, _PLACEHOLDER_WORDS),
        "settings_path": matches(path, _SETTINGS_PATHS),
        "sample_path": matches(path, _SAMPLE_PATHS),
    }


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Return the fraction of the candidate's characters covered by words in ``dictionary``."""
    words = ", ".join(f"'{word}'" for word in dictionary) or "NULL"
    return expr(f"""
        aggregate(
            transform(
                regexp_extract_all(lower(candidate), '(?=([a-z]{{0,{_LONGEST_WORD}}}))', 1),
                letters -> IF(length(letters) < {_SHORTEST_WORD}, 0, array_max(transform(
                    sequence({_SHORTEST_WORD}, length(letters)),
                    size -> IF(left(letters, size) IN ({words}), size, 0)
                )))
            ),
            named_struct('covered', 0, 'ahead', 0),
            (so_far, longest) -> named_struct(
                'covered', so_far.covered + IF(greatest(so_far.ahead, longest) > 0, 1, 0),
                'ahead', greatest(so_far.ahead, longest) - 1
            ),
            total -> total.covered / greatest(length(candidate), 1)
        )
        """)
