"""Toxicity scoring with k-nearest neighbours over TF-IDF cosine similarity.

A text's terms are its words and their stems. Abuse is usually a few words in a long text, so with
the full vocabulary, neighbours match on language and topic rather than toxicity. Feature selection
therefore keeps only terms associated with the toxic label (Yang and Pedersen, 1997). An extra
dimension holds the total word count, which down-weights a single match in a long text.

*Plain* texts, which have words but none of the selected terms, all map to the same vector. They
are compared in a second vector space, with one dimension per word in the plain examples.
"""

import hashlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    rint,
    signum,
    size,
    try_divide,
)

from roadpulse.llm.batches import map_texts
from roadpulse.llm.kernels.arrays import HashSet, as_lists, count_pairs
from roadpulse.llm.kernels.block_max import BlockMaxIndex, SparseRows
from roadpulse.llm.kernels.full_scan import FullScanIndex
from roadpulse.llm.kernels.tokens import Tokens
from roadpulse.llm.training import Calibration, SampleLimits, labelled_sample
from roadpulse.session import materialize

# Stemming by truncation is language-independent.
_STEM_LENGTHS = (4, 5, 6, 7)
# Added to each neighbour's distance so that one identical example doesn't dominate the vote.
_DISTANCE_FLOOR = 0.05
_ENTRIES_SCHEMA = "array<struct<term: bigint, weight: double>>"
_COUNTS_SCHEMA = "array<struct<term: int, count: int>>"
_EVIDENCE_SCHEMA = "array<struct<example_id: bigint, label: int, similarity: double>>"


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF vectorizer over ``vocabulary`` that uses ``count`` to extract term counts."""

    vocabulary: HashSet
    count: Callable[[list[str], HashSet], tuple[np.ndarray, ...]]
    idf: np.ndarray

    def vectors(self, texts: list[str]) -> SparseRows:
        """Return unit vectors with sublinear TF scaling. A text with no words has no entries."""
        rows, terms, counts = self.count(texts, self.vocabulary)
        return SparseRows(len(texts), rows, terms, self.weigh(rows, terms, counts))

    def weigh(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Convert term ``counts`` to TF-IDF weights, L2-normalized per row."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class Examples:
    """The labelled examples in ascending order of id, indexed by their vectors in ``space``."""

    space: TfIdf
    index: BlockMaxIndex | FullScanIndex
    ids: np.ndarray
    labels: np.ndarray
    # Fallback index for plain texts: the plain examples, vectorized over all their words.
    plain: "Examples | None" = None

    def nearest(self, texts: list[str], k: int) -> pa.Array:
        """Return up to ``k`` examples per text with positive cosine similarity, highest first."""
        vectors = self.space.vectors(texts)
        evidence = self._evidence(vectors, k)
        plain_rows = np.flatnonzero(np.bincount(vectors.rows) == 1)
        if self.plain is None or not len(plain_rows):
            return evidence
        plain_evidence = self.plain.nearest([texts[row] for row in plain_rows], k)
        indices = np.arange(len(texts))
        indices[plain_rows] = len(texts) + np.arange(len(plain_rows))
        return pa.concat_arrays([evidence, plain_evidence]).take(indices)

    def _evidence(self, vectors: SparseRows, k: int) -> pa.Array:
        top_k_indices, similarities = self.index.search(vectors, k)
        rows, ranks = np.nonzero(similarities)
        indices = top_k_indices[rows, ranks]
        fields = [self.ids[indices], self.labels[indices], similarities[rows, ranks]]
        evidence = pa.StructArray.from_arrays(
            fields, ["example_id", "label", "similarity"]
        )
        return as_lists(rows, evidence, vectors.n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated k-nearest-neighbours classifier, fitted by ``fit_toxicity``."""

    examples: Broadcast
    neighbours: int
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``evidence`` (the nearest examples) and ``score`` (their calibrated vote).

        The search is exact, with ties broken by id. Only the full ``text`` is used, so duplicate
        rows and null ids are scored as usual. A plain text's evidence is its nearest plain
        examples by word-level cosine similarity. If it shares no words with them, it gets no
        evidence and the minimum score, as do null texts and texts with no words. Existing
        ``evidence`` and ``score`` columns are replaced; others pass through. There is no shuffle.
        """
        evidence = _find_nearest_neighbours(self.examples, self.neighbours)
        return docs.withColumn("evidence", evidence).withColumn(
            "score", self.calibration.probability(_weighted_vote(col("evidence")))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 7,
    min_significance: float | None = 15.0,
    max_terms: int = 50_000,
    limits: SampleLimits = SampleLimits(examples=15_000, characters=50_000_000),
) -> ToxicityModel:
    """Fit a k-NN model on the documents in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The examples are a ``labelled_sample`` within ``limits``, which also bounds the size of the
    broadcast index. Document frequencies are computed over all of ``docs``. The vocabulary is the
    ``max_terms`` terms most associated with toxicity, among those that occur mostly in toxic
    examples and have a G statistic of at least ``min_significance``; ``None`` disables both
    filters. Calibration uses leave-one-out votes. With no examples, every score is 0.5.
    """
    sample = labelled_sample(docs, labels, limits)
    vocabulary = _select_terms(sample, min_significance, max_terms)
    space = _fit_space(docs, vocabulary, _count_terms)
    term_index = _index(sample, space, BlockMaxIndex, k + 1)

    # Filtering on the text would require a second Python worker in every task reading these rows.
    plain_ids = materialize(
        sample.filter(size(_term_counts(space)) == 1).select("doc_id")
    )
    plain_sample = sample.join(broadcast(plain_ids), "doc_id", "left_semi")
    word_space = _fit_space(docs, _build_word_vocabulary(plain_sample), _count_words)
    word_index = _index(plain_sample, word_space, FullScanIndex, k + 1)
    examples = docs.sparkSession.sparkContext.broadcast(
        replace(term_index, plain=word_index)
    )

    other_examples = F.filter(
        "evidence", lambda example: example["example_id"] != col("doc_id")
    )
    votes = (
        sample.withColumn("evidence", _find_nearest_neighbours(examples, k + 1))
        .select(
            "doc_id",
            "label",
            _weighted_vote(F.slice(other_examples, 1, k)).alias("vote"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    calibration = Calibration.fit(votes["vote"].to_numpy(), votes["label"].to_numpy())
    return ToxicityModel(examples, k, calibration)


def _find_nearest_neighbours(examples: Broadcast, k: int) -> Column:
    return map_texts(
        "text", lambda texts: examples.value.nearest(texts, k), _EVIDENCE_SCHEMA
    )


def _weighted_vote(evidence: Column) -> Column:
    """Return the fraction of toxic neighbours, weighted by inverse cosine distance."""

    def sum_weights(examples: Column) -> Column:
        return aggregate(
            examples,
            lit(0.0),
            lambda acc, x: acc + 1 / (1 - x["similarity"] + _DISTANCE_FLOOR),
        )

    toxic = F.filter(evidence, lambda example: example["label"] == 1)
    return coalesce(try_divide(sum_weights(toxic), sum_weights(evidence)), lit(0.0))


def _extract_terms(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and of every stem shorter than its word."""
    rows, hashes = [tokens.rows], [tokens.hashes]
    for length in _STEM_LENGTHS:
        longer_tokens = np.flatnonzero(tokens.lengths > length)
        rows.append(tokens.rows[longer_tokens])
        hashes.append(tokens.stem_hashes(longer_tokens, length))
    return np.concatenate(rows), np.concatenate(hashes)


def _count_terms(texts: list[str], vocabulary: HashSet) -> tuple[np.ndarray, ...]:
    """Return rows, dimensions and counts of known terms, plus a last dimension for word count."""
    tokens = Tokens(texts)
    rows, hashes = _extract_terms(tokens)
    known, terms = vocabulary.find(hashes)
    word_count_dims = np.full(len(tokens.rows), len(vocabulary))
    return count_pairs(
        np.append(rows[known], tokens.rows), np.append(terms, word_count_dims)
    )


def _count_words(texts: list[str], vocabulary: HashSet) -> tuple[np.ndarray, ...]:
    """Return rows, dimensions and counts, with one dimension per vocabulary word."""
    tokens = Tokens(texts)
    known, words = vocabulary.find(tokens.hashes)
    return count_pairs(tokens.rows[known], words)


def _build_word_vocabulary(sample: DataFrame) -> HashSet:
    def hash_words(texts: list[str]) -> pa.Array:
        tokens = Tokens(texts)
        return as_lists(tokens.rows, tokens.hashes.view(np.int64), len(texts))

    words = sample.select(
        explode(map_texts("text", hash_words, "array<bigint>")).alias("word")
    )
    return HashSet(words.distinct().toArrow()["word"].to_numpy().view(np.uint64))


def _select_terms(
    sample: DataFrame, min_significance: float | None, max_terms: int
) -> HashSet:
    def compute_term_weights(texts: list[str]) -> pa.Array:
        rows, hashes = _extract_terms(Tokens(texts))
        unique_hashes, term_indices = np.unique(hashes, return_inverse=True)
        rows, term_indices, counts = count_pairs(rows, term_indices)
        terms = unique_hashes[term_indices].view(np.int64)
        return _as_entries(SparseRows(len(texts), rows, terms, 1 + np.log(counts)))

    n_examples, n_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    prior = (n_toxic + 0.5) / (n_examples + 1)
    # Round to multiples of a power of two so that floating-point sums are order-independent.
    weight = rint(col("weight") * 64) / 64
    counts = (
        sample.select(
            "label", inline(map_texts("text", compute_term_weights, _ENTRIES_SCHEMA))
        )
        .groupBy("term")
        .agg(F.sum(weight).alias("seen"), F.sum(weight * col("label")).alias("toxic"))
    )

    def g_test_term(observed: Column, class_prior: float) -> Column:
        return coalesce(
            observed * log(observed / (col("seen") * class_prior)), lit(0.0)
        )

    toxic, total = col("toxic"), col("seen")
    g_statistic = 2 * (
        g_test_term(toxic, prior) + g_test_term(total - toxic, 1 - prior)
    )
    ranked = counts.withColumn(
        "significance", signum(toxic - total * prior) * g_statistic
    )
    if min_significance is not None:
        ranked = ranked.filter(
            (col("significance") >= min_significance) & (2 * toxic >= total)
        )
    top_terms = ranked.orderBy(desc("significance"), "term").limit(max_terms).toArrow()
    return HashSet(top_terms["term"].to_numpy().view(np.uint64))


def _fit_space(docs: DataFrame, vocabulary: HashSet, count_fn: Callable) -> TfIdf:
    def get_term_indices(texts: list[str]) -> pa.Array:
        rows, terms, _ = count_fn(texts, vocabulary)
        return as_lists(rows, terms, len(texts))

    # Append a sentinel term to every document to get the corpus size in the same scan.
    sentinel_term = len(vocabulary) + 1
    doc_terms = array_append(
        map_texts("text", get_term_indices, "array<bigint>"), sentinel_term
    )
    counts = (
        docs.select(explode(doc_terms).alias("term")).groupBy("term").count().toArrow()
    )
    doc_frequencies = np.zeros(sentinel_term + 1)
    doc_frequencies[counts["term"].to_numpy()] = counts["count"].to_numpy()
    idf = 1 + np.log(
        (1 + doc_frequencies[sentinel_term]) / (1 + doc_frequencies[:sentinel_term])
    )
    return TfIdf(vocabulary, count_fn, idf)


def _term_counts(space: TfIdf) -> Column:
    """Return each text's ``(term, count)`` pairs, which use half the memory of its vector."""
    vocabulary = space.vocabulary
    count_fn = space.count

    def count_batch(texts: list[str]) -> pa.Array:
        rows, *fields = count_fn(texts, vocabulary)
        pairs = pa.StructArray.from_arrays(
            [f.astype(np.int32) for f in fields], ["term", "count"]
        )
        return as_lists(rows, pairs, len(texts))

    return map_texts("text", count_batch, _COUNTS_SCHEMA)


def _index(sample: DataFrame, space: TfIdf, index_type: type, k: int) -> Examples:
    vectors, ids, labels = _collect_top_k_candidates(sample, space, k)
    return Examples(space, index_type(vectors, len(space.idf)), ids, labels)


def _as_entries(vectors: SparseRows) -> pa.Array:
    pairs = pa.StructArray.from_arrays(
        [vectors.terms, vectors.weights], ["term", "weight"]
    )
    return as_lists(vectors.rows, pairs, vectors.n_rows)


def _collect_top_k_candidates(
    sample: DataFrame, space: TfIdf, k: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the vectors, ids and labels of examples that can rank in the top ``k``, in id order.

    Only the first ``k`` examples with the same vector qualify. Vectors are written directly to
    preallocated arrays, since sorting or filtering would copy the entire table.
    """
    df = sample.select(
        col("doc_id").cast("bigint"), "label", _term_counts(space).alias("counts")
    )
    ids, labels, term_counts = df.toArrow().columns
    ids, labels = ids.to_numpy(), labels.to_numpy()
    n_entries = sum(len(chunk.values) for chunk in term_counts.chunks)
    terms = np.empty(n_entries, np.int32)
    weights = np.empty(n_entries)
    digest_counts, selected, ends = Counter(), [], [0]
    for row in np.argsort(ids).tolist():
        row_terms, counts = (
            field.to_numpy() for field in term_counts[row].values.flatten()
        )
        span = slice(ends[-1], ends[-1] + len(counts))
        terms[span], weights[span] = row_terms, space.weigh(
            np.zeros_like(counts), row_terms, counts
        )
        digest = hashlib.sha256(
            terms[span].tobytes() + weights[span].tobytes()
        ).digest()
        digest_counts[digest] += 1
        if digest_counts[digest] <= k:
            selected.append(row)
            ends.append(span.stop)
    rows = np.repeat(
        np.arange(len(selected), dtype=np.min_scalar_type(len(selected))), np.diff(ends)
    )
    vectors = SparseRows(len(selected), rows, terms[: ends[-1]], weights[: ends[-1]])
    return vectors, ids[selected], labels[selected]
