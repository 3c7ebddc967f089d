"""Detect near-duplicate embeddings with an exact, pivot-partitioned range join.

For unit vectors, a cosine similarity of at least ``t`` means a Euclidean distance of at most
``r = sqrt(2 - 2t)``. Each vector is assigned to the Voronoi cell of its nearest pivot, its *home*
cell. If a matching pair spans two cells, the vectors' distances to the hyperplane bisecting the two
pivots sum to at most ``r`` (a tighter, Euclidean form of the triangle inequality). At least one is
therefore within ``r / 2`` of the boundary. Replicating it to the other cell lets each cell be
joined independently.

Vectors within ``r / 2`` of their pivot form the cell's *core*. By the triangle inequality they all
match each other, so their links are counted without pairwise comparison. A large cluster of near
duplicates tends to get a pivot at its centroid, making its cost linear rather than quadratic.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    first,
    forall,
    get,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from roadpulse.llm.batches import map_arrays, pieces
from roadpulse.llm.groups import with_component_summary, with_slices
from roadpulse.llm.kernels.arrays import UnionFind, as_lists
from roadpulse.llm.training import bounded_sample
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.session import materialize

_CELL_KEY = ("label", "length", "cell")
_MAX_PIVOT_BYTES = 32 * 2**20
_ROW_BATCH_SIZE = 256
# Allows for floating-point error in the distance to a cell boundary.
_TOLERANCE = 1e-7


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 512,
    max_pivots: int = 4096,
    slice_rows: int = 4096,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Rows with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``min_cosine``; the search is exact. ``n_links`` counts a row's direct links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that id
    is its own. A row has no links if its label is null, or if its vector is null, empty, all zeros
    or contains a null or non-finite value. Duplicate rows count separately and link to each other.
    A null id is never chosen to identify a component and is never kept. Other columns are ignored.

    One pivot is sampled per ``cell_rows`` vectors of the most common label, capped at
    ``max_pivots`` and 32 MB. Identical vectors are deduplicated before the join, and cells larger
    than ``slice_rows`` are split into tiles. None of this affects the result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    keyed_df = vectors.select(
        "vec_id", "label", "embedding", _content_key().alias("node")
    )
    valid_df = keyed_df.filter(col("node").isNotNull())
    distinct_df = materialize(
        valid_df.groupBy("node").agg(
            first("label").alias("label"),
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
        )
    )
    pivots = _choose_pivots(distinct_df, min_cosine, cell_rows, max_pivots)
    joined_df = materialize(_join_cells(distinct_df, pivots, min_cosine, slice_rows))
    matches = joined_df.drop("core").unionByName(
        _links_in_cores(distinct_df, joined_df)
    )

    duplicate_links = distinct_df.select("node", (col("copies") - 1).alias("n_links"))
    degrees = matches.select("node", "n_links").union(duplicate_links).groupBy("node")
    degrees = degrees.agg(F.sum("n_links").alias("n_links"))
    clustered_df = with_component_summary(
        join_lookup(valid_df.select("vec_id", "node"), degrees, ["node"]),
        matches.filter(col("node") != col("other")),
        F.min("vec_id").alias("component_id"),
    )
    invalid_df = keyed_df.filter(col("node").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    result = clustered_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    is_representative = col("vec_id") == col("component_id")
    return result.withColumn("kept", coalesce(is_representative, lit(False)))


def _content_key() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if either is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in (1, 2))
    return when(
        is_valid, unhex(concat(*(lpad(hex_hash, 16, "0") for hex_hash in hashes)))
    )


def _unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, scaling first to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_length(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding length."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _unit_vectors(embeddings.take(rows))


def _choose_pivots(
    distinct_df: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
) -> dict[int, np.ndarray]:
    """Sample pivots, keyed by dimension. Nearby pivots are merged to limit replication."""
    group_counts = distinct_df.groupBy(
        "label", size("embedding").alias("length")
    ).count()
    max_count, max_dim = group_counts.agg(F.max("count"), F.max("length")).first()
    n_pivots = min(
        (max_count or 0) // cell_rows,
        max_pivots,
        _MAX_PIVOT_BYTES // (8 * (max_dim or 1)),
    )
    sample = bounded_sample(distinct_df.select("embedding"), n_pivots).toArrow()
    candidates = _group_by_length(sample["embedding"].combine_chunks())
    return {
        vectors.shape[1]: _merge_close_pivots(vectors, min_cosine)
        for _, vectors in candidates
    }


def _merge_close_pivots(candidates: np.ndarray, min_cosine: float) -> np.ndarray:
    """Pick well-separated candidates by descending degree; return their neighborhood centroids."""
    # Cosine similarity at twice the maximum link distance.
    merge_threshold = min(4 * min_cosine - 3, 0.999)
    pivots = []
    is_eligible = np.ones(len(candidates), bool)
    n_links = np.array(
        [np.count_nonzero(candidates @ vector >= min_cosine) for vector in candidates]
    )
    for row in np.argsort(-n_links, kind="stable"):
        if is_eligible[row]:
            cosines = candidates @ candidates[row]
            centroid = candidates[cosines >= min_cosine - _TOLERANCE].sum(axis=0)
            pivots.append(centroid / np.linalg.norm(centroid))
            is_eligible &= cosines < merge_threshold
    return np.array(pivots)


def _assign_cells(
    embeddings: pa.ListArray, pivots: dict[int, np.ndarray], radius: float
) -> pa.Array:
    """Return each vector's ``cells`` and a ``central`` flag, true within ``radius`` of its pivot.

    The home cell is listed first, followed by every cell whose boundary is within ``radius``.
    """
    all_rows = []
    all_cells = []
    is_central = np.zeros(len(embeddings), bool)
    for rows, unit_vectors in _group_by_length(embeddings):
        centroids = pivots.get(unit_vectors.shape[1], np.eye(1, unit_vectors.shape[1]))
        cosines = unit_vectors @ centroids.T
        home_cells = cosines.argmax(axis=1)
        max_cosines = cosines.max(axis=1)
        is_central[rows] = max_cosines >= 1 - radius**2 / 2 + _TOLERANCE
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
        )
        needs_replica = (
            max_cosines[:, None] - cosines <= radius * pivot_distances + _TOLERANCE
        )
        needs_replica[np.arange(len(rows)), home_cells] = False
        replica_rows, replica_cells = np.nonzero(needs_replica)
        all_rows += [rows, rows[replica_rows]]
        all_cells += [home_cells, replica_cells]
    rows = np.concatenate(all_rows)
    cells = np.concatenate(all_cells).astype(np.int32)
    order = np.argsort(rows, kind="stable")
    cell_lists = as_lists(rows[order], cells[order], len(embeddings))
    return pa.StructArray.from_arrays([cell_lists, is_central], ["cells", "central"])


def _join_cells(
    distinct_df: DataFrame,
    pivots: dict[int, np.ndarray],
    min_cosine: float,
    slice_rows: int,
) -> DataFrame:
    """Return each vector's link count and component representative (``other``) per tile.

    Links within a core are excluded. Each core vector gets one row with its cell id in ``core``.
    """
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)
    radius = math.sqrt(2 - 2 * min_cosine) / 2

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        chunks = pieces(embeddings, pc.list_value_length(embeddings).to_numpy())
        return pa.concat_arrays(
            [_assign_cells(chunk, broadcast_pivots.value, radius) for chunk in chunks]
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    assignment = map_arrays(
        "embedding", assign_batch, "struct<cells: array<int>, central: boolean>"
    )
    members = distinct_df.withColumn("place", assignment).select(
        *distinct_df.columns,
        "place.*",
        size("embedding").alias("length"),
        explode_outer("place.cells").alias("cell"),
    )
    tiles = _into_tiles(members, slice_rows).groupBy(*_CELL_KEY, "tile")
    return tiles.applyInArrow(
        join_tile, "node binary, n_links bigint, other binary, core int"
    )


def _links_in_cores(distinct_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Return each core vector's link count within its core and its representative (``other``)."""
    metadata = distinct_df.select(
        "node", "label", size("embedding").alias("length"), "copies"
    )
    members = (
        joined_df.select("node", col("core").alias("cell"))
        .dropna()
        .join(metadata, "node")
    )
    cores = members.groupBy(*_CELL_KEY).agg(
        F.sum("copies").alias("size"), F.min("node").alias("other")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return join_lookup(members, cores, _CELL_KEY).select("node", n_links, "other")


def _into_tiles(members: DataFrame, slice_rows: int) -> DataFrame:
    """Split each cell into a tile grid: home vectors along the rows, non-core along the columns.

    Each member is replicated to every ``tile`` where it is on the row side (``is_resident``) or
    the column side (``is_partner``) of the join.
    """
    is_home_cell = col("cell") == get("cells", 0)
    in_core = is_home_cell & col("central")
    sliced_df = with_slices(
        members, _CELL_KEY, slice_rows, down=is_home_cell, across=~in_core
    )
    row_slice, column_slice = (
        pmod(F.hash("node"), count_col) for count_col in ("down", "across")
    )

    def build_tiles(count_col: str, to_tile: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), to_tile)

    column_tiles = build_tiles("down", lambda row: array(row, column_slice))
    row_tiles = build_tiles("across", lambda column: array(row_slice, column))
    combined_tiles = array_union(column_tiles, row_tiles)
    tiles = (
        when(in_core, row_tiles)
        .when(is_home_cell, combined_tiles)
        .otherwise(column_tiles)
    )
    return sliced_df.withColumn("tile", explode(tiles)).select(
        *members.drop("cells", "central").columns,
        "tile",
        # Replicas from other cells only need their home cell id.
        when(is_home_cell, col("cells"))
        .otherwise(F.slice("cells", 1, 1))
        .alias("cells"),
        in_core.alias("in_core"),
        (is_home_cell & (get("tile", 0) == row_slice)).alias("is_resident"),
        (~in_core & (get("tile", 1) == column_slice)).alias("is_partner"),
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare ``is_resident`` rows with ``is_partner`` rows, counting each link in only one tile."""
    tile = tile.sort_by("node")
    unit_vectors = _unit_vectors(tile["embedding"].combine_chunks())
    copies = tile["copies"].to_numpy()
    cell = tile["cell"][0].as_py()
    cells = tile["cells"].combine_chunks()
    home_cells = pc.list_element(cells, 0).to_numpy()
    parent_rows = cells.value_parent_indices().to_numpy()
    cell_ids = cells.flatten().to_numpy()
    in_cell = np.zeros((len(tile), cell_ids.max() + 1), bool)
    in_cell[parent_rows, cell_ids] = True
    left_rows, right_rows = (
        np.flatnonzero(tile[flag]) for flag in ("is_resident", "is_partner")
    )
    right_vectors = unit_vectors[right_rows].T
    in_core = tile["in_core"].to_numpy()

    n_links = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for start in range(0, len(left_rows), _ROW_BATCH_SIZE):
        batch = left_rows[start : start + _ROW_BATCH_SIZE]
        left, right = np.nonzero(unit_vectors[batch] @ right_vectors >= min_cosine)
        left, right = batch[left], right_rows[right]
        # Vectors replicated to each other's cells match twice; count the pair in the lower cell.
        in_lower_cell = (home_cells[right] < cell) & in_cell[left, home_cells[right]]
        should_count = np.where(
            home_cells[right] == cell, in_core[left] | (left < right), ~in_lower_cell
        )
        left = left[should_count]
        right = right[should_count]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.link(left, right)
    nodes = tile["node"]
    in_first_column = tile["tile"][0].as_py()[1] == 0
    emit_core = in_core & in_first_column
    core = pa.array(np.full(len(tile), cell, np.int32), mask=~emit_core)
    result = {
        "node": nodes,
        "n_links": n_links,
        "other": nodes.take(union_find.roots),
        "core": core,
    }
    return pa.table(result).filter((n_links > 0) | emit_core)
