"""Find near-duplicate embeddings using E8 lattice LSH candidates and exact cosine verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, explode, expr, lit, when

from tillhouse.llm import linking
from tillhouse.llm.arrays import list_array, get_list_buffers
from tillhouse.llm.e8 import LatticeHash
from tillhouse.llm.tasks import apply_arrow_udf, workspace
from tillhouse.runtime.scratch import materialize

# Cap the collision rate so that small inputs are split into cells just like large ones.
MAX_COLLISION_RATE = 0.1
_VECTORS_PER_BATCH = 256

_VALID_EMBEDDING_SQL = """
    exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""
_FINGERPRINT_SQL = (
    "struct(xxhash64(1, embedding) AS high, xxhash64(2, reverse(embedding)) AS low)"
)


def find_embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    probes: int = 2,
    cell_size: int = 128,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Vectors are linked if their cosine similarity, in double precision, is at least `threshold`.
    Pairs at the threshold are found with probability `recall`, more similar pairs with higher
    probability, and pairs below it are never linked. `component_id` is the smallest ID in the
    connected component, and that row is marked `kept`.

    In every hash table, a vector is assigned to its own cell and `probes` neighbouring cells. The
    lattice is scaled to give about `cell_size` unrelated vectors per cell, with enough tables to
    reach the target recall. Each task compares two blocks of `block_vectors` vectors.

    Null, empty and zero vectors, and those with a null, NaN or infinite element, are never linked.
    Neither are vectors of different dimensions. Repeated rows count as duplicates of each other.
    `component_id` is null only if every ID in the component is null.
    """
    is_float32 = dict(vectors.select("embedding").dtypes) == {
        "embedding": "array<float>"
    }
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("embedding"),
    ).withColumn(
        "fingerprint", when(expr(_VALID_EMBEDDING_SQL), expr(_FINGERPRINT_SQL))
    )
    with workspace(vectors.sparkSession) as persist_result:
        nodes = linking.build_distinct_nodes(rows, content=any_value("embedding"))
        collision_rate = min(cell_size / max(nodes.count(), 1), MAX_COLLISION_RATE)
        lattice = LatticeHash.tuned(collision_rate, threshold, recall, probes, seed)
        cells = apply_arrow_udf(
            partial(_assign_lattice_cells, lattice=lattice), "array<long>", "content"
        )
        members = materialize(nodes.select("node", explode(cells).alias("group")))
        links = linking.link_within_groups(
            members.withColumn("load", lit(1 / block_vectors)),
            nodes.selectExpr("node", "copies", "content", "8 * size(content) AS bytes"),
            _make_cosine_similarity,
            threshold,
        )
        clusters = linking.assign_clusters(rows.drop("embedding"), nodes, links)
        return persist_result(
            clusters.selectExpr(
                "id AS vec_id", "n_links", "class_id AS component_id", "kept"
            )
        )


def _assign_lattice_cells(embeddings: pa.Array, lattice: LatticeHash) -> pa.Array:
    cells_per_vector = lattice.tables * (1 + lattice.probes)
    cells = np.empty((len(embeddings), cells_per_vector), np.int64)
    for start in range(0, len(embeddings), _VECTORS_PER_BATCH):
        for rows, matrix, norms in _group_by_dimension(
            embeddings[start : start + _VECTORS_PER_BATCH]
        ):
            cells[start + rows] = lattice.cells(matrix / norms[:, None])
    return list_array(cells.ravel(), np.arange(len(cells) + 1) * cells_per_vector)


def _make_cosine_similarity(embeddings: pa.Array) -> linking.SimilarityFn:
    """Build a pairwise cosine similarity function over `embeddings`.

    All vectors in a cell have the same dimension, so a single matrix covers a whole tile.
    """
    matrices = _group_by_dimension(embeddings)
    matrix_indices, positions = np.empty((2, len(embeddings)), np.int64)
    for i, (rows, _, _) in enumerate(matrices):
        matrix_indices[rows], positions[rows] = i, np.arange(len(rows))

    def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        _, matrix, norms = matrices[matrix_indices[left[0] if len(left) else right[0]]]
        left, right = positions[left], positions[right]
        return matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])

    return cosine_similarity


def _group_by_dimension(
    embeddings: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the row indices, vectors and norms for each distinct embedding dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and avoids overflow
    when squaring.
    """
    values, offsets = get_list_buffers(embeddings)
    lengths = np.diff(offsets)
    groups = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[offsets[rows, None] + np.arange(length)].astype(np.float64)
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        groups.append((rows, matrix, np.linalg.norm(matrix, axis=1)))
    return groups
