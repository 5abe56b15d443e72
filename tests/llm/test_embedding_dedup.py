import numpy as np
import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.llm.texts import compute_expected_clusters
from tillhouse.llm import e8
from tillhouse.llm.components import connected_components
from tillhouse.llm.embedding_dedup import find_embedding_near_duplicates

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(directions: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=directions.shape)
    noise = unit(noise - (noise * directions).sum(axis=-1, keepdims=True) * directions)
    return cosine * directions + np.sqrt(1 - cosine**2) * noise


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = e8.nearest_points(points)
    assert len(e8.NEIGHBOURS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    neighbour_dist = np.linalg.norm(
        (points - nearest)[:, None] - e8.NEIGHBOURS, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - nearest, axis=1) <= neighbour_dist).all()


@pytest.mark.parametrize("crowding", [0.1, 1e-3, 1e-5])
def test_tuning_maintains_recall_at_threshold_across_cell_sizes(crowding):
    rng = np.random.default_rng(1)
    lattice = e8.LatticeHash.tuned(
        crowding, threshold=0.9, recall=0.99, probes=2, seed=0
    )
    vectors = unit(rng.normal(size=(400, 64)))
    cells = lattice.cells(vectors)
    similar_cells = lattice.cells(make_vectors_at_cosine(vectors, 0.9, rng))
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(cells, similar_cells)]) >= 0.96
    )
    assert (cells[1:, ::3] == cells[:-1, ::3]).mean() < 2 * crowding + 1e-3


def test_links_and_components_match_brute_force_with_multi_block_cluster(table):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(200, 32)))
    chain = [base_vectors[0]]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[1], (70, 1)), 0.99, rng)
    near_misses = make_vectors_at_cosine(base_vectors[2:60], 0.8999, rng)
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            cluster,
            near_misses,
            cluster[:9],
            7 * base_vectors[60:70],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    cosines = unit(vectors) @ unit(vectors).T
    df = table(VECTORS_SCHEMA, *zip(ids, vectors.tolist()))
    result = find_embedding_near_duplicates(df, recall=0.9999, block_vectors=16)
    assert_rows_equal(
        result, compute_expected_clusters(ids, lambda i, j: cosines[i, j] >= 0.9)
    )


def test_high_recall_for_pairs_just_above_threshold(table):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors, 0.901, rng)]
    )
    result = find_embedding_near_duplicates(
        table(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    )
    linked = rows_of(result.where("n_links > 0"))
    assert len(linked) >= 0.97 * len(vectors)
    assert all(
        (links, component) == (1, vec_id % 1500)
        for vec_id, links, component, _ in linked
    )


def test_invalid_vectors_are_unlinked_and_edge_case_rows_are_preserved(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    valid_rows += [
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
        (22, [-1.0]),
        (None, [1.0, -1.0]),
    ]
    df = table(VECTORS_SCHEMA, *enumerate(invalid_vectors), *valid_rows).selectExpr(
        "*", "1 AS node", "2 AS id"
    )
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 22, None)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 21, None)]
    assert_rows_equal(find_embedding_near_duplicates(df), expected)


def test_empty_input_returns_no_rows(table):
    assert find_embedding_near_duplicates(table(VECTORS_SCHEMA)).isEmpty()


def test_connected_components_on_long_shuffled_path_and_star_with_max_id_hub(table):
    path = np.random.default_rng(4).permutation(300).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1200)] * 2
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in (*range(1001, 1200), 2000)
    ]
    assert_rows_equal(
        connected_components(table("node long, parent long", *edges)), expected
    )
