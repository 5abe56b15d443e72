"""Near-duplicate clustering from candidate groups, without materializing candidate pairs.

Exact duplicates are first collapsed into one node. A hashing scheme then assigns each node to a few
groups. Each group is split into blocks of bounded size, and each pair of blocks forms a tile whose
similarity matrix is computed by one task. A tile emits only a link count and one spanning-forest
edge per node, so even a million near duplicates are distributed across executors without their
pairwise links being shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_start_mask,
    get_list_buffers,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.tasks import MAX_BATCH_BYTES, ColumnBatch, map_batches
from tillhouse.operators.joins import lookup_join, with_group_totals
from tillhouse.runtime.scratch import materialize

# Maps two arrays of row indices to their pairwise similarity matrix.
SimilarityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_COLUMNS_PER_BATCH = 4096


def build_distinct_nodes(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Materialize one `node` per `fingerprint`, with its row count (`copies`) and minimum `id`."""
    aggs = {"copies": count("*"), "first_id": F.min("id"), **extra_aggs}
    return materialize(
        df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .withColumn("node", monotonically_increasing_id())
    )


def link_within_groups(
    members: DataFrame,
    contents: DataFrame,
    prepare: Callable[[pa.Array], SimilarityFn],
    threshold: float,
) -> DataFrame:
    """Link nodes that share a group and meet the similarity `threshold`, exactly once per pair.

    `members` has distinct rows of `group`, `node` and `load`, the fraction of a block the node
    occupies. `contents` has `node`, `copies`, the `content` passed to `prepare`, and its `bytes`.

    For each linked `node`, a tile returns `n_links` (including exact duplicates), `weakest` (the
    minimum link similarity) and `parent` (the smallest node connected to it within the tile).
    """
    block_counts = (
        members.groupBy("group")
        .agg(
            count("*").alias("nodes"),
            expr("int(ceil(sum(least(load, 0.5D)))) AS blocks"),
        )
        .where("nodes > 1")
    )
    node_groups = (
        lookup_join(members, block_counts, "group", "inner")
        .groupBy("node")
        .agg(expr("sort_array(collect_list(struct(group, blocks))) AS groups"))
    )
    tiles = (
        contents.join(node_groups, "node")
        .select("*", posexplode("groups").alias("place", "this"))
        .withColumn("own", expr("pmod(xxhash64(node), this.blocks)"))
        .withColumn("other", expr("explode(sequence(0L, this.blocks - 1L))"))
        .selectExpr(
            "xxhash64(this.group, least(own, other), greatest(own, other)) AS tile",
            "tinyint(sign(own - other)) AS side",
            "slice(groups.group, 1, place) AS earlier_groups",
            *("node", "copies", "content", "bytes"),
        )
    )
    compare = partial(_compare_tiles, prepare=prepare, threshold=threshold)
    schema = "node long, parent long, n_links long, weakest double"
    return materialize(map_batches(tiles, compare, schema, together="tile"))


def assign_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, `class_id` and `kept` to the rows that `nodes` was built from.

    Each cluster is identified by its minimum id, and that row is kept. A row with a null
    fingerprint forms a singleton cluster.
    """
    components = connected_components(links.where("parent < node"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("degree"))
    linked_nodes = materialize(
        nodes.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(degree, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    clusters = with_group_totals(linked_nodes, ["root"], class_id=F.min("first_id"))
    return (
        lookup_join(
            df, clusters.select("fingerprint", "n_links", "class_id"), "fingerprint"
        )
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("class_id", coalesce("class_id", "id"))
        .withColumn("kept", expr("id <=> class_id"))
    )


def overlaps(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the `left` and `right` sets.

    Entries that compare a set with itself are not meaningful.
    """
    rows = np.union1d(left, right)
    lengths = offsets[rows + 1] - offsets[rows]
    elements = values[concat_ranges(offsets[rows], lengths)]
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_indices = np.repeat(np.arange(len(rows)), lengths)[order[is_shared]]
    col_indices = np.cumsum(is_run_start[is_shared]) - 1
    n_cols = col_indices[-1] + 1 if len(col_indices) else 0
    left = np.searchsorted(rows, left)
    right = np.searchsorted(rows, right)
    counts = np.zeros((len(left), len(right)))
    for start in range(0, n_cols, _COLUMNS_PER_BATCH):
        chunk = slice(
            *np.searchsorted(col_indices, [start, start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(rows), min(_COLUMNS_PER_BATCH, n_cols - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _compare_tiles(
    batch: pa.RecordBatch, prepare: Callable[[pa.Array], SimilarityFn], threshold: float
) -> Iterator[ColumnBatch]:
    bounds = np.append(
        np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)
    )
    for chunk in chunk_slices(
        lengths_to_offsets(batch["bytes"].to_numpy())[bounds], MAX_BATCH_BYTES
    ):
        tile_bounds = bounds[chunk.start : chunk.stop + 1]
        rows = batch[tile_bounds[0] : tile_bounds[-1]]
        pairs = _find_similar_pairs(
            rows, tile_bounds - tile_bounds[0], prepare(rows["content"]), threshold
        )
        yield _summarize_links(
            rows["node"].to_numpy(), rows["copies"].to_numpy(), pairs
        )


def _find_similar_pairs(
    batch: pa.RecordBatch,
    tile_bounds: np.ndarray,
    similarity_fn: SimilarityFn,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's linked row pairs and similarities, skipping pairs from earlier groups."""
    sides = batch["side"].to_numpy()
    earlier_groups = get_list_buffers(batch["earlier_groups"])
    for start, stop in pairwise(tile_bounds):
        side = sides[start:stop]
        left = start + np.flatnonzero(side <= 0)
        right = start + np.flatnonzero(side >= 0)
        similarity = similarity_fn(left, right)
        is_linked = similarity >= threshold
        if side[0] == 0:
            is_linked &= left[:, None] < right
        if not is_linked.any():
            continue
        left_has_link = is_linked.any(axis=1)
        right_has_link = is_linked.any(axis=0)
        n_shared_groups = overlaps(
            *earlier_groups, left[left_has_link], right[right_has_link]
        )
        is_linked[np.ix_(left_has_link, right_has_link)] &= n_shared_groups == 0
        i, j = np.divmod(np.flatnonzero(is_linked), len(right))
        if len(i):
            yield left[i], right[j], similarity[i, j]


def _summarize_links(
    nodes: np.ndarray, copy_counts: np.ndarray, pairs: Iterator[tuple]
) -> ColumnBatch:
    n_links = np.zeros(len(nodes), np.int64)
    min_similarity = np.ones(len(nodes))
    roots = np.arange(len(nodes))
    for left, right, similarity in pairs:
        for src, dst in ((left, right), (right, left)):
            np.add.at(n_links, src, copy_counts[dst])
            np.minimum.at(min_similarity, src, similarity)
        roots = _union_roots(roots, left, right)
    min_node = nodes.copy()
    np.minimum.at(min_node, roots, nodes)
    columns = {
        "node": nodes,
        "parent": min_node[roots],
        "n_links": n_links,
        "weakest": min_similarity,
    }
    return {name: values[n_links > 0] for name, values in columns.items()}


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components using vectorized union-find and return each row's root."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
