"""Self-join documents on the Jaccard similarity of their word n-grams, using a MinHash LSH forest.

Each distinct text gets a label of `MAX_DEPTH` MinHash values in each tree of the forest (Bawa,
Condie and Ganesan, 2005). Sorted by label, a tree is a prefix trie whose nodes are contiguous row
ranges. Texts that share a prefix are candidates, and are verified against their full n-gram sets.
The search starts with full labels and shortens the prefix until the recall estimated from the links
found so far meets the target. It stops early when duplicates are nearly identical, and needs
shorter prefixes when many pairs are close to the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm import linking
from tillhouse.llm.arrays import (
    get_string_buffers,
    parent_indices,
    chunk_slices,
    run_start_mask,
    string_array,
)
from tillhouse.llm.bloom import might_contain_row
from tillhouse.llm.corpus import ROW_KEY, documents, restore_input_rows
from tillhouse.llm.tasks import ColumnBatch, map_batches, per_text, workspace
from tillhouse.llm.words import shingles
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import drop_materialized, materialize

MAX_DEPTH = 8
SYMBOL_BYTES = 2
LABEL_BYTES = MAX_DEPTH * SYMBOL_BYTES
BLOCK_BYTES = 2 * 1024 * 1024

# Sized so that a batch of shingles stays in the CPU cache while every hash function is applied.
_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and search parameters for the LSH forest.

    Texts are linked if their sets of shingles, each `words` words long, have a Jaccard similarity
    of at least `threshold`. `recall` is the expected fraction of documents whose lowest-similarity
    link is found. More `trees` cost more hashing but yield fewer false positive candidates. Each
    task compares two blocks of `block_texts` texts.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    block_texts: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.chance(self.threshold, depth=1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach that recall at that threshold"
            )

    def chance(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that a pair shares a prefix of length `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(
        self, similarities: np.ndarray, weights: np.ndarray | None = None
    ) -> int:
        """Return the longest prefix length that meets the target recall for these similarities."""
        for depth in range(MAX_DEPTH, 1, -1):
            if (
                np.average(self.chance(similarities, depth), weights=weights)
                >= self.recall
            ):
                return depth
        return 1


def jaccard_join(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `kept` for each row of `docs`.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates;
    pairs below the threshold are never linked. `class_id` is the smallest ID in the connected
    component, and that row is marked `kept`.

    Null and empty texts are never linked, and other texts without words link only to their exact
    duplicates. A text shorter than an n-gram is treated as one n-gram. Texts are never truncated.
    Repeated rows count as duplicates of each other. `class_id` is null only if every ID in the
    component is null.
    """
    return _cluster_documents(docs, forest).selectExpr(
        "id AS doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the rows of `docs` that `jaccard_join` marks `kept`, deduplicating repeated rows."""
    clusters = _cluster_documents(docs, forest)
    corpus = documents(docs)
    is_candidate = might_contain_row(
        clusters.where("n_links > 0 OR fingerprint IS NULL")
    )
    representatives = corpus.where(is_candidate).join(
        clusters.where("kept"), ROW_KEY, "semi"
    )
    return restore_input_rows(
        corpus.where(~is_candidate).unionByName(representatives.dropDuplicates(ROW_KEY))
    )


def _cluster_documents(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    corpus = documents(docs)
    with workspace(docs.sparkSession) as persist_result:
        signatures = materialize(
            corpus.select(
                *ROW_KEY,
                col("doc_id").alias("id"),
                expr("if(text = '', NULL, unhex(sha2(text, 256))) AS fingerprint"),
                per_text(
                    partial(_compute_signatures, forest=forest), "binary", "text"
                ).alias("signature"),
            )
        )
        nodes = linking.build_distinct_nodes(
            signatures,
            example=F.min(struct(*ROW_KEY)),
            signature=any_value("signature"),
        )
        leaves = materialize(_find_candidate_leaves(nodes, forest))
        representatives = nodes.select("node", "copies", "example.*")
        candidates = materialize(representatives.join(leaves, "node", "semi"))
        contents = materialize(
            corpus.where(might_contain_row(candidates))
            .join(candidates, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .selectExpr(
                "node", "copies", "text AS content", "octet_length(text) AS bytes"
            )
        )
        links = _find_links_at_target_recall(leaves, contents, forest)
        return persist_result(
            linking.assign_clusters(signatures.drop("signature"), nodes, links)
        )


def _compute_signatures(texts: pa.Array, forest: LSHForestConfig) -> pa.Array:
    """Return each text's MinHash signature: its concatenated tree labels, empty if it has no words."""
    hashes, offsets = shingles(texts, forest.words)
    hashes = (hashes >> 32).astype(np.uint32)
    bounds, bound_indices = np.unique(offsets, return_inverse=True)
    rng = np.random.default_rng(forest.seed)
    multipliers = (
        rng.integers(2**32, size=forest.trees * MAX_DEPTH, dtype=np.uint32) | 1
    )
    minhashes = np.empty((len(multipliers), len(bounds) - 1), np.uint32)
    for chunk in chunk_slices(bounds, _SHINGLES_PER_BATCH):
        starts = bounds[chunk] - bounds[chunk.start]
        values = hashes[bounds[chunk.start] : bounds[chunk.stop]]
        permuted = np.empty_like(values)
        for multiplier, minhash_row in zip(multipliers, minhashes[:, chunk]):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=minhash_row
            )
    symbols = (
        np.ascontiguousarray(minhashes.T, f"<u{SYMBOL_BYTES}").ravel().view(np.uint8)
    )
    return string_array(
        symbols, bound_indices * forest.trees * LABEL_BYTES, pa.large_binary()
    )


def _find_candidate_leaves(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return the sorted trie leaves, pruning those with a unique prefix at the minimum depth."""
    sort_cols = ["tree", "label", "node"]
    leaves = (
        nodes.where("length(signature) > 0")
        .withColumn("tree", explode(sequence(lit(0), lit(forest.trees - 1))))
        .withColumn(
            "label", substring("signature", col("tree") * LABEL_BYTES + 1, LABEL_BYTES)
        )
        .select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions("tree", "label")
    )
    min_depth = forest.depth_for(np.array([forest.threshold]))

    def prune_singletons(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        symbols = (
            get_string_buffers(batch["label"])[0]
            .view(f"u{SYMBOL_BYTES}")
            .reshape(-1, MAX_DEPTH)
        )
        # Always keep the first and last leaf, which may share a prefix with an adjacent batch.
        shares_prefix = np.ones(len(batch) + 1, bool)
        shares_prefix[1:-1] = ~run_start_mask(
            batch["tree"].to_numpy(), *symbols.T[:min_depth]
        )[1:]
        candidates = batch.filter(shares_prefix[:-1] | shares_prefix[1:])
        yield dict(zip(sort_cols, candidates.columns))

    return map_batches(leaves, prune_singletons, "tree int, label binary, node long")


def _find_links_at_target_recall(
    leaves: DataFrame, contents: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the verified links at the longest prefix length that meets the target recall."""
    depth = MAX_DEPTH
    similarity_factory = partial(_make_jaccard_similarity, words=forest.words)
    while True:
        members = _members(leaves, contents, depth, forest)
        links = linking.link_within_groups(
            members, contents, similarity_factory, forest.threshold
        )
        required_depth = _estimate_required_depth(links, depth, forest)
        if required_depth >= depth:
            return links
        drop_materialized(links)
        depth = required_depth


def _members(
    leaves: DataFrame, contents: DataFrame, depth: int, forest: LSHForestConfig
) -> DataFrame:
    """Return the candidate group memberships at the given prefix depth.

    Near duplicates collide in most trees. Prefix buckets with the same minimum node ID are merged
    into one group, so that they are verified once rather than once per tree.
    """
    prefix = xxhash64("tree", substring("label", 1, depth * SYMBOL_BYTES))
    node_prefixes = leaves.select("node", prefix.alias("prefix"))
    shared_prefixes = (
        node_prefixes.groupBy("prefix")
        .agg(F.min("node").alias("group"), count("*").alias("texts"))
        .where("texts > 1")
    )
    load = greatest(lit(1 / forest.block_texts), col("bytes") / BLOCK_BYTES)
    return (
        lookup_join(node_prefixes, shared_prefixes, "prefix", "inner")
        .groupBy("node")
        .agg(collect_set("group").alias("groups"))
        .join(contents, "node")
        .select("node", explode("groups").alias("group"), load.alias("load"))
    )


def _estimate_required_depth(
    links: DataFrame, depth: int, forest: LSHForestConfig
) -> int:
    """Estimate the depth required for the target recall from the links found at `depth`.

    Each document contributes only its lowest-similarity link, so one large cluster cannot dominate.
    Links are weighted by their inverse detection probability. One extra link is assumed at the
    threshold, so that finding few links does not end the search early.
    """
    min_similarities = links.groupBy("node").agg(F.min("weakest").alias("weakest"))
    histogram = (
        min_similarities.groupBy(floor(col("weakest") * 1000) / 1000).count().collect()
    )
    similarities, counts = np.array([*histogram, (forest.threshold, 1)]).T
    similarities = np.maximum(similarities, forest.threshold)
    return forest.depth_for(similarities, counts / forest.chance(similarities, depth))


def _make_jaccard_similarity(texts: pa.Array, words: int) -> linking.SimilarityFn:
    hashes, offsets = shingles(texts, words)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    distinct_indices = np.flatnonzero(run_start_mask(hashes, parent_indices(offsets)))
    hashes, offsets = hashes[distinct_indices], np.searchsorted(
        distinct_indices, offsets
    )
    sizes = np.diff(offsets)

    def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = linking.overlaps(hashes, offsets, left, right)
        return intersection_sizes / (
            sizes[left, None] + sizes[right] - intersection_sizes
        )

    return jaccard_similarity
