"""Weighted mixing of sources with exact word budgets.

Each document gets a pseudorandom hash key. A source's documents, sorted by key, form a word stream
that is truncated exactly at the source's budget; a budget longer than the stream starts another
epoch. Keys are uniformly distributed, so their leading bits split even the largest source into
balanced ranges. A document's offset in the stream is the total size of the preceding ranges plus
a running sum within its own range.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    shiftright,
    split,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import get_string_buffers
from tillhouse.llm.corpus import ROW_KEY, documents, restore_input_rows
from tillhouse.llm.tasks import per_text, workspace
from tillhouse.llm.words import runs
from tillhouse.operators.ordered import group_ordered, row_number, running_sum
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.runtime.session import parallelism

# Minimum key ranges per task for each source, so even the largest source is evenly distributed.
RANGES_PER_TASK = 16
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Adds a `weight` column to a DataFrame of `source` and `source_size`.
WeightsFn = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightsFn:
    """Assign weights by source name, using `default` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = inline_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(lookup, expr("source <=> name"), "left").fillna(
            {"weight": default}
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightsFn:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = group_ordered(sources, [], [isnull("source"), "source"]).add(
            number=row_number()
        )
        index = ((col("number") - 1) % len(weights)).cast("int")
        return ordered.rows().withColumn(
            "weight", get(lit(list(map(float, weights))), index)
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating `budget` times the corpus word count across sources by `weights`.

    Each source is capped at `max_epochs` times its own word count, and any excess is redistributed
    to the other sources by weight. Changing `seed` samples different documents.
    """

    weights: WeightsFn
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each row of `docs`, which must have a `source` column.

    Returns `doc_id`, `size` (word count, split on ASCII whitespace), `source_size`, `target` (the
    source's word budget), `taken` (words sampled, including repeats), `source` and `offset` (words
    preceding the document in its source's stream). For each source, `taken` sums to the rounded
    target, with at most one document truncated.

    A null text has no words, a null source is treated as a regular source, and a source with no
    words or no weight is not sampled. Duplicate rows count separately. The result is independent
    of row order and partitioning.
    """
    sized_docs = materialize(
        _with_sizes_and_ranges(docs, config).drop("text", "original")
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "offset"]
    return _cut(sized_docs, config).select(*columns)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample and repeat the rows of `docs` according to `plan_mix`.

    The copy that exhausts a source's budget is truncated after the last word that fits. Its
    `n_chars` is updated if that column exists.
    """
    copies = (
        _cut(_with_sizes_and_ranges(docs, config).drop("text"), config)
        .where("taken > 0")
        .withColumn("left", expr("explode(sequence(taken, 1, -size))"))
    )
    words = F.slice(
        split("original.text", _WORD_END_PATTERN), 1, col("left").cast("int")
    )
    prefix = array_join(words, "")
    truncated_row = col("original").withField("text", prefix)
    if length_type := dict(docs.dtypes).get("n_chars"):
        truncated_row = truncated_row.withField(
            "n_chars", length(prefix).cast(length_type)
        )
    row = when(expr("left < size"), truncated_row).otherwise(col("original"))
    return restore_input_rows(copies.select(row.alias("original")))


def _with_sizes_and_ranges(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add word counts, hash keys and key ranges. `stretch` combines range and source into a single
    partition key so that the downstream join and window share a shuffle."""
    key = xxhash64(lit(config.seed), *ROW_KEY)
    range_bits = (RANGES_PER_TASK * parallelism(docs.sparkSession) - 1).bit_length()
    key_range = shiftright(key, 64 - range_bits)
    return documents(docs, col("source").cast("string").alias("source")).withColumns(
        {
            "size": per_text(_count_words, "long", "text"),
            "key": key,
            "range": key_range,
            "stretch": concat_ws(":", key_range, "source"),
        }
    )


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = get_string_buffers(texts)
    word_starts, _ = runs((data != ord(" ")) & (data - ord("\t") > 4), offsets)
    return pa.array(np.diff(np.searchsorted(word_starts, offsets)))


def _cut(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word budgets to documents, adding `offset`, `source_size`, `target` and `taken`."""
    window = Window.partitionBy("stretch").orderBy("key", *ROW_KEY)
    cumulative_size = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_epoch_words = expr("(budget DIV source_size) * size")
    partial_epoch_words = expr(
        "least(greatest(budget % source_size - offset, 0), size)"
    )
    sampled_words = when(
        col("size") > 0, full_epoch_words + partial_epoch_words
    ).otherwise(0)
    return (
        sized_docs.join(_compute_range_offsets(sized_docs, config), "stretch")
        .withColumn("offset", col("range_offset") + cumulative_size - col("size"))
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("taken", sampled_words)
    )


def _compute_range_offsets(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each key range's starting word offset, with its source's size and target."""
    with workspace(sized_docs.sparkSession) as persist:
        ranges = sized_docs.groupBy("source", "range", "stretch").agg(
            F.sum("size").alias("size")
        )
        ranges = materialize(ranges)
        sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
        cumulative = (
            group_ordered(ranges, ["source"], ["range"])
            .add(so_far=running_sum("size"))
            .rows()
        )
        offsets = cumulative.selectExpr(
            "stretch", "source AS `of`", "so_far - size AS range_offset"
        )
        targets = _compute_source_targets(materialize(sources), config)
        return persist(
            offsets.join(targets, expr("`of` <=> source")).drop("of", "source")
        )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words in proportion to weight, up to each source's cap (water-filling).

    Sources saturate in order of `ceiling / weight`. Assuming that all sources before a given one
    are saturated never overestimates the words per unit weight for the rest, so the maximum of
    these estimates is the true value.
    """
    weighted, totals = materialize_with_metrics(
        config.weights(sources).select(
            "source",
            "source_size",
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
            (col("source_size") * float(config.max_epochs)).alias("ceiling"),
        ),
        {"size": expr("coalesce(sum(source_size), 0)"), "weight": F.sum("weight")},
    )
    ordered = group_ordered(
        weighted.where("weight > 0"), [], [expr("ceiling / weight"), "source"]
    )
    cumulative = ordered.add(
        ceilings=running_sum("ceiling"), weights=running_sum("weight")
    ).rows()
    remaining_words = lit(config.budget * totals["size"]) - expr("ceilings - ceiling")
    remaining_weight = lit(totals["weight"]) - expr("weights - weight")
    (words_per_weight,) = cumulative.agg(
        F.max(try_divide(remaining_words, remaining_weight))
    ).first()
    target = least("ceiling", col("weight") * (words_per_weight or 0.0))
    return weighted.select("source", "source_size", target.alias("target"))
