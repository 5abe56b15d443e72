"""Per-field and per-section token counts that sum to the document total.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not match
what a model is trained on. Instead, each document is tokenized once in full. Token character spans
are then interval-joined to section spans within the task that processes the document.
"""

from collections.abc import Sequence
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    length,
    lit,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.llm import arrays
from tillhouse.llm.corpus import documents
from tillhouse.llm.tasks import per_text
from tillhouse.llm.tokenizer import broadcast_tokenizer

_COUNTS_SCHEMA = """
    n_tokens long, n_crossing long, n_unassigned long,
    sections array<struct<name string, start int, end int, n_tokens long>>
"""


class BoundaryRule(Enum):
    """Rule for choosing the section of a token that crosses a section boundary."""

    FIRST = "the one that holds its first character"
    LAST = "the one that holds its last character"
    MOST = "the one that holds most of its characters, and of equal ones the first"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sections: ColumnOrName,
    rule: BoundaryRule = BoundaryRule.MOST,
) -> DataFrame:
    """Count tokens per document and per section.

    Returns `doc_id`, `n_tokens`, `n_crossing`, `n_unassigned` and `sections` for each input row.

    `sections` is an array of (`name`, `length` in characters) structs describing consecutive
    sections from the start of the text; see `paragraph_sections` and `concat_text_fields`. Each
    output section has a `start`, `end` and `n_tokens`. Text after the last section is an implicit
    section counted in `n_unassigned`, so the counts always sum to the document's `n_tokens`. Tokens
    that cross a section boundary are counted in `n_crossing` and assigned according to `rule`.

    Null or empty text has no tokens. A null array has no sections, null or negative lengths are
    treated as 0, and sections are clipped to the end of the text. Rows are not deduplicated.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file, with_spans=True)
    count_batch = partial(_count_section_tokens, tokenizer=tokenizer, rule=rule)
    names = F.col("sections.name").cast("array<string>")
    lengths = expr("transform(sections.length, n -> greatest(bigint(n), 0))")
    return (
        documents(docs, column(sections).alias("sections"))
        .select(
            "doc_id",
            per_text(count_batch, _COUNTS_SCHEMA, "text", names, lengths).alias(
                "counts"
            ),
        )
        .select("doc_id", "counts.*")
    )


def paragraph_sections(text: ColumnOrName = "text") -> Column:
    """Build one section per line, including its newline. The first is named `lead`, the rest `body`."""
    return transform(
        split(column(text), "\n"),
        lambda line, index: struct(
            when(index == 0, "lead").otherwise("body").alias("name"),
            (length(line) + 1).alias("length"),
        ),
    )


def concat_text_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the non-null `fields` into `text` and set `sections` to one entry per field.

    Each separator counts toward the preceding field.
    """
    field_cols = {name: column(name).cast("string") for name in fields}
    sections = [
        struct(lit(name).alias("name"), (length(col) + len(separator)).alias("length"))
        for name, col in field_cols.items()
    ]
    text = concat_ws(separator, *field_cols.values())
    return df.withColumns({"text": text, "sections": array(*sections)})


def _count_section_tokens(
    texts: pa.Array,
    names: pa.Array,
    lengths: pa.Array,
    tokenizer: Broadcast,
    rule: BoundaryRule,
) -> pa.Array:
    """Count tokens per section with an interval join on batch-wide character offsets.
    Each text is padded by one character so that its trailing unassigned interval is never empty.
    """
    tokens = tokenizer.value.encoder.encode(texts)
    text_lengths = pc.utf8_length(texts).to_numpy()
    text_offsets = arrays.lengths_to_offsets(text_lengths + 1)
    lengths, offsets = arrays.get_list_buffers(lengths)
    rows = arrays.parent_indices(offsets)
    cumulative_lengths = arrays.lengths_to_offsets(lengths)
    starts = np.minimum(
        cumulative_lengths[:-1] - cumulative_lengths[offsets[rows]], text_lengths[rows]
    )
    ends = np.minimum(starts + lengths, text_lengths[rows])

    bounds = np.append(
        0, np.insert(text_offsets[rows] + ends, offsets[1:], text_offsets[1:])
    )
    spans = (
        tokens.values + np.repeat(text_offsets[:-1], np.diff(tokens.offsets))[:, None]
    )
    section_ids, crossing = _interval_join(spans, bounds, rule)
    counts = np.bincount(section_ids, minlength=len(bounds) - 1)
    unassigned_ids = offsets[1:] + np.arange(len(texts))
    sections = arrays.struct_array(
        name=names.flatten(),
        start=starts,
        end=ends,
        n_tokens=np.delete(counts, unassigned_ids),
    )
    return arrays.struct_array(
        n_tokens=np.diff(tokens.offsets),
        n_crossing=np.diff(np.searchsorted(crossing, tokens.offsets)),
        n_unassigned=counts[unassigned_ids],
        sections=arrays.list_array(sections, offsets),
    )


def _interval_join(
    spans: np.ndarray, bounds: np.ndarray, rule: BoundaryRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's section index within `bounds`, and the indices of boundary-crossing spans."""
    section_ids = np.searchsorted(bounds[1:], spans[:, 0], "right")
    crossing = np.flatnonzero(spans[:, 1] > bounds[1:][section_ids])
    starts, ends = spans[crossing].T
    counts = np.searchsorted(bounds, ends) - section_ids[crossing]
    candidates = arrays.concat_ranges(section_ids[crossing], counts)
    span_ids = np.repeat(np.arange(len(crossing)), counts)
    overlap = np.minimum(ends[span_ids], bounds[candidates + 1])
    overlap -= np.maximum(starts[span_ids], bounds[candidates])
    sort_key = {
        BoundaryRule.FIRST: candidates,
        BoundaryRule.LAST: -candidates,
        BoundaryRule.MOST: -overlap,
    }[rule]
    section_ids[crossing] = candidates[
        np.lexsort((sort_key, span_ids))[arrays.lengths_to_offsets(counts)[:-1]]
    ]
    return section_ids, crossing
