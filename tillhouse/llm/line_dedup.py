"""Line-level deduplication across documents: menus, footers, licences and other boilerplate.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by hash, document and
position, which spreads very frequent lines over many tasks to avoid skew and puts the document to
keep first for each hash. The output is a small bitmap per document that can be stored alongside
the corpus and applied at read time.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    inline,
    size,
    sort_array,
    when,
)

from tillhouse.llm.arrays import (
    list_array,
    list_offsets,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from tillhouse.llm.corpus import ROW_KEY, documents, row_id
from tillhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    apply_arrow_udf,
    per_text,
    workspace,
)
from tillhouse.operators.joins import with_group_totals
from tillhouse.runtime.scratch import materialize

_LINES_SCHEMA = "n_lines long, lines array<struct<high long, low long, position int>>"
_LINE_DECISIONS_SCHEMA = (
    "row_id long, text_crc long, high long, low long, position int, open boolean"
)


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Return `doc_id`, `text_crc`, `n_lines`, `n_dropped` and `keep_bitmap` for each row of `docs`.

    Lines are split on `\\n` and normalized by trimming ASCII whitespace and lowercasing A to Z. If
    a normalized line has at least `min_chars` characters and occurs in at least `min_documents`
    documents, only the document with the largest (or smallest) id keeps it, including any repeats.

    The bitmap is run-length encoded; see `iter_keep_flags`. `text_crc` identifies the text it was
    built from. A null or empty text counts as one empty line. Rows with the same id, including
    duplicate rows, count as one document, and a null id sorts lowest.
    """
    line_hashes = per_text(
        partial(_hash_lines, min_chars=min_chars), _LINES_SCHEMA, "text"
    )
    with workspace(docs.sparkSession) as persist:
        hashed = materialize(
            documents(docs).select("doc_id", *ROW_KEY, line_hashes.alias("split"))
        )
        lines = hashed.select(*ROW_KEY, inline("split.lines"))
        dropped_lines = (
            _find_lines_to_drop(lines, min_documents, keep_largest_id)
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_set("position")).alias("positions"))
        )
        positions = coalesce("positions", array())
        return persist(
            hashed.join(dropped_lines, ROW_KEY, "left").select(
                *("doc_id", "text_crc", "split.n_lines"),
                size(positions).cast("long").alias("n_dropped"),
                apply_arrow_udf(_encode_bitmaps, "binary", positions).alias(
                    "keep_bitmap"
                ),
            )
        )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the filtered `text` for each row of `docs`.

    Rows with no bitmap, or whose text has changed since the bitmap was built, keep their full text
    and have null counts.
    """
    unique_bitmaps = (
        bitmaps.withColumn("row_id", row_id()).drop("doc_id").dropDuplicates(ROW_KEY)
    )
    has_dropped_lines = col("n_dropped") > 0
    text_to_filter = when(has_dropped_lines, col("text")).otherwise("")
    filtered_text = per_text(_filter_lines, "string", text_to_filter, "keep_bitmap")
    text = when(has_dropped_lines, filtered_text).otherwise(col("text"))
    joined = documents(docs).join(unique_bitmaps, ROW_KEY, "left")
    return joined.select("doc_id", "n_lines", "n_dropped", text.alias("text"))


def encode_bitmap(dropped_positions: Sequence[int]) -> bytes:
    """Encode the positions of dropped lines, in ascending order, as a run-length bitmap."""
    run_lengths: list[int] = []
    end = 0
    for position in dropped_positions:
        if run_lengths and position == end:
            run_lengths[-1] += 1
        else:
            run_lengths += [position - end, 1]
        end = position + 1
    encoded = bytearray()
    for length in run_lengths:
        while length >= 0x80:
            encoded.append(length & 0x7F | 0x80)
            length >>= 7
        encoded.append(length)
    return bytes(encoded)


def iter_keep_flags(bitmap: bytes) -> Iterator[bool]:
    """Decode a bitmap into an infinite iterator of per-line keep flags.

    A bitmap stores the lengths of alternating kept and dropped runs as LEB128 integers. All lines
    after the last run are kept, so an unmodified document has an empty bitmap.
    """
    runs, length, shift = [], 0, 0
    for byte in bitmap:
        length |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            runs.append(repeat(len(runs) % 2 == 0, length))
            length = shift = 0
    return chain(*runs, repeat(True))


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    offsets = list_offsets(lines)
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    eligible_indices = np.flatnonzero(
        pc.utf8_length(normalized).to_numpy() >= min_chars
    )
    encoded = (
        normalized.take(eligible_indices)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, encoded)), "<i8")
    positions = concat_ranges(0, np.diff(offsets))[eligible_indices]
    hashed = struct_array(high=hashes[0::2], low=hashes[1::2], position=positions)
    hashes_by_doc = list_array(hashed, np.searchsorted(eligible_indices, offsets))
    return struct_array(n_lines=np.diff(offsets), lines=hashes_by_doc)


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_largest_id: bool
) -> DataFrame:
    """Find duplicates in batches of sorted hashes, then resolve the few at batch boundaries."""
    sort_keys = [
        "high",
        "low",
        desc("row_id") if keep_largest_id else "row_id",
        "position",
    ]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    flag_duplicates = partial(_flag_duplicate_lines, min_documents=min_documents)
    decisions = materialize(
        map_batches(sorted_lines, flag_duplicates, _LINE_DECISIONS_SCHEMA)
    )
    boundary_duplicates = with_group_totals(
        decisions.where("open"),
        ["high", "low"],
        keeper=(F.max if keep_largest_id else F.min)("row_id"),
        holders=count_distinct("row_id"),
    ).where((col("holders") >= min_documents) & (col("row_id") != col("keeper")))
    line_key = [*ROW_KEY, "position"]
    return (
        decisions.where("NOT open")
        .select(*line_key)
        .union(boundary_duplicates.select(*line_key))
    )


def _flag_duplicate_lines(
    batch: pa.RecordBatch, min_documents: int
) -> Iterator[ColumnBatch]:
    """Yield the lines to drop, plus unresolved lines flagged as `open`.

    The first and last hash may span other batches. Their first `min_documents` documents in this
    batch are left unresolved, which is enough to pick the document to keep and to check the
    document frequency threshold.
    """
    is_new_hash = run_start_mask(batch["high"].to_numpy(), batch["low"].to_numpy())
    is_new_doc = is_new_hash | run_start_mask(batch["row_id"].to_numpy())
    hash_index = np.cumsum(is_new_hash) - 1
    doc_number = np.cumsum(is_new_doc)
    rank = doc_number - doc_number[is_new_hash][hash_index]
    is_frequent = (np.bincount(hash_index[is_new_doc]) >= min_documents)[hash_index]
    is_unresolved = np.isin(hash_index, (0, hash_index[-1])) & (rank < min_documents)
    mask = is_unresolved | (is_frequent & (rank > 0))
    yield dict(
        zip(batch.column_names, batch.filter(mask).columns), open=is_unresolved[mask]
    )


def _encode_bitmaps(positions: pa.Array) -> pa.Array:
    return pa.array(map(encode_bitmap, positions.to_pylist()), pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    pairs = zip(
        texts.cast(pa.large_binary()).to_pylist(), bitmaps.fill_null(b"").to_pylist()
    )
    filtered = [
        b"\n".join(compress(text.split(b"\n"), iter_keep_flags(bitmap)))
        for text, bitmap in pairs
    ]
    return pa.array(filtered, pa.binary())
