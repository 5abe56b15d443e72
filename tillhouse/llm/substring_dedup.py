"""Exact substring deduplication using a sparse suffix array.

Sorting every suffix would shuffle hundreds of times the size of the corpus, so suffixes are sampled
with minimizers. Each *window* of `min_bytes` bytes has an *anchor*: the start of its *core*, the
short n-gram with the smallest hash. Equal windows have their anchors at the same offset, so only
the suffixes at anchors (about one in 70) need sorting. Windows sharing an anchor form a *segment*.

1. Bucket suffixes by core hash. Singleton buckets need no further work, so their bytes are never
   shuffled.
2. Deep-shallow sort the remaining suffixes and the reversed prefixes before their anchors. A window
   is a duplicate if another segment has a long enough match in both directions.
3. Salt buckets that are too large for one task into slices and sort each separately. Then split
   their distinct segments into narrower ones with longer cores and repeat, at most until a core
   covers a whole window.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.corpus import ROW_KEY, documents
from tillhouse.llm.suffix_sort import pack_words, deep_shallow_sort
from tillhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    per_text,
    text_portions,
    workspace,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

NARROWING_FACTOR = 12
# Sized so that a batch's window hashes fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15
_SEGMENTS_PER_BATCH = 20_000

# A segment covers the byte range [start, end); `lead` is the offset of its anchor from `start`.
_SEGMENT_SCHEMA = (
    "row_id long, text_crc long, start int, end int, lead int, bucket long"
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, slice_pieces: int = 1024
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `spans` and `kept` per input row.

    A byte of the UTF-8 text is removed if it lies in a `min_bytes` window that also occurs elsewhere,
    in the same document or another. All occurrences are removed, including the first. Matches may
    overlap but never cross document boundaries. `spans` lists the `start` and `end` of each maximal
    removed range. `kept` holds the remaining text as binary, because a range may end mid-character.
    A task sorts about `slice_pieces` segments of one bucket.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows
    count as repeats of each other. IDs may be null or non-unique.
    """
    if min_bytes < 24:
        raise ValueError("min_bytes must be at least 24")
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    corpus = documents(docs, text_bytes.alias("raw")).selectExpr(
        "doc_id", *ROW_KEY, "raw AS text"
    )
    with_spans = corpus.join(
        _find_repeated_spans(corpus, min_bytes, slice_pieces), ROW_KEY, "left"
    )
    result_schema = "spans array<struct<start int, end int>>, kept binary"
    return with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        per_text(_remove_spans, result_schema, "text", "spans").alias("result"),
    ).select("doc_id", "n_bytes", "result.*")


def _find_repeated_spans(
    corpus: DataFrame, window: int, slice_pieces: int
) -> DataFrame:
    """Return the repeated `spans` of each document that has any. Spans may overlap."""
    num_leads = window - _core_bytes(window) + 1
    with workspace(corpus.sparkSession) as persist_result:
        find_segments = partial(_find_segments, window=window)
        anchors = materialize(
            map_batches(corpus, find_segments, f"{_SEGMENT_SCHEMA}, periodic_end int")
        )
        span_dfs = [
            anchors.selectExpr(*ROW_KEY, "start", "periodic_end AS end").dropna()
        ]
        candidates = (
            _filter_colliding_segments(anchors, slice_pieces)
            .groupBy(*ROW_KEY)
            .agg(
                expr("collect_list(struct(start, end, lead, bucket, slices)) AS pieces")
            )
            .withColumn("pieces", sort_array("pieces"))
        )
        with_text = corpus.join(materialize(candidates), ROW_KEY)
        segments = map_batches(
            with_text, _read_segments, f"{_SEGMENT_SCHEMA}, slices long, bytes binary"
        )
        while True:
            num_leads = -(-num_leads // NARROWING_FACTOR)
            find_repeats = partial(
                _find_repeats_in_segments, window=window, narrower=num_leads
            )
            salted = segments.withColumn("slice", _slice()).drop("bucket")
            results = map_batches(
                salted,
                find_repeats,
                f"{_SEGMENT_SCHEMA}, bytes binary",
                together="slice",
            )
            results = materialize(results)
            span_dfs.append(
                results.where("bucket IS NULL").select(*ROW_KEY, "start", "end")
            )
            narrowed = results.where("bucket IS NOT NULL")
            if narrowed.count() == 0:
                break
            segments = _filter_colliding_segments(narrowed, slice_pieces)
        spans_by_doc = reduce(DataFrame.union, span_dfs).groupBy(*ROW_KEY)
        return persist_result(
            spans_by_doc.agg(expr("collect_list(struct(start, end)) AS spans"))
        )


def _filter_colliding_segments(segments: DataFrame, slice_pieces: int) -> DataFrame:
    """Drop segments in singleton buckets and add each bucket's slice count as `slices`."""
    bucket_counts = segments.groupBy("bucket").count().where("count > 1")
    slice_counts = bucket_counts.select(
        "bucket", ceil(col("count") / slice_pieces).alias("slices")
    )
    return lookup_join(segments, slice_counts, "bucket", "inner")


def _slice() -> Column:
    return xxhash64("bucket", pmod(xxhash64(*ROW_KEY, "start"), "slices"))


def _core_bytes(window: int) -> int:
    """Return the core length. Longer cores give more singleton buckets; shorter ones, fewer anchors."""
    return 1 << ((window // 3).bit_length() - 1)


def _find_segments(batch: pa.RecordBatch, window: int) -> Iterator[ColumnBatch]:
    """Yield segment metadata for a batch, without the segment bytes.

    Periodic text, such as a long row of dashes, has an anchor in every period. For each such run of
    identical segments, only the first is emitted, with `periodic_end` marking the end of the run.
    """
    data, offsets = arrays.get_string_buffers(batch["text"])
    for chunk_start in range(0, len(data) - window + 1, 32 * _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + 32 * _WINDOWS_PER_BATCH + window - 1]
        starts, stops, anchors, buckets = _group_windows_by_anchor(
            chunk, offsets - chunk_start, window
        )
        rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        ends = np.minimum(stops - 1 + window, offsets[rows + 1] - chunk_start)
        is_valid = ends - starts >= window
        starts, ends, rows, buckets = (
            starts[is_valid],
            ends[is_valid],
            rows[is_valid],
            buckets[is_valid],
        )
        leads = anchors[is_valid] - starts
        first_in_run = arrays.run_start_mask(buckets, rows, leads, ends - starts)
        for segment in np.flatnonzero(~first_in_run):
            current, previous = (
                chunk[starts[i] : ends[i]].tobytes() for i in (segment, segment - 1)
            )
            first_in_run[segment] = current != previous
        first_in_run = np.flatnonzero(first_in_run)
        last_in_run = np.append(first_in_run, len(starts))[1:] - 1
        shift = chunk_start - offsets[rows[first_in_run]]
        yield {
            **{name: batch[name].take(rows[first_in_run]) for name in ROW_KEY},
            "start": starts[first_in_run] + shift,
            "end": ends[first_in_run] + shift,
            "lead": leads[first_in_run],
            "bucket": buckets[first_in_run].view(np.int64),
            "periodic_end": pa.array(
                ends[last_in_run] + shift, mask=last_in_run == first_in_run
            ),
        }


def _group_windows_by_anchor(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the start, stop, anchor and core hash of each run of windows sharing an anchor.

    Runs are also split at the document boundaries in `bounds`.
    """
    core_bytes = _core_bytes(window)
    runs = []
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _core_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], core_bytes
        )
        # Pack the position into the low 32 bits so that the minimum also gives the argmin.
        minima = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, window - core_bytes + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        is_start = arrays.run_start_mask(minima)
        is_start[
            bounds[slice(*np.searchsorted(bounds, [offset, offset + len(minima)]))]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        anchors = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
        stops = np.append(starts[1:], len(minima))
        runs.append(
            (starts + offset, stops + offset, anchors + offset, hashes[anchors])
        )
    return [np.concatenate(column) for column in zip(*runs)]


def _core_hashes(data: np.ndarray, core_bytes: int) -> np.ndarray:
    """Hash the `core_bytes` bytes at each position, doubling the hashed length from 8 bytes."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    hashes = (np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) + 1) * multiplier
    hashed_bytes = 8
    while hashed_bytes < core_bytes:
        combined = hashes[:-hashed_bytes] >> 29
        combined ^= hashes[:-hashed_bytes]
        combined += hashes[hashed_bytes:]
        combined *= multiplier
        hashes, hashed_bytes = combined, 2 * hashed_bytes
    return hashes


def _read_segments(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Yield candidate segments with their bytes, dropping repeated list entries from duplicate rows."""
    for chunk in text_portions(batch):
        data, offsets = arrays.get_string_buffers(chunk["text"])
        segments = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
        rows = arrays.parent_indices(arrays.list_offsets(chunk["pieces"]))
        starts = segments["start"].to_numpy()
        ends = segments["end"].to_numpy()
        distinct = np.flatnonzero(arrays.run_start_mask(rows, starts, ends))
        for indices in np.array_split(
            distinct, -(-len(distinct) // _SEGMENTS_PER_BATCH)
        ):
            doc_starts = offsets[rows[indices]]
            yield {
                **{name: chunk[name].take(rows[indices]) for name in ROW_KEY},
                **dict(zip(segments.column_names, segments.take(indices).columns)),
                "bytes": _extract_byte_ranges(
                    data, doc_starts + starts[indices], doc_starts + ends[indices]
                ),
            }


def _find_repeats_in_segments(
    batch: pa.RecordBatch, window: int, narrower: int
) -> Iterator[ColumnBatch]:
    """Yield each segment's repeated span, then the next iteration's segments for salted buckets."""
    data, offsets = arrays.get_string_buffers(batch["bytes"])
    max_leads = batch["lead"].to_numpy().astype(np.int64)
    min_leads = max_leads + window - np.diff(offsets)
    anchors = offsets[:-1] + max_leads
    doc_anchors = batch["start"].to_numpy() + max_leads

    min_repeat_leads, max_repeat_leads = _find_repeated_lead_bounds(
        data, anchors, min_leads, max_leads, window
    )
    rows = np.flatnonzero(max_repeat_leads >= 0)
    yield {
        **{name: batch[name].take(rows) for name in ROW_KEY},
        "start": (doc_anchors - max_repeat_leads)[rows],
        "end": (doc_anchors - min_repeat_leads + window)[rows],
    }

    rows = np.flatnonzero(batch["slices"].to_numpy() > 1)
    if len(rows):
        rows = rows[arrays.factorize(batch["bytes"].take(rows))[1]]
        split_counts = max_leads[rows] // narrower - min_leads[rows] // narrower + 1
        anchor_shifts = narrower * arrays.concat_ranges(
            min_leads[rows] // narrower, split_counts
        )
        rows = np.repeat(rows, split_counts)
        bytes_before = np.minimum(max_leads[rows], anchor_shifts + narrower - 1)
        bytes_after = window - np.maximum(min_leads[rows], anchor_shifts)
        cores = anchors[rows] - anchor_shifts
        cores = _extract_byte_ranges(
            data, cores, cores + window + 1 - narrower
        ).to_pylist()
        segments = {
            **{name: batch[name].take(rows) for name in ROW_KEY},
            "start": doc_anchors[rows] - bytes_before,
            "end": doc_anchors[rows] + bytes_after,
            "lead": bytes_before - anchor_shifts,
            "bucket": np.fromiter(map(xxhash.xxh3_64_intdigest, cores), np.uint64).view(
                np.int64
            ),
            "bytes": _extract_byte_ranges(
                data, anchors[rows] - bytes_before, anchors[rows] + bytes_after
            ),
        }
        # Identical segments were already reported as repeats above, so it is safe to deduplicate.
        _, distinct = arrays.factorize(segments["bytes"])
        yield {name: values.take(distinct) for name, values in segments.items()}


def _find_repeated_lead_bounds(
    data: np.ndarray,
    anchors: np.ndarray,
    min_leads: np.ndarray,
    max_leads: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum lead of each segment's repeated windows, or -1 if it has none.

    For a given lead, a window is identified by its longest common prefix (LCP) interval in both the
    forward and backward sort orders. All windows in a segment overlap, so the outermost two
    determine the covered range.
    """
    width = -(-window // 8) * 8
    windows = sliding_window_view(np.pad(data, width), width)
    columns = np.arange(width, dtype=np.int32)
    forward = windows[anchors + width] * (columns < (window - min_leads)[:, None])
    backward = windows[anchors][:, ::-1] * (columns < max_leads[:, None])
    forward_order, forward_lcp = deep_shallow_sort(pack_words(forward))
    backward_order, backward_lcp = deep_shallow_sort(pack_words(backward))
    backward_ranks = np.argsort(backward_order)[forward_order]
    min_leads = min_leads[forward_order]
    max_leads = max_leads[forward_order]
    min_repeat_leads, max_repeat_leads = np.full((2, len(anchors)), -1)
    for lead in range(min_leads.min(), max_leads.max() + 1):
        candidates = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        forward_groups = np.cumsum(forward_lcp < window - lead)[candidates]
        backward_groups = np.cumsum(backward_lcp < lead)[backward_ranks[candidates]]
        window_keys = forward_groups << 32 | backward_groups
        order = np.argsort(window_keys, kind="stable")
        is_start = arrays.run_start_mask(window_keys[order])
        repeated = forward_order[candidates[order[~(is_start & np.roll(is_start, -1))]]]
        min_repeat_leads[repeated[max_repeat_leads[repeated] < 0]] = lead
        max_repeat_leads[repeated] = lead
    return min_repeat_leads, max_repeat_leads


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    buffer = b"".join(
        [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return arrays.string_array(
        buffer, arrays.lengths_to_offsets(ends - starts), pa.large_binary()
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = arrays.get_string_buffers(texts)
    rows = arrays.parent_indices(arrays.list_offsets(spans))
    starts, ends = (
        offsets[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_start = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
    starts, ends, rows = starts[is_start], ends[np.roll(is_start, -1)], rows[is_start]
    lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    merged_spans = arrays.struct_array(
        start=starts - offsets[rows], end=ends - offsets[rows]
    )
    return arrays.struct_array(
        spans=arrays.list_array(merged_spans, span_offsets),
        kept=arrays.string_array(kept_bytes, kept_offsets, pa.large_binary()),
    )
