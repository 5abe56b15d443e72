"""Tokenized corpus shards that can be read, counted and searched without fully decoding them.

    folder/shards/*.zstd.parquet   one single-row file per shard: `shard`, `doc_ids`, `doc_tokens`,
                                   and the `planes` and `ranks` of its wavelet matrix
    folder/manifest/               one row per shard: `shard`, `file`, `n_tokens`, and `start`
                                   (the total token count of all preceding shards)

Parquet is only a container format. It provides compression and Spark's commit protocol on any file
system, so executor loss cannot leave a partially written shard. The manifest is written last.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from tillhouse.llm import arrays
from tillhouse.llm.corpus import ROW_KEY, documents
from tillhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    map_partitions,
    limit_arrow_batch_bytes,
    text_portions,
)
from tillhouse.llm.tokenizer import broadcast_tokenizer
from tillhouse.llm.wavelet import WaveletMatrix
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import group_ordered, running_sum
from tillhouse.runtime.scratch import temporary_scratch

_SHARD_SCHEMA = "shard long, doc_ids array<long>, doc_tokens array<long>, planes binary, ranks binary"


@dataclass(frozen=True)
class Shard:
    """The `tokens` of consecutive documents, with `offsets` marking the document boundaries."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Read a shard file without Spark, for example from a training job."""
        return cls.from_row(pq.read_table(path), 0)

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row: int) -> "Shard":
        """Build a shard from one row of an Arrow table or record batch."""
        offsets = arrays.lengths_to_offsets(table["doc_tokens"][row].values.to_numpy())
        buffers = (table[name][row].as_buffer() for name in ("planes", "ranks"))
        tokens = WaveletMatrix(int(offsets[-1]), *buffers)
        return cls(
            table["shard"][row].as_py(), table["doc_ids"][row].values, offsets, tokens
        )


@dataclass(frozen=True)
class TokenShards:
    """Reader for a folder of shards written by `write_token_shards`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, **derived_cols: Column) -> DataFrame:
        """Return `doc_id`, global `start` offset, `n_tokens` and `ids` (little-endian uint32).

        If given, `derived_cols` are computed from `ids` and replace it before any shuffle.
        """
        docs = self._map(
            _decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )
        return self._placed(
            docs.withColumns(derived_cols).drop("ids") if derived_cols else docs,
            "start",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count occurrences of each given token, returning `token_id` and `occurs`."""
        shard_counts = self._map(
            partial(_count, token_ids=token_ids), "token_id long, occurs long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("occurs").alias("occurs"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the global `position`, `doc_id` and in-document `offset` of each token occurrence."""
        schema = "position long, doc_id long, offset long"
        return self._placed(
            self._map(partial(_find_token_positions, token_id=token_id), schema),
            "position",
        )

    def _map(self, func: Callable[[Shard], ColumnBatch], schema: str) -> DataFrame:
        """Apply `func` to each shard and add the shard number as a `shard` column."""

        def process_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for row in range(len(batch)):
                shard = Shard.from_row(batch, row)
                columns = func(shard)
                yield {
                    **columns,
                    "shard": np.full(max(map(len, columns.values())), shard.number),
                }

        return map_batches(
            _read_shards(self.spark, self.folder),
            process_batch,
            f"{schema}, shard long",
        )

    def _placed(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert `position_col` from a shard-local offset to a global token offset."""
        joined = lookup_join(
            df, self.manifest().selectExpr("shard", "start AS before"), "shard"
        )
        return joined.withColumn(position_col, expr(f"{position_col} + before")).drop(
            "shard", "before"
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**21,
) -> TokenShards:
    """Tokenize each text, append `end_id`, and write shards to a new folder by ascending `doc_id`.

    Each shard holds whole documents totaling at most `shard_tokens` tokens; a longer document gets
    its own shard. Null or empty text produces only `end_id`. Rows are not deduplicated. Null
    document IDs sort first, and ties are broken by text checksum. Empty input produces no shards
    and an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    sorted_docs = (
        documents(docs)
        .select("doc_id", "text", *ROW_KEY)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
        .select("doc_id", "text", monotonically_increasing_id().alias("place"))
    )
    pack = partial(
        _pack_shards, tokenizer=tokenizer, end_id=end_id, shard_tokens=shard_tokens
    )
    writer = map_partitions(sorted_docs, pack, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    with limit_arrow_batch_bytes(spark):
        writer.parquet(f"{folder}/shards", mode="errorifexists", compression="zstd")

    shard_sizes = _read_shards(spark, folder).selectExpr(
        "shard",
        "_metadata.file_name AS file",
        "aggregate(doc_tokens, 0L, (sum, n) -> sum + n) AS n_tokens",
    )
    with temporary_scratch():
        running_totals = (
            group_ordered(shard_sizes, [], ["shard"])
            .add(stop=running_sum("n_tokens"))
            .rows()
        )
        manifest = running_totals.selectExpr(
            "shard", "file", "n_tokens", "stop - n_tokens AS start"
        )
        manifest.write.parquet(f"{folder}/manifest", mode="errorifexists")
    return TokenShards(spark, folder)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _pack_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[ColumnBatch]:
    """Greedily pack documents into shards, so that only a partition's last shard is underfilled.

    A shard's number is the `place` value of its first document, so numbers follow `doc_id` order.
    """
    token_ids = np.empty(0, np.uint32)
    lengths = np.empty(0, np.int64)
    doc_ids = sequence_ids = pa.array([], pa.int64())
    chunks = chain.from_iterable(map(text_portions, batches))
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        tokens = tokenizer.value.encoder.encode(chunk["text"])
        token_ids = np.append(
            token_ids, np.insert(tokens.values, tokens.offsets[1:], end_id)
        )
        lengths = np.append(lengths, np.diff(tokens.offsets) + 1)
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        sequence_ids = pa.concat_arrays([sequence_ids, chunk["place"]])
        while len(token_ids) >= (1 if next_chunk is None else shard_tokens):
            offsets = arrays.lengths_to_offsets(lengths)
            num_docs = next(arrays.chunk_slices(offsets, shard_tokens)).stop
            matrix = WaveletMatrix.of(token_ids[: offsets[num_docs]])
            yield {
                "shard": sequence_ids[:1],
                "doc_ids": arrays.list_array(doc_ids[:num_docs], [0, num_docs]),
                "doc_tokens": arrays.list_array(lengths[:num_docs], [0, num_docs]),
                "planes": pa.array([matrix.planes]),
                "ranks": pa.array([matrix.ranks]),
            }
            token_ids = token_ids[offsets[num_docs] :]
            lengths = lengths[num_docs:]
            doc_ids = doc_ids[num_docs:]
            sequence_ids = sequence_ids[num_docs:]


def _decode_shard(shard: Shard) -> ColumnBatch:
    token_bytes = shard.tokens.decode().astype("<u4").view(np.uint8)
    return {
        "doc_id": shard.doc_ids,
        "start": shard.offsets[:-1],
        "n_tokens": np.diff(shard.offsets),
        "ids": arrays.string_array(token_bytes, 4 * shard.offsets, pa.large_binary()),
    }


def _count(shard: Shard, token_ids: Sequence[int]) -> ColumnBatch:
    distinct_ids = sorted(set(token_ids))
    counts = [shard.tokens.count(token_id) for token_id in distinct_ids]
    return {
        "token_id": np.array(distinct_ids, np.int64),
        "occurs": np.array(counts, np.int64),
    }


def _find_token_positions(shard: Shard, token_id: int) -> ColumnBatch:
    positions = shard.tokens.occurrences(token_id)
    doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
    return {
        "position": positions,
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": positions - shard.offsets[doc_indices],
    }
