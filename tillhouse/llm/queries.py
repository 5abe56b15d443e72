"""Built-in corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.embedding_dedup import find_embedding_near_duplicates
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.language_id import fit_language_identifier, identify_languages
from tillhouse.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tillhouse.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.token_counts import count_tokens, paragraph_sections
from tillhouse.llm.token_shards import TokenShards, write_token_shards
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.runtime.scratch import scratch_dir

TRAINING_MIX = MixConfig(round_robin_weights((5, 2, 1)), budget=1.5, max_epochs=2)
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Unlike the training tokenizer, this one preserves whitespace, so every character is counted.
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def embedding_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's link count, component and keep flag at cosine similarity >= 0.9."""
    return find_embedding_near_duplicates(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words that `TRAINING_MIX` samples from each document."""
    return plan_mix(read_table(spark, corpus_dir, "documents"), TRAINING_MIX)


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes; return counts and the remaining text's digest."""
    docs = read_table(spark, corpus_dir, "documents")
    return remove_repeated_substrings(docs, min_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove boilerplate lines; return per-document line counts and the remaining text's digest."""
    docs = read_table(spark, corpus_dir, "documents")
    deduped = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars=20, min_documents=3)
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels for testing."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, folds=5)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def ngram_jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster and link count at word 5-gram Jaccard similarity >= 0.8."""
    return jaccard_join(read_table(spark, corpus_dir, "documents"))


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count tokens per document and per paragraph."""
    docs = read_table(spark, corpus_dir, "documents")
    return count_tokens(docs, COUNTING_TOKENIZER, paragraph_sections())


def token_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as token shards and summarize the shard contents."""
    return summarize_shards(
        write_training_shards(read_table(spark, corpus_dir, "documents"))
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents for testing."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def write_training_shards(docs: DataFrame, folder: str | None = None) -> TokenShards:
    """Tokenize documents into training shards, by default in a new shared scratch directory."""
    folder = folder or scratch_dir(docs.sparkSession, "tokens")
    return write_token_shards(docs, folder, TRAINING_TOKENIZER, END_OF_DOCUMENT_ID)


def summarize_shards(shards: TokenShards) -> DataFrame:
    """Return each document's location, length and checksum, read back from the shard files."""
    return shards.documents(ids_crc32=crc32("ids"))


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by CRC32 of the id, reproducible in other tools. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
