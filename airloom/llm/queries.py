"""Queries that apply each operator to a full input table. Each takes `(spark, data_dir)`."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from airloom.llm import (
    archive_reader,
    archive_writer,
    embedding_duplicates,
    jaccard,
    kneser_ney,
    language,
    line_quality,
    line_templates,
    mixing,
    packing,
    repeats,
)
from airloom.llm.staging import stage_to_parquet
from airloom.llm.token_ids import Vocabulary
from airloom.sources.scratch import scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of documents `held_out` from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back, and return each page's record metadata."""
    packages = archive_writer.write_packages(
        _read_table(spark, data_dir, "pages"), scratch_path(spark)
    )
    records = archive_reader.read_packages(packages).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return archive_reader.resolve_revisits(
        stage_to_parquet(records), ["page_id", *payload_cols]
    ).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if they pass cleaning and have 50+ words, at most half repeated."""
    cleaned = line_quality.clean_lines(_read_table(spark, data_dir, "documents"))
    n_words = col("statistics.n_words")
    n_repeats = col("statistics.n_repeat_words")
    base_failed = (n_words < 50) | (100 * n_repeats > 50 * n_words)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return cleaned.select(
        "doc_id",
        *(f"statistics.{name}" for name in count_cols),
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        *(f"n_{reason}_lines" for reason in line_quality.REJECTION_REASONS),
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled words per document for a corpus-sized mix, cycling source weights 1, 2, 3."""
    docs = _read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cycling_weights(SOURCE_WEIGHTS), carried=["doc_id", "source"]
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "document.source",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and flag the first of each as `kept`."""
    clusters = embedding_duplicates.cluster_embeddings(
        _read_table(spark, data_dir, "embeddings"), 0.9
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    cleaned = repeats.remove_repeats(
        _read_table(spark, data_dir, "documents"), min_length=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    id_type = vocabulary.id_type

    def compute_checksums(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_py(), id_type).astype("<u4") for ids in pieces
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    pieces = packing.pack_pieces(
        _read_table(spark, data_dir, "documents"), vocabulary, END_ID, 4096
    )
    checksum = arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with recurring templates and return the cleaned text and dropped line numbers."""
    cleaned = line_templates.drop_template_lines(
        _read_table(spark, data_dir, "documents")
    )
    n_dropped = size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select("document.doc_id", "text", n_dropped, "dropped_lines")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by trigram log10 probability, with a fifth `held_out` from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = kneser_ney.fit_kneser_ney(
        docs.filter(~held_out), scratch_path(spark), order=3
    )
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model[0].occurrences).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    config = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard.cluster_near_duplicates(
        _read_table(spark, data_dir, "documents"), config
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
