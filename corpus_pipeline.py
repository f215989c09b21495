"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from airloom.llm import jaccard, language, line_templates, mixing, packing
from airloom.llm.queries import END_ID, SOURCE_WEIGHTS, VOCABULARY_FILE
from airloom.llm.token_ids import Vocabulary
from airloom.llm.words import WORD_PATTERN
from airloom.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and keep confidently classified documents.

    Null texts and texts without letters are dropped; a null `lang` alone does not drop a row.
    Duplicate rows are kept or dropped together. Without labels, no document can be classified.
    """
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, and recompute `n_chars`.

    A document is dropped if this removes all its words. Null texts, empty texts and rows with a
    null id pass through unchanged. Duplicate rows are transformed identically.
    """
    cleaned = line_templates.drop_template_lines(docs)
    retained = cleaned.filter(
        (size("dropped_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", length("text").cast("long"))
    return retained.select(updated_doc.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null id never match and are kept. Duplicate rows of a retained id are
    also kept.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times for a per-source word ratio of 1 : 2 : 3 : 1 : ...

    Copies keep their `doc_id`. A null source sorts last, and a null text counts as zero words.
    """
    return mixing.mix_sources(docs, mixing.cycling_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of up to 4096 tokens, with `ids` as 16-bit little-endian integers.

    All rows are packed, including upsampled copies. A null or empty text yields one end token.
    """
    pieces = packing.pack_pieces(
        docs, Vocabulary.load(VOCABULARY_FILE), END_ID, window=4096
    )
    return packing.build_sequences(pieces)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents.parquet` in `sf_dir`, writing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
