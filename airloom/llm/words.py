"""Word-level text helpers. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from airloom.llm.arrays import from_binary, hash_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """Trim a text and collapse whitespace to single spaces; null becomes an empty string."""
    trimmed = trim(_normalize_whitespace(text))

    def collapse_spaces(value: Column) -> Column:
        return when(value.contains("  "), regexp_replace(value, "  +", " ")).otherwise(
            value
        )

    return transform(array(trimmed), collapse_spaces)[0]


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    # Splitting on a single literal character is several times faster than matching a regex.
    return size(array_remove(split(_normalize_whitespace(text), " "), "")).cast("long")


def split_lines(text: Column) -> Column:
    """Split a text on line feeds, returning null for null input."""
    return split(text, "\n")


def utf8_texts(docs: DataFrame) -> DataFrame:
    """Select each `doc_id` with its `text` as UTF-8 bytes, treating null text as empty."""
    text = coalesce("text", lit("")).cast("binary")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a bucket count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def word_hashes(texts: pa.Array, lower_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each word in a batch of texts, and the word count of each text.

    `lower_case` affects only the letters A to Z.
    """
    data, offsets = from_binary(texts)
    padded = np.insert(data, offsets, ord(" "))
    if lower_case:
        padded |= (padded - ord("A") < 26).view(np.uint8) << 5
    is_whitespace = (padded == ord(" ")) | (padded - ord("\t") < 5)
    word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return hash_slices(padded, starts, ends - starts), counts


def _normalize_whitespace(text: Column) -> Column:
    normalized = coalesce(text, lit(""))
    for char in "\t\n\v\f\r":
        normalized = replace(normalized, lit(char), lit(" "))
    return normalized
