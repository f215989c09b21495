"""Line-first cleaning: judge each line, remove the bad ones, then judge the document by its loss.

The rules follow those published for C4 (Raffel et al. 2020) and RefinedWeb (Penedo et al. 2023).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from airloom.llm.arrays import (
    combine_hashes,
    from_binary,
    segment_ids,
    split_text_batches,
)
from airloom.llm.words import WORD_PATTERN, split_lines, word_count, word_hashes

SYMBOLS = "#*$%&|<>"

# Marks that end a sentence. The first kind needs a space after it, the second does not.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""

# What stands between the entries of a menu or a breadcrumb trail.
_MENU_SEPARATOR = r"[|•·›]|\s[>»/]\s"

# Labels of links and buttons.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Wording of legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

REJECTION_REASONS = ("boilerplate", "navigation", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """The limits of the rules.

    - boilerplate: a line of up to `max_notice_chars` characters with one of the `boilerplate`
      phrases.
    - navigation: a line of up to `max_label_chars` characters that starts with one of the
      `navigation` phrases, or one of three or more menu entries with up to `max_entry_words` words
      on average.
    - punctuation: a line in which no sentence ends, or in which the share of `SYMBOLS` among the
      characters is above `max_symbol_share`.

    A document may lose up to `max_loss` of its characters, not counting line feeds.
    """

    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_PHRASES
    max_notice_chars: int = 200
    max_label_chars: int = 40
    max_entry_words: int = 3
    max_symbol_share: float = 0.1
    max_loss: float = 0.3

    def fault(self, line: Column) -> Column:
        """The first of `FAULTS` that a line has; null if it is sound or blank."""
        length = F.length(line)
        is_notice = (length <= self.max_notice_chars) & line.rlike(
            _build_phrase_regex(self.boilerplate)
        )
        is_label = (length <= self.max_label_chars) & line.rlike(
            r"^\W*" + _build_phrase_regex(self.navigation)
        )
        separators = regexp_count(line, lit(_MENU_SEPARATOR))
        entry_words = word_count(regexp_replace(line, _MENU_SEPARATOR, " "))
        is_menu = (separators >= 2) & (
            entry_words <= self.max_entry_words * (separators + 1)
        )
        is_noisy = (
            regexp_count(line, lit(f"[{SYMBOLS}]")) > self.max_symbol_share * length
        )
        return (
            when(~line.rlike(WORD_PATTERN), None)
            .when(is_notice, "boilerplate")
            .when(is_label | is_menu, "navigation")
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove the faulty lines of every `text`, and say whether the document is worth keeping.

    Gives per row, repeated or not: `doc_id`, `clean_text`, `n_<fault>_lines` for each of `FAULTS`,
    `lost_share`, `kept`, and the `statistics` of the original text (see `text_statistics`).
    A loss of exactly `max_loss` is allowed. A null text stays null; like any text that is left
    without a word, it is not kept.
    """
    text = col("text")
    judged = transform(
        split_lines(coalesce(text, lit(""))),
        lambda line: struct(line.alias("line"), rules.fault(line).alias("fault")),
    )
    # As the output of a generator, the verdicts are computed once however often they are used.
    rows = docs.select("doc_id", "text", explode(array(judged)).alias("judged"))

    def count(fault: str) -> Column:
        return size(F.filter("judged", lambda line: line["fault"] == fault)).cast(
            "long"
        )

    sound = F.filter("judged", lambda line: line["fault"].isNull())["line"]
    faulty = F.filter("judged", lambda line: line["fault"].isNotNull())["line"]
    lost = try_divide(
        F.length(array_join(faulty, "")), F.length(text) - size("judged") + 1
    )
    cleaned = rows.select(
        "doc_id",
        when(text.isNotNull(), array_join(sound, "\n")).alias("clean_text"),
        *(count(fault).alias(f"n_{fault}_lines") for fault in REJECTION_REASONS),
        coalesce(lost, lit(0.0)).alias("lost_share"),
        text_statistics(text).alias("statistics"),
    )
    has_word = coalesce(col("clean_text").rlike(WORD_PATTERN), lit(False))
    return cleaned.withColumn("kept", has_word & (col("lost_share") <= rules.max_loss))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text, all 0 if it is null.

    `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_repeat_words`, the words in
    three-word windows that the text has more than once; and `n_dup_lines`, the lines with a word
    that equal an earlier line.
    """
    schema = (
        "struct<n_words long, word_chars long, n_symbols long, n_repeat_words long>"
    )
    worded = F.filter(
        split_lines(coalesce(text, lit(""))), lambda line: line.rlike(WORD_PATTERN)
    )
    repeated_lines = (size(worded) - size(array_distinct(worded))).cast("long")
    counts = arrow_udf(_word_statistics, schema)(text.cast("binary"))
    return counts.withField("n_dup_lines", repeated_lines)


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    choices = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return rf"(?iu)\b({choices})\b" if phrases else "(?!)"


def _word_statistics(texts: pa.Array) -> pa.Array:
    byte = np.arange(256)
    adds_no_char = np.isin(byte, list(b" \t\n\v\f\r")) | (byte >> 6 == 0b10)
    is_symbol = np.isin(byte, list(SYMBOLS.encode()))
    parts = []
    for batch in split_text_batches([pa.record_batch({"text": texts})]):
        data, bounds = from_binary(batch["text"])
        others, symbols = (
            np.diff(np.searchsorted(np.flatnonzero(kind[data]), bounds))
            for kind in (adds_no_char, is_symbol)
        )
        hashes, n_words = word_hashes(batch["text"], lower_case=False)
        counts = {
            "n_words": n_words,
            "word_chars": np.diff(bounds) - others,
            "n_symbols": symbols,
            "n_repeat_words": _count_repeated_words(hashes, n_words),
        }
        parts.append(pa.record_batch(counts).to_struct_array())
    return pa.concat_arrays(parts)


def _count_repeated_words(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    owners = segment_ids(n_words)
    starts = np.flatnonzero(owners[:-2] == owners[2:])
    windows = owners[starts].astype(np.uint64)
    for place in range(3):
        windows = combine_hashes(windows, hashes[starts + place])
    order = np.argsort(windows)
    twins = np.flatnonzero(np.diff(windows[order]) == 0)
    repeated = starts[order[np.concatenate([twins, twins + 1])]]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated[:, None] + np.arange(3)] = True
    return np.bincount(owners[is_covered], minlength=len(n_words))
