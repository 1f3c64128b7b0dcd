"""Quality filters for repetitive text.

A suffix array over a text's words finds its maximal repeats, of any length and at any distance. The rules limit the
fraction of the text covered by the union of their spans, and the length of the longest repeat.

Words are split on ASCII whitespace and compared exactly. Each text is evaluated in full, independently and within its
input partition, so there is no shuffle and identical texts get the same result. A null or empty text has no words and
is rejected as short. A very long text uses up to 250 bytes per word in its Python worker. An empty input produces no
rows. Extra columns are ignored or passed through, regardless of their names.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from jobmart.llm.batches import to_list_array, apply_text_udf
from jobmart.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from jobmart.llm.symbols import SymbolSequence
from jobmart.llm.words import CharacterArray, Words

# Markup, table and template characters that count as symbols.
SYMBOLS = "#*$%&|<>"
# N-gram size for the basic rule, which counts the words in n-grams that occur more than once in a text.
WINDOW_WORDS = 3

_BASIC_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_METRICS = ("n_maximal_repeats", "covered_chars", "longest_repeat")


class RepetitionThresholds(NamedTuple):
    """Filter thresholds. The first two configure the basic rules; the rest apply to maximal repeats."""

    least_words: int = 50
    most_window_percent: int = 50
    least_repeat_words: int = 5
    most_covered_percent: int = 20
    most_repeat_words: int = 100


def measure_repetition(
    text: Column | str = "text",
    least_repeat_words: int = RepetitionThresholds().least_repeat_words,
) -> Column:
    """Return a struct column of repetition metrics for a text. Characters are counted as code points.

    - ``n_words``, ``word_chars``, ``n_symbols``: number of words, characters in words, and symbol characters;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur at least twice, including first occurrences;
    - ``n_maximal_repeats``: maximal repeats of at least ``least_repeat_words`` words;
    - ``longest_repeat``: length in words of the longest such repeat, or 0;
    - ``spans``: union of all their occurrences, which may overlap, as zero-based ``[start, end)`` word offsets;
    - ``covered_chars``: characters in the words within those spans.
    """
    if least_repeat_words < 1:
        raise ValueError(f"a repeat has at least one word, not {least_repeat_words}")
    metrics_ddl = ", ".join(
        f"{name} bigint" for name in (*_BASIC_METRICS, *_REPEAT_METRICS)
    )
    schema = f"{metrics_ddl}, spans array<struct<start: bigint, end: bigint>>"
    return apply_text_udf(
        partial(_measure_batch, least_repeat_words=least_repeat_words), schema, text
    )


def repetition_report(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``measure_repetition`` metrics and the filter result.

    ``base_failed`` is true if a basic rule fails, and ``kept`` is true if all rules pass. ``broken_rule`` is the first
    failed rule out of 'short', 'repeated_windows', 'covered_by_repeats' and 'long_repeat', or null.
    """
    metrics_df = docs.select(
        "doc_id",
        measure_repetition("text", thresholds.least_repeat_words).alias("found"),
    )
    failed_rule = _first_failed_rule(col("found"), thresholds)
    return metrics_df.select(
        "doc_id",
        *(f"found.{name}" for name in _BASIC_METRICS),
        isnotnull(_first_failed_basic_rule(col("found"), thresholds)).alias(
            "base_failed"
        ),
        isnull(failed_rule).alias("kept"),
        failed_rule.alias("broken_rule"),
        *(f"found.{name}" for name in (*_REPEAT_METRICS, "spans")),
    )


def drop_repetitive(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows whose text passes all rules, unchanged. A text exactly at a threshold passes."""
    return docs.where(
        isnull(
            _first_failed_rule(
                measure_repetition("text", thresholds.least_repeat_words), thresholds
            )
        )
    )


def _first_failed_basic_rule(
    metrics: Column, thresholds: RepetitionThresholds
) -> Column:
    exceeds_ngram_limit = (
        100 * metrics.n_repeat_words > thresholds.most_window_percent * metrics.n_words
    )
    return when(metrics.n_words < thresholds.least_words, "short").when(
        exceeds_ngram_limit, "repeated_windows"
    )


def _first_failed_rule(metrics: Column, thresholds: RepetitionThresholds) -> Column:
    return (
        _first_failed_basic_rule(metrics, thresholds)
        .when(
            100 * metrics.covered_chars
            > thresholds.most_covered_percent * metrics.word_chars,
            "covered_by_repeats",
        )
        .when(metrics.longest_repeat > thresholds.most_repeat_words, "long_repeat")
    )


def _measure_batch(texts: pa.Array, least_repeat_words: int) -> pa.StructArray:
    words = Words.of(texts)
    symbols = SymbolSequence(words)
    characters = CharacterArray(words.distinct)
    suffix_array = build_suffix_array(symbols.values)
    lcp = build_lcp_array(symbols, suffix_array)
    ngram_repeats, repeats = (
        find_maximal_repeats(symbols, suffix_array, lcp, min_words)
        for min_words in (WINDOW_WORDS, least_repeat_words)
    )
    ngram_mask, repeat_mask = (
        symbols.within(matches.starts, matches.starts + matches.lengths)
        for matches in (ngram_repeats, repeats)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, symbols.text_at(repeats.starts), repeats.lengths)
    word_lengths = characters.lengths[words.codes]
    fields = {
        "n_words": words.counts,
        "word_chars": words.sums(word_lengths),
        "n_symbols": words.sums(
            characters.count(characters.among(SYMBOLS))[words.codes]
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.sums(ngram_mask[symbols.word_places]),
        "n_maximal_repeats": symbols.per_text(repeats.examples),
        "covered_chars": words.sums(word_lengths * repeat_mask[symbols.word_places]),
        "longest_repeat": longest_repeat,
        "spans": _covered_spans(symbols, repeat_mask),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _covered_spans(symbols: SymbolSequence, is_covered: np.ndarray) -> pa.ListArray:
    starts, ends = (np.flatnonzero(np.diff(is_covered)) + 1).reshape(-1, 2).T
    word_offsets = symbols.word_number(starts)
    spans = pa.StructArray.from_arrays(
        [word_offsets, word_offsets + ends - starts], ["start", "end"]
    )
    return to_list_array(spans, symbols.per_text(starts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    _, first_occurrences = np.unique(
        text_indices * len(has_word) + line_codes, return_index=True
    )
    return np.bincount(np.delete(text_indices, first_occurrences), minlength=len(texts))
