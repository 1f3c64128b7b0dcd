"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

A *run* is a maximal span of words that is at least twice as long as its smallest period. Runs may overlap or be nested.
All runs are found, regardless of period.

Words are delimited by ASCII whitespace, indexed from 0 and compared exactly. Each text is processed independently and
in full within its partition, so there is no shuffle and duplicate rows give duplicate results. Null and empty texts
have no runs. A very long text needs up to 250 bytes per word of Python worker memory and O(n log^2 n) time in the
worst case. Empty input produces no rows. Extra columns are ignored or passed through regardless of their names.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, size, when

from jobmart.llm.batches import to_list_array, apply_text_udf
from jobmart.llm.symbols import SymbolSequence
from jobmart.llm.synchronising import find_all_runs
from jobmart.llm.words import Words, join_words

# Shorter runs, like "very very good", are ordinary language.
MIN_RUN_WORDS = 12

_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_periodic_runs(
    text: Column | str = "text", least_words: int = MIN_RUN_WORDS
) -> Column:
    """Return a struct column with a text's ``runs`` of at least ``least_words`` words and its ``collapsed`` text.

    Runs are sorted by start, then period. ``collapsed`` keeps only each run's first period and is single-spaced.
    """
    return apply_text_udf(
        partial(_find_runs_batch, least_words=least_words), _SCHEMA, text
    )


def periodic_run_report(docs: DataFrame, least_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Report each row's ``doc_id``, ``n_runs``, longest run, ``runs`` and ``collapsed`` (see ``find_periodic_runs``).

    The longest run is described by ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 * length / period,
    rounded down). Ties go to the smaller start, then the smaller period. All four are null if the text has no runs.
    """
    runs_df = docs.select(
        "doc_id", find_periodic_runs("text", least_words).alias("found")
    ).select("doc_id", "found.*")
    longest_run = get(
        "runs", array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
    return runs_df.withColumn("longest", longest_run).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        "runs",
        "collapsed",
    )


def collapse_runs(docs: DataFrame, least_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse the runs in each row's ``text``. Texts without runs, including nulls, are left unchanged."""
    result = find_periodic_runs("text", least_words)
    return docs.withColumn(
        "text", when(size(result.runs) > 0, result.collapsed).otherwise(col("text"))
    )


def _find_runs_batch(texts: pa.Array, least_words: int) -> pa.StructArray:
    words = Words.of(texts)
    symbols = SymbolSequence(words)
    runs = find_all_runs(symbols)
    runs = runs.at(runs.length >= least_words)
    fields = {
        "start": symbols.word_number(runs.start),
        "length": runs.length,
        "period": runs.period,
    }
    run_lists = to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)),
        symbols.per_text(runs.start),
    )
    keep_mask = ~symbols.within(runs.start + runs.period, runs.end)[symbols.word_places]
    collapsed = join_words(
        words.distinct, words.codes[keep_mask], words.sums(keep_mask)
    )
    return pa.StructArray.from_arrays([run_lists, collapsed], ["runs", "collapsed"])
