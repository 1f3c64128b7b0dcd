import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import synchronising
from jobmart.llm.periodic_runs import collapse_runs, periodic_run_report
from jobmart.llm.symbols import SymbolSequence
from jobmart.llm.words import Words, scrambled
from tests.llm.corpus import (
    TextGenerator,
    documents,
    generate_adversarial_strings,
    generate_nested_repeat_texts,
    words_of,
)
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é\xa0é\t" * 12,
    "a A " * 5 + "a",
    "𠀋\v𠀋\f𠀋\r\n" * 4,
]


def find_runs_brute_force(words, min_length):
    """Find periodic runs by checking every period at every position, smallest period first."""
    word_ids, period_by_span = {}, {}
    values = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(values[period:] == values[:-period], prepend=False, append=False)
        )
        intervals = boundaries.reshape(-1, 2)
        for start, end in intervals[
            intervals[:, 1] - intervals[:, 0] >= max(min_length - period, period)
        ].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def build_report_brute_force(words, min_length=12):
    runs = find_runs_brute_force(words, min_length)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        runs,
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def assert_all_runs_found(texts):
    symbols = SymbolSequence(Words.of(pa.array(texts)))
    runs = synchronising.find_all_runs(symbols)
    columns = (
        symbols.text_at(runs.start),
        symbols.word_number(runs.start),
        runs.length,
        runs.period,
    )
    expected = [
        (text_idx, *run)
        for text_idx, text in enumerate(texts)
        for run in find_runs_brute_force(words_of(text), 0)
    ]
    assert list(zip(*(column.tolist() for column in columns))) == expected


@pytest.mark.parametrize("seed", range(3))
def test_finds_all_runs_in_nested_and_adversarial_texts(seed):
    assert_all_runs_found(
        [
            *generate_nested_repeat_texts(seed, 400),
            *generate_adversarial_strings(500 + 333 * seed),
        ]
    )


def test_finds_all_runs_in_single_text_batches():
    for text in [
        "",
        "a",
        "a a",
        "a b c d e a b c d e",
        *generate_nested_repeat_texts(3, 150),
    ]:
        assert_all_runs_found([text])


def test_finds_exact_tandem_repeat_at_every_period():
    units = [[f"w{i}" for i in range(period)] for period in range(1, 200)]
    units += [list(("abc" * 70)[:period]) for period in range(1, 200)]
    assert_all_runs_found(
        [" ".join(unit * 2) for unit in units]
        + [" ".join(unit + unit[:-1]) for unit in units]
    )


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        synchronising, "scrambled", lambda values: scrambled(values) % 5
    )
    assert_all_runs_found(
        [*generate_nested_repeat_texts(4, 60), *generate_adversarial_strings(200)]
    )


@pytest.mark.parametrize("least", [2, 12])
def test_report_matches_brute_force(spark, least):
    generator = TextGenerator()
    periodic_texts = [
        " ".join(generator.words(40) + generator.words(period) * 3 + generator.words(9))
        for period in (1, 4, 5, 30, 700)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        generator.prose(900),
        *generate_nested_repeat_texts(5, 60),
        *generate_adversarial_strings(300),
    ]
    expected = [
        (doc_id, *build_report_brute_force(words_of(text), least))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(periodic_run_report(documents(spark, texts), least).collect())
        == expected
    )


def test_report_handles_nested_runs_and_ties(spark):
    nested = ("la " * 12 + "stop ") * 2
    tied = "a b " * 6 + "then " + "c " * 12
    assert sorted(periodic_run_report(documents(spark, [nested, tied])).collect()) == [
        (0, 3, 0, 26, 13, 2000, [(0, 12, 1), (0, 26, 13), (13, 12, 1)], "la stop"),
        (1, 2, 0, 12, 2, 6000, [(0, 12, 2), (13, 12, 1)], "a b then c"),
    ]


def test_collapse_runs_preserves_other_texts_rows_and_columns(spark):
    periodic_text = "Start.\n" + "buy it now " * 5 + "end"
    clean_text = "Two  spaces,\nvery very good"
    input_df = documents(
        spark,
        [
            (1, periodic_text),
            (1, periodic_text),
            (None, clean_text),
            (2, None),
            (3, ""),
        ],
    )
    expected_df = documents(
        spark,
        [(1, "Start. buy it now end")] * 2 + [(None, clean_text), (2, None), (3, "")],
    )
    assert_rows_equal(collapse_runs(input_df), expected_df)
    assert (
        collapse_runs(documents(spark, [])).collect()
        == periodic_run_report(documents(spark, [])).collect()
        == []
    )


def test_report_handles_only_null_and_blank_texts(spark):
    report = (
        periodic_run_report(documents(spark, [None, "", " \n"]))
        .drop("doc_id")
        .collect()
    )
    assert report == [(0, None, None, None, None, [], "")] * 3


def test_finds_20mb_repeat_as_single_run(spark):
    period = 800_000
    unit = " ".join(f"w{i:07d}" for i in range(period))
    (row,) = periodic_run_report(
        documents(spark, [f"first {unit} {unit} {unit} last"])
    ).collect()
    assert (
        row.runs == [(1, 3 * period, period)] and row.collapsed == f"first {unit} last"
    )


def test_long_pattern_with_one_phase_shift_avoids_quadratic_time():
    num_repeats = 100_000
    runs = synchronising.find_all_runs(
        SymbolSequence(Words.of(pa.array([("a b " * num_repeats + "a ") * 2])))
    )
    assert sorted(runs.period.tolist()) == sorted(
        [2, 2, *range(1, 2 * num_repeats + 2, 2)]
    )
