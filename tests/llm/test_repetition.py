from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from jobmart.llm.queries import repetition_rules
from jobmart.llm.repetition import (
    RepetitionThresholds,
    drop_repetitive,
    measure_repetition,
    repetition_report,
)
from jobmart.llm.suffix_array import build_suffix_array
from jobmart.llm.symbols import SymbolSequence
from jobmart.llm.words import Words
from tests.llm.corpus import (
    TextGenerator,
    documents,
    generate_adversarial_strings,
    generate_nested_repeat_texts,
    get_sample_folder,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n",
    "one",
    "a\xa0b 𠀋 é <b>#1</b> 5% $&|*",
    "x\n\n \n \nx\nx\r\nx \n\vx\nx",
    "a\0b a\0b a\0c",
]


def find_repeats_brute_force(words, min_length):
    """Return (length, start positions) for each maximal repeat, extending all repeated n-grams one word at a time."""
    padded = [*words, None]
    groups = [range(len(words))]
    repeats = []
    for length in range(len(words) + 1):
        next_groups = []
        for positions in groups:
            by_next_word = defaultdict(list)
            for pos in positions:
                by_next_word[padded[pos + length]].append(pos)
            if (
                length >= min_length
                and len(by_next_word) > 1
                and len({padded[pos - 1] for pos in positions}) > 1
            ):
                repeats.append((length, positions))
            next_groups += [group for group in by_next_word.values() if len(group) > 1]
        groups = next_groups
    return repeats


def compute_metrics_brute_force(text, min_length=5):
    words = words_of(text)
    trigrams = defaultdict(list)
    for pos in range(len(words) - 2):
        trigrams[tuple(words[pos : pos + 3])].append(pos)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    repeats = find_repeats_brute_force(words, min_length)
    max_length_by_start = {
        pos: length for length, positions in repeats for pos in positions
    }
    covered = sorted(
        {
            pos + offset
            for pos, length in max_length_by_start.items()
            for offset in range(length)
        }
    )
    spans = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + offset
                for starts in trigrams.values()
                if starts[1:]
                for pos in starts
                for offset in range(3)
            }
        ),
        "n_maximal_repeats": len(repeats),
        "covered_chars": sum(len(words[pos]) for pos in covered),
        "longest_repeat": max((length for length, _ in repeats), default=0),
        "spans": [{"start": span[0], "end": span[-1] + 1} for span in spans],
    }


def make_distinct_words(prefix, count):
    """Return a text of ``count`` distinct five-character words."""
    return " ".join(f"{prefix}{number:04d}" for number in range(count))


def test_suffix_array_is_sorted():
    values = SymbolSequence(
        Words.of(
            pa.array(
                [
                    *generate_nested_repeat_texts(0, 8),
                    "",
                    *generate_adversarial_strings(90),
                ]
            )
        )
    ).values
    symbols = values.tolist()
    assert build_suffix_array(values).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@pytest.mark.parametrize("least", [1, 5, 12])
def test_metrics_match_brute_force(spark, least):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_adversarial_strings(200),
        *generate_nested_repeat_texts(least, 150),
        TextGenerator().prose(500),
    ]
    actual = (
        documents(spark, texts)
        .select("doc_id", measure_repetition("text", least))
        .collect()
    )
    assert {doc_id: metrics.asDict(True) for doc_id, metrics in actual} == {
        doc_id: compute_metrics_brute_force(text, least)
        for doc_id, text in enumerate(texts)
    }


def test_sample_corpus_matches_brute_force(spark):
    actual = {
        row.doc_id: row.asDict()
        for row in repetition_rules(spark, get_sample_folder()).collect()
    }
    rows = read_sample_rows("documents")
    assert len(actual) == len(rows)
    for row in rows:
        expected = compute_metrics_brute_force(row["text"])
        del expected["spans"]
        base_failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        is_kept = (
            not base_failed
            and 5 * expected["covered_chars"] <= expected["word_chars"]
            and expected["longest_repeat"] <= 100
        )
        assert (
            expected | {"base_failed": base_failed, "kept": is_kept}
        ).items() <= actual[row["doc_id"]].items()


def test_rule_thresholds_are_inclusive(spark):
    def make_repeated_passage(passage_length, gap_length):
        return f"{make_distinct_words('r', passage_length)} {make_distinct_words('u', gap_length)} {make_distinct_words('r', passage_length)}"

    def make_repeated_trigrams(num_unique_words):
        return (
            " ".join(f"a{i} b{i} c{i} a{i} b{i} c{i}" for i in range(10))
            + " "
            + make_distinct_words("u", num_unique_words)
        )

    cases = [
        (None, "short"),
        (make_distinct_words("u", 49), "short"),
        (make_distinct_words("u", 50), None),
        (make_repeated_trigrams(59), "repeated_windows"),
        (make_repeated_trigrams(60), None),
        (make_repeated_passage(10, 79), "covered_by_repeats"),
        (make_repeated_passage(10, 80), None),
        (make_repeated_passage(101, 2000), "long_repeat"),
        (make_repeated_passage(100, 2000), None),
    ]
    docs_df = documents(spark, [text for text, _ in cases])
    expected = [
        (doc_id, rule in ("short", "repeated_windows"), rule is None, rule)
        for doc_id, (_, rule) in enumerate(cases)
    ]
    assert_rows_equal(
        repetition_report(docs_df).select(
            "doc_id", "base_failed", "kept", "broken_rule"
        ),
        expected,
    )
    assert_rows_equal(drop_repetitive(docs_df), docs_df.where("doc_id IN (2, 4, 6, 8)"))
    assert_rows_equal(
        drop_repetitive(docs_df, RepetitionThresholds(0, 100, 5, 100, 101)), docs_df
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = make_distinct_words("u", 60)
    report_df = repetition_report(
        documents(spark, [(1, text), (1, text), (None, text)])
    )
    assert_rows_equal(
        report_df.select("doc_id", "n_repeat_words", "kept"),
        [(1, 0, True), (1, 0, True), (None, 0, True)],
    )
    assert (
        repetition_report(documents(spark, [])).collect()
        == drop_repetitive(documents(spark, [])).collect()
        == []
    )


def test_handles_input_with_only_blank_texts(spark):
    rows = (
        repetition_report(documents(spark, [None, "", " \n"])).drop("doc_id").collect()
    )
    assert rows == [(0, 0, 0, 0, 0, True, False, "short", 0, 0, 0, [])] * 3


def test_detects_repeat_twenty_megabytes_apart(spark):
    passage = make_distinct_words("r", 150)
    gap_length = 2_400_000
    text = f"{passage} {' '.join(f'u{number:07d}' for number in range(gap_length))} {passage}"
    (row,) = repetition_report(documents(spark, [text])).collect()
    assert (row.broken_rule, row.longest_repeat, row.n_maximal_repeats) == (
        "long_repeat",
        150,
        1,
    )
    assert row.spans == [(0, 150), (gap_length + 150, gap_length + 300)]


def test_single_repeated_word_avoids_quadratic_runtime(spark):
    (row,) = repetition_report(documents(spark, ["la " * 300_000])).collect()
    assert (row.longest_repeat, row.n_maximal_repeats, row.spans) == (
        299_999,
        299_995,
        [(0, 300_000)],
    )


def test_filter_evaluates_udf_once_without_shuffle(spark):
    filtered_df = drop_repetitive(
        spark.read.parquet(f"{get_sample_folder()}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("apply(") == 1 and "Exchange" not in plan
