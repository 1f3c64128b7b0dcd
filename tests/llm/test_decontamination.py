import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm import decontamination
from jobmart.llm.alignment import Stretches, meets_alignment_threshold, smith_waterman
from jobmart.llm.batches import start_offsets
from jobmart.llm.decontamination import (
    MatchCriteria,
    SeedIndex,
    tokenize_normalized,
    contamination_report,
    decontaminate,
    find_benchmark_matches,
)
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import SCHEMAS, TextGenerator, documents
from tests.support import assert_rows_equal

# Synthetic benchmark question.
QUESTION = "Which river flows through the old capital, and how many bridges cross it before it reaches the café by the sea?"


def compute_local_alignment_score(item, text, stem):
    table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(text):
            match_score = 2 if a == b else 1 if stem(a) == stem(b) else -1
            table[i + 1][j + 1] = max(
                0, table[i][j] + match_score, table[i][j + 1] - 1, table[i + 1][j] - 1
            )
    return max(map(max, table))


def make_benchmark_df(spark, items):
    return create_small_df(spark, list(items), SCHEMAS["benchmark"])


TOKEN_LIST_STRATEGY = st.lists(
    st.sampled_from([1 << 32, 1 << 32 | 1, 2 << 32, 3 << 32]), max_size=14
)


@settings(deadline=None, derandomize=True, database=None)
@given(TOKEN_LIST_STRATEGY, TOKEN_LIST_STRATEGY)
def test_smith_waterman_matches_reference_score(item, text):
    score = smith_waterman(np.array(item, np.uint64), np.array(text, np.uint64))[0]
    assert score == compute_local_alignment_score(
        item, text, stem=lambda token: token >> 32
    )


@pytest.mark.parametrize("stems", [2, 5, 40])
def test_batched_threshold_check_matches_reference_scores(stems):
    rng = np.random.default_rng(stems)

    def generate_sequences():
        lengths = rng.integers(1, 60, 300)
        tokens = rng.integers(stems, size=lengths.sum()) << 32 | rng.integers(
            2, size=lengths.sum()
        )
        token_lists = [
            part.tolist() for part in np.split(tokens, np.cumsum(lengths)[:-1])
        ]
        return (
            Stretches(tokens.view(np.uint64), start_offsets(lengths), lengths),
            token_lists,
        )

    (items, item_lists), (passages, passage_lists) = (
        generate_sequences(),
        generate_sequences(),
    )
    scores = np.array(
        [
            compute_local_alignment_score(*pair, lambda token: token >> 32)
            for pair in zip(item_lists, passage_lists)
        ]
    )
    assert (
        meets_alignment_threshold(items, passages, np.maximum(scores, 1))
        == (scores > 0)
    ).all()
    assert not meets_alignment_threshold(items, passages, scores + 1).any()


def test_finds_edited_copies_without_shared_trigrams(spark):
    generator = TextGenerator(11)
    items = [generator.words(size) for size in (60, 70, 80)]
    edits = [
        lambda pos, word: ["other"] if pos % 3 == 2 else [word],
        lambda pos, word: ["other"] if pos % 2 else [word],
        lambda pos, word: [] if pos % 3 == 2 else [word],
        lambda pos, word: [word, "other"] if pos % 2 else [word],
        lambda pos, word: [word, "other"],
    ]
    copies = [
        [token for pair in enumerate(item) for token in edit(*pair)]
        for edit in edits
        for item in items
    ]
    texts = [[*generator.words(30), *copy, *generator.words(30)] for copy in copies]
    expected = [
        (
            n,
            n % 3,
            compute_local_alignment_score(items[n % 3], text, lambda word: word[:5]),
        )
        for n, text in enumerate(texts)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, map(" ".join, texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), expected)


def test_prefix_shared_by_all_items_does_not_trigger_full_alignment(monkeypatch):
    generator = TextGenerator(12)
    prefix = "which one of the following best describes"
    alignment_calls = []
    items = [
        " ".join([prefix, *generator.choices(generator.vocabulary[:300], k=20)])
        for _ in range(2000)
    ]
    words = tokenize_normalized(pa.array(items))
    ids = np.arange(len(items))
    index = SeedIndex(
        pa.chunked_array([ids]),
        ids,
        words,
        np.full(len(words.distinct), 1e-3),
        MatchCriteria(),
    )
    monkeypatch.setattr(
        decontamination,
        "smith_waterman",
        lambda *args: alignment_calls.append(1) or smith_waterman(*args),
    )
    fragments = [" ".join(items[0].split()[:10]), " ".join(items[0].split()[10:20])]
    clean_texts = [
        " ".join([prefix, *generator.choices(generator.vocabulary[:300], k=200)])
        for _ in range(10)
    ]
    assert (
        all(index.are_clean(pa.array([*fragments, "", *clean_texts])).to_pylist())
        and not alignment_calls
    )
    assert index.are_clean(pa.array([*clean_texts, items[7]])).to_pylist() == [
        True
    ] * 10 + [False]


def test_handles_empty_tables_and_20mb_document(spark):
    benchmark_df = make_benchmark_df(spark, [(1, QUESTION)])
    filler = f"{TextGenerator(13).prose(50_000)} " * 70
    assert len(filler) > 20e6
    matches_df = find_benchmark_matches(
        documents(spark, [filler + QUESTION]), benchmark_df
    )
    assert_rows_equal(matches_df, [(0, 1, 42, 1.0, 3_500_000, 3_500_021)])
    assert contamination_report(
        documents(spark, [QUESTION]).limit(0), benchmark_df
    ).isEmpty()
    assert find_benchmark_matches(
        documents(spark, [QUESTION]), benchmark_df.limit(0)
    ).isEmpty()


@pytest.mark.parametrize("block_bytes", [600, 1 << 20])
def test_seeded_search_matches_exhaustive_alignment(spark, block_bytes):
    generator = TextGenerator(1)
    items = [" ".join(generator.words(size)) for size in (12, 20, 30, 45, 70)]
    copies = [
        generator.edited(item, num_edits)
        for item in items
        for num_edits in (0, 1, 3, 6, 10)
    ] + [""] * 25
    texts = [
        " ".join([*generator.words(40), copy, *generator.words(40)]) for copy in copies
    ]
    scores = [
        (
            doc_id,
            item_id,
            compute_local_alignment_score(
                item.split(), text.split(), stem=lambda word: word[:5]
            ),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        row
        for row in scores
        if row[2] >= MatchCriteria().needed_score(len(items[row[1]].split()))
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        block_bytes=block_bytes,
    )
    assert len(expected) >= 18
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), expected)


def test_report_handles_paraphrases_hot_items_long_documents_and_edge_cases(spark):
    generator = TextGenerator(2)
    paraphrase = "which big river runs through the old capital and how many bridge cross it until it reaches the sea"
    texts = [
        None,
        "",
        "Which river flows through it?",
        f"{generator.prose(90_000)}\n{QUESTION.upper().replace('É', 'E')}",
    ]
    texts += [paraphrase] + [
        f"{generator.prose(9)} {QUESTION} {QUESTION}" for _ in range(500)
    ]
    edge_case_items = [(None, QUESTION), (2, None), (3, ""), (4, "river flows")]
    benchmark_df = make_benchmark_df(
        spark, [(1, QUESTION), (1, QUESTION), *edge_case_items]
    )
    report = {
        row.doc_id: row[1:]
        for row in contamination_report(documents(spark, texts), benchmark_df).collect()
    }
    assert {report[doc_id] for doc_id in range(3)} == {
        (False, 0, 0.0, 0, None, None, None)
    }
    assert report[3] == (True, 2, 1.0, 42, 1, 90_000, 90_021)
    assert report[4][0] and 0.5 < report[4][2] < 0.8
    assert {report[doc_id] for doc_id in range(5, 505)} == {
        (True, 2, 1.0, 42, 1, 9, 30)
    }


def test_short_item_matches_only_if_unlikely_by_chance(spark):
    benchmark_df = make_benchmark_df(
        spark, enumerate(["none of these", "Which river crosses old Zaxeville?"])
    )
    docs_df = documents(
        spark,
        ["I liked none of these shoes."] * 5
        + ["Quiz: which river crosses old Zaxeville? None."],
    )
    assert_rows_equal(
        find_benchmark_matches(docs_df, benchmark_df).select("doc_id", "item_id"),
        [(5, 1)],
    )


def test_excerpt_of_long_item_requires_at_least_13_words(spark):
    item = TextGenerator(3).words(120)
    other_language = TextGenerator(4, syllables="za xe qi yo")
    texts = [
        " ".join([other_language.prose(50), *item[40 : 40 + length], "Zaxe."])
        for length in (6, 12, 13, 20)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, [(0, " ".join(item))])
    )
    assert_rows_equal(
        matches_df.select("doc_id", "first_word", "end_word"),
        [(2, 50, 63), (3, 50, 70)],
    )


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_decontaminate_drops_only_contaminated_rows(spark, block_bytes):
    clean_rows = [(1, "Nothing here."), (None, "Nor here."), (2, None), (2, None)]
    docs_df = documents(spark, [(1, QUESTION), (None, QUESTION), *clean_rows])
    benchmark_df = make_benchmark_df(
        spark,
        [
            (7, QUESTION),
            (8, TextGenerator(5).prose(20)),
            (9, TextGenerator(6).prose(20)),
        ],
    )
    clean_df = decontaminate(docs_df, benchmark_df, block_bytes=block_bytes)
    assert ("Join" in clean_df._jdf.queryExecution().optimizedPlan().toString()) == (
        block_bytes == 60
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)
    assert decontaminate(docs_df, make_benchmark_df(spark, [(7, None)])).count() == 6


@pytest.mark.parametrize("block_bytes", [12_000, 1 << 20])
def test_shared_passage_matches_every_item_containing_it(spark, block_bytes):
    generator = TextGenerator(7)
    other_language = TextGenerator(8, syllables="za xe qi yo")
    passage = " ".join(generator.words(60))
    items = [
        f"{passage} what{n} when{n} where{n} why{n} who{n} how{n}" for n in range(40)
    ]
    docs_df = documents(
        spark, [f"{other_language.prose(50)} {passage} Zaxe.", other_language.prose(50)]
    )
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).drop("similarity")
    assert_rows_equal(matches_df, [(0, n, 120, 50, 110) for n in range(40)])
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, block_bytes=block_bytes).select("doc_id"),
        [(1,)],
    )


def test_excerpts_of_duplicated_item_match_every_item_id(spark):
    item = TextGenerator(9).words(130)
    docs_df = documents(
        spark, [" ".join(item[start : start + 13]) for start in range(0, 130, 13)]
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, [(n, " ".join(item)) for n in range(40)])
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "score"),
        [(doc_id, n, 26) for doc_id in range(10) for n in range(40)],
    )


def test_items_sharing_a_passage_are_scored_independently(spark):
    generator = TextGenerator(10)
    passage = generator.words(30)
    items = [
        [*generator.words(n % 9), *passage, *generator.words(n % 13)] for n in range(40)
    ]
    copies = [
        generator.edited(" ".join(items[n]), n % 5).split() for n in range(0, 40, 7)
    ]
    texts = [[*generator.words(20), *copy, *generator.words(20)] for copy in copies]
    expected = [
        (
            doc_id,
            item_id,
            compute_local_alignment_score(item, text, stem=lambda word: word[:5]),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, map(" ".join, texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), expected)


def test_finds_shared_passage_of_frequent_words(spark):
    passage = " ".join("abcdefghijklm")
    items = [
        (n, f"{passage} what{n} when{n} where{n} why{n} who{n} how{n}")
        for n in range(40)
    ]
    docs_df = documents(spark, [passage] * 1000 + [passage[::-1]])
    assert_rows_equal(
        decontaminate(docs_df, make_benchmark_df(spark, items)).select("doc_id"),
        [(1000,)],
    )
