import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import language
from jobmart.llm.bpe import resolve_tokenizer_path
from jobmart.llm.language import (
    LanguageModel,
    Lattice,
    Pieces,
    expected_piece_counts,
    word_log_likelihoods,
)
from jobmart.llm.queries import PIECE_VOCABULARY, document_languages
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import (
    TextGenerator,
    documents,
    get_sample_folder,
    read_sample_rows,
    add_conflicting_columns,
)

PIECES = Pieces(
    {
        piece.encode()
        for piece in (" a", " ab", "ab", "ba", "aba", "abab", "é", "bé", "aa")
    }
)
WORDS = ["a", "abab", "ababa", "bébé", "aaaaaa", "zq"]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES.spellings):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).random((len(PIECES.spellings), 3))
    expected = [
        sum(
            probs[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert np.allclose(
        word_log_likelihoods(PIECES, np.log(probs), WORDS), np.log(expected)
    )


def test_expected_piece_counts_match_enumeration():
    probs = np.random.default_rng(1).random(len(PIECES.spellings))
    expected = np.zeros(len(PIECES.spellings))
    for word in WORDS:
        segmentations = list(enumerate_segmentations(word.encode()))
        for piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                probs[piece_ids].prod()
                / sum(probs[path].prod() for path in segmentations),
            )
    lattice = Lattice(PIECES, [word.encode() for word in WORDS])
    posteriors = lattice.edge_posteriors(np.log(probs)[lattice.piece])
    assert np.allclose(np.bincount(lattice.piece, posteriors, len(expected)), expected)


def reference_forward_pass(data, weights, pieces=PIECES.spellings):
    """Return the log of the total weight of all segmentations of each prefix, computed byte by byte."""
    log_alphas = [0 * weights[0]]
    for end in range(1, len(data) + 1):
        suffix_ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if data.endswith(piece, 0, end)
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [
                    log_alphas[end - len(pieces[piece_id])] + weights[piece_id]
                    for piece_id in suffix_ids
                ]
            )
        )
    return log_alphas


def generate_long_words(num_letters):
    return [
        "".join(TextGenerator().choices("aabbéz", k=num_letters)),
        "ab" * (num_letters // 2),
        "z" + "a" * num_letters + "zbé",
        "ba",
    ]


def test_long_word_likelihoods_match_reference_forward_pass():
    weights = np.log(np.random.default_rng(2).random((len(PIECES.spellings), 2)))
    words = generate_long_words(5000)
    expected = [
        reference_forward_pass(f" {word}".encode(), weights)[-1] for word in words
    ]
    assert np.allclose(
        word_log_likelihoods(PIECES, weights, words), expected, rtol=1e-10
    )


@pytest.mark.parametrize("block_bytes", [4, 7, 50])
def test_long_word_piece_counts_match_reference_forward_backward(
    monkeypatch, block_bytes
):
    for name, size in (
        ("BLOCK_BYTES", block_bytes),
        ("PART_BYTES", 9),
        ("_LATTICE_CELLS", 64),
    ):
        monkeypatch.setattr(language, name, size)
    weights = np.log(np.random.default_rng(3).random((len(PIECES.spellings), 2)))
    words = generate_long_words(200)
    expected = np.zeros(len(weights))
    reversed_pieces = [piece[::-1] for piece in PIECES.spellings]
    for data in (f" {word}".encode() for word in words):
        forward = reference_forward_pass(data, weights[:, 1])
        backward = reference_forward_pass(data[::-1], weights[:, 1], reversed_pieces)[
            ::-1
        ]
        for piece_id, piece in enumerate(PIECES.spellings):
            for start in (
                start for start in range(len(data)) if data.startswith(piece, start)
            ):
                expected[piece_id] += 3 * np.exp(
                    forward[start]
                    + weights[piece_id, 1]
                    + backward[start + len(piece)]
                    - backward[0]
                )
    actual = expected_piece_counts(
        PIECES,
        weights,
        pa.record_batch({"language": [1] * 4, "word": words, "n": [3] * 4}),
    )
    assert np.allclose(actual[:, 1], expected) and not actual[:, 0].any()


def test_document_posteriors_match_reference_forward_pass(spark):
    weights = np.log(
        0.5 + np.random.default_rng(4).random((len(PIECES.spellings), 3)) / 50
    )
    priors = np.log([3, 2, 2])
    texts = [
        "Bébé, 12 ABAB-zq!",
        TextGenerator().prose(60),
        " ".join(generate_long_words(300)),
    ]
    model = LanguageModel(PIECES, list("abc"), priors, weights)
    for doc_id, prediction in (
        documents(spark, texts).select("doc_id", model.predict(spark)).collect()
    ):
        words = re.findall(r"[^\W\d_]+", texts[doc_id].lower())
        log_joint = priors + sum(
            reference_forward_pass(f" {word}".encode(), weights)[-1] for word in words
        )
        assert prediction == (
            "abc"[log_joint.argmax()],
            pytest.approx(np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))),
        )


def test_accuracy_on_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    outcome_counts = Counter()
    for row in document_languages(spark, get_sample_folder()).collect():
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        outcome_counts[row.held_out, row.lang_pred == labels[row.doc_id]] += 1
    assert (
        outcome_counts.total() == len(labels)
        and outcome_counts[True, False] <= 0.02 * outcome_counts[True, True]
    )


def test_handles_edge_cases_ties_and_unspaced_scripts(spark):
    lang_a = TextGenerator(1)
    lang_b = TextGenerator(2, "zy xo qui ça ñe")
    unspaced_lang = TextGenerator(3, "山 川 海 空 雨 の は")
    tied_text = lang_b.prose(300)
    rows = [
        (lang_a.prose(300), "a"),
        (tied_text, "c"),
        (tied_text, "b"),
        ("".join(unspaced_lang.words(300)), "j"),
        (None, "e"),
    ]
    train_df = add_conflicting_columns(
        create_small_df(
            spark, [*rows, (lang_a.prose(50), None)], "text string, lang string"
        )
    )
    model = LanguageModel.fit(
        train_df, Pieces.from_file(resolve_tokenizer_path(PIECE_VOCABULARY))
    )
    texts = [
        None,
        "",
        "12 + 3 … ́!",
        lang_a.prose(9).upper(),
        lang_b.prose(40),
        "".join(unspaced_lang.words(50_000)),
    ]
    texts.append(f"{lang_b.prose(5000)} {lang_a.prose(50_000)}")
    predictions = dict(
        documents(spark, texts).select("doc_id", model.predict(spark)).collect()
    )
    assert [predictions[doc_id].lang for doc_id in range(7)] == [
        "und",
        "und",
        "und",
        "a",
        "b",
        "j",
        "a",
    ]
    assert predictions[0].score == 0 and math.isclose(predictions[4].score, 0.5)
    with pytest.raises(ValueError, match="distinct values"):
        LanguageModel.fit(train_df, PIECES, max_languages=2)
