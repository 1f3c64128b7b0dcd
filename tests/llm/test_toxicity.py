"""Tests for toxicity scoring. The insults are synthetic test data."""

import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm import toxicity
from jobmart.llm.learners import (
    BoostedTrees,
    Isotonic,
    fit_logistic_regression,
    sigmoid,
)
from jobmart.llm.queries import toxicity_scores
from jobmart.llm.toxicity import (
    FEATURES,
    NUM_FOLDS,
    Lexicon,
    ToxicityModel,
    deobfuscate_word,
    deobfuscate_words,
    extract_text_features,
)
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import (
    SCHEMAS,
    TextGenerator,
    documents,
    get_sample_folder,
    read_sample_rows,
    words_of,
    write_corpus,
)
from tests.support import assert_rows_equal


def features(*texts):
    rows = extract_text_features(
        Lexicon.of({"zork*": [1] * (NUM_FOLDS + 1)}),
        pa.array(texts),
        np.full(len(texts), NUM_FOLDS),
    )
    return [dict(zip(FEATURES, row)) for row in rows]


def test_scalar_and_vectorized_deobfuscation_match():
    obfuscated = ["1d10t", "I.D.I.O.T.", "idiooot!", "id!ot"]
    unobfuscated = ["Idiot,", "(idiot)", "ｉｄｉｏｔ"]
    assert [deobfuscate_word(word) for word in obfuscated + unobfuscated] == [
        ("idiot", True)
    ] * 4 + [("idiot", False)] * 3
    words = [
        *obfuscated,
        *unobfuscated,
        "!!!",
        "2024",
        "you're",
        "aa",
        "a",
        "été…",
        "x_",
        "$tupid",
    ]
    normalized, is_obfuscated = deobfuscate_words(pa.array(words))
    assert list(zip(normalized.to_pylist(), is_obfuscated)) == [
        deobfuscate_word(word) for word in words
    ]


def test_features_match_hand_computed_values():
    targeted, empty, untargeted = features(
        "YOU utter 1d10t!! thank you", "", "zorkish words"
    )
    assert (
        targeted["listed_density"]
        == targeted["obfuscated_insult_density"]
        == targeted["shouted_rate"]
        == 1 / 5
    )
    assert (targeted["second_person_density"], targeted["second_person_proximity"]) == (
        2 / 5,
        1 / 2,
    )
    assert (targeted["capital_rate"], targeted["exclamation_rate"]) == (3 / 23, 2 / 23)
    assert not any(empty.values())
    assert [
        untargeted[name]
        for name in ("likely_density", "sure_density", "second_person_proximity")
    ] == [0.5, 0, 0]


def compute_reference_features(text):
    words = words_of(text)
    normalized = [deobfuscate_word(word)[0] for word in words]
    is_obfuscated = [deobfuscate_word(word)[1] for word in words]
    num_insults = sum(word in toxicity.INSULTS for word in normalized)
    hits = [
        pos
        for pos, word in enumerate(normalized)
        if word in toxicity.INSULTS or word.startswith("zork")
    ]
    second_person_positions = [
        pos for pos, word in enumerate(normalized) if word in toxicity.SECOND_PERSON
    ]
    proximities = [
        max(
            (
                1 / abs(hit - pos)
                for pos in second_person_positions
                if abs(hit - pos) <= 5
            ),
            default=0,
        )
        for hit in hits
    ]
    is_all_caps = [
        sum(map(str.isupper, word)) > 1
        and all(c.isupper() or not c.isalnum() for c in word)
        for word in words
    ]
    num_words = len(words) or 1
    characters = "".join(words) or "a"
    return [
        *(
            num_insults / num_words,
            num_insults / num_words,
            len(hits) / num_words,
            num_insults,
            len(hits),
            len(second_person_positions) / num_words,
            fmean(proximities or [0]),
        ),
        *(
            fmean(map(str.isupper, characters)),
            sum(is_all_caps) / num_words,
            fmean(c in "!?" for c in characters),
        ),
        *(fmean(not c.isalnum() for c in characters), sum(is_obfuscated) / num_words),
        *(sum(is_obfuscated[hit] for hit in hits) / num_words, len(words)),
    ]


def predict_tree_margin(trees, row):
    margin = trees.base
    for split_features, thresholds, leaves in zip(
        trees.columns, trees.cuts, trees.leaves
    ):
        node = 0
        while node < len(thresholds):
            node = 2 * node + (2 if row[split_features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(thresholds)]
    return margin


def test_scores_match_reference_implementation(spark):
    generator = TextGenerator(3)
    trigger_words = ["YOU", "you're", "1d10t!!", "Zorkish", "moron?", "WHAT?!"]
    texts = [None, ""] + [
        " ".join(generator.choices(trigger_words + generator.words(20), k=size))
        for size in range(1, 70)
    ]
    feature_matrix = np.array([compute_reference_features(text) for text in texts])
    labels = (
        feature_matrix[:, FEATURES.index("likely_density")]
        + [generator.gauss(0, 0.1) for _ in texts]
        > 0.12
    )
    trees = BoostedTrees.fit(feature_matrix[::2], labels[::2], trees=10)
    margins = np.array([predict_tree_margin(trees, row) for row in feature_matrix])
    model = ToxicityModel(
        Lexicon.of({"zork*": [1] * (NUM_FOLDS + 1)}),
        trees,
        Isotonic.fit(margins, labels),
    )

    def calibrate(margin):
        """Calibrate a margin using the max-min formula for isotonic regression."""
        lower_bounds = set(margins[margins <= margin])
        upper_bounds = set(margins[margins >= margin])
        return max(
            min(
                labels[(margins >= low) & (margins <= high)].mean()
                for high in upper_bounds
            )
            for low in lower_bounds
        )

    actual = sorted(
        documents(spark, texts).select("doc_id", model.score(spark)).collect()
    )
    assert [score for _, score in actual] == pytest.approx(
        [calibrate(margin) for margin in margins], abs=1e-9
    )


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).random((4000, 3))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)
    trees = BoostedTrees.mean_of(
        [BoostedTrees.fit(samples[fold:2000:2], labels[fold:2000:2]) for fold in (0, 1)]
    )
    assert np.mean((trees.margins(samples[2000:]) > 0) == labels[2000:]) > 0.96


def test_calibration_pools_adjacent_violators_and_recovers_probabilities():
    calibrator = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1], bool)
    )
    assert calibrator.probabilities(np.array([0.0, 2, 4, 4.5, 9])).tolist() == [
        0,
        0.5,
        0.5,
        0.75,
        1,
    ]
    margins, draws = np.random.default_rng(1).random((2, 20_000))
    assert (
        np.abs(
            Isotonic.fit(margins, draws < margins**3).probabilities(margins)
            - margins**3
        ).mean()
        < 0.02
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(2)
    samples = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(samples @ [2, -1])
    assert fit_logistic_regression(samples, labels) == pytest.approx(
        [2, -1, 0], abs=0.1
    )


def test_predicts_held_out_sample_without_label_leakage(spark, tmp_path):
    labels = {row["doc_id"]: row["toxic"] for row in read_sample_rows("labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    scores = toxicity_scores(spark, get_sample_folder()).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    flagged_ids = {
        row.doc_id for row in scores if row.predicted and row.held_out
    } & labels.keys()
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    assert len(flagged_ids & toxic_ids) >= max(
        0.7 * len(toxic_ids), 0.9 * len(flagged_ids)
    )

    flipped_labels = [
        (doc_id, 1, label ^ (doc_id in held_out_ids))
        for doc_id, label in labels.items()
    ]
    texts = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    folder = write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    assert_rows_equal(toxicity_scores(spark, folder), scores)


def test_learns_unlisted_insults_and_scores_edge_case_texts(spark):
    generator = TextGenerator(6)

    def make_toxic_text(num_words):
        return " ".join(
            f"{generator.prose(30)} zorg{generator.choice(['al', 'ish', 'er'])}"
            for _ in range(num_words // 30)
        )

    texts = [
        make_toxic_text(90) if doc_id % 5 == 0 else generator.prose(93)
        for doc_id in range(300)
    ] + [None]
    labels = [(n, 1, int(n % 5 == 0 and n < 300)) for n in range(301)] + [
        (None, 1, 1),
        (1, 1, None),
    ]
    model = ToxicityModel.fit(
        documents(spark, texts), create_small_df(spark, labels * 2, SCHEMAS["labels"])
    )
    unseen_texts = [
        None,
        "",
        generator.prose(60_000),
        make_toxic_text(90).replace("zorg", "z0rg"),
        f"{generator.prose(3000)} {make_toxic_text(60_000)}",
    ]
    scores = dict(
        documents(spark, unseen_texts).select("doc_id", model.score(spark)).collect()
    )
    assert [scores[doc_id] >= 0.7 for doc_id in range(5)] == [
        False,
        False,
        False,
        True,
        True,
    ]
