import math
from random import Random
from statistics import fmean, mode

import pytest

from jobmart.plans.predictions import (
    company_sector_predict,
    offer_level_predict,
    review_note_predict,
)
from tests.support import Lake, assert_rows_equal, result_of, utc

TOPICS = [
    "salaire prime bonus paie augmentation rémunération".split(),
    "cantine repas café cuisine déjeuner restaurant".split(),
    "train parking trajet métro vélo navette".split(),
]
LOADED_AT = utc(2022, 1, 1)


def assign_splits(id_label_pairs):
    return [
        (
            row_id,
            "unlabelled" if label is None else "train" if row_id % 5 else "test",
            label,
        )
        for row_id, label in id_label_pairs
    ]


def known(rows, split):
    return [row[2] for row in rows if row.split == split]


def compute_accuracy_gain(rows):
    majority_label = mode(known(rows, "train"))
    return fmean(
        (row.predicted == row[2]) - (majority_label == row[2])
        for row in rows
        if row.split == "test"
    )


def assert_beats_baseline(rows, id_label_pairs):
    assert_rows_equal([row[:3] for row in rows], assign_splits(id_label_pairs))
    assert {row.predicted for row in rows} <= (set(known(rows, "train")) or {None})
    if len(known(rows, "train")) >= 1000:
        assert compute_accuracy_gain(rows) >= 0.2


@result_of(offer_level_predict)
def test_offer_levels(result, lake):
    levels = dict(lake.rows("d_type_poste"))
    id_label_pairs = [
        (row[0], levels.get(row[3])) for row in lake.expected("offers_upsert_latest")
    ]
    assert_beats_baseline(result, id_label_pairs)


@result_of(company_sector_predict)
def test_company_sectors(result, lake):
    hiring_company_ids = {row[1] for row in lake.expected("offers_upsert_latest")}
    sector_ids = dict(lake.rows("d_secteur")).keys() - {42}
    companies = [
        row[:2]
        for row in lake.expected("company_dimension_clean")
        if row[0] in hiring_company_ids
    ]
    id_label_pairs = [
        (company_id, sector_id if sector_id in sector_ids else None)
        for company_id, sector_id in companies
    ]
    assert_beats_baseline(result, id_label_pairs)


@result_of(review_note_predict)
def test_review_ratings(result, lake):
    rows = result
    assert_rows_equal(
        [row[:3] for row in rows],
        assign_splits(
            (row[0], row[3]) for row in lake.expected("stream_reviews_clean")
        ),
    )
    train_labels = known(rows, "train")
    min_label = min(train_labels, default=None)
    max_label = max(train_labels, default=None)
    assert all(min_label <= row.predicted <= max_label for row in rows)
    if len(train_labels) >= 1000:
        test_rows = [row for row in rows if row.split == "test"]
        train_mean = fmean(train_labels)
        error = math.dist(known(rows, "test"), [row.predicted for row in test_rows])
        assert error <= 0.8 * math.dist(
            known(rows, "test"), [train_mean] * len(test_rows)
        )


def test_predicts_held_out_sectors_without_label_leakage(spark, tmp_path):
    rng = Random(0)
    texts = [
        " ".join(rng.sample(TOPICS[n % 150 % 3], 2) + rng.choices(sum(TOPICS, []), k=2))
        for n in range(600)
    ]
    offers = [
        (n, n % 150, 1, 1, None, text, None, LOADED_AT) for n, text in enumerate(texts)
    ]

    def predict(folder, get_sector_id):
        companies = [(n, f"{get_sector_id(n)}.0", "x", None) for n in range(150)]
        lake = Lake.of(
            tmp_path / folder,
            f_offres=offers,
            d_entreprise=companies,
            d_secteur=enumerate("abcd"),
        )
        return company_sector_predict(spark, lake.folder).collect()

    original_rows = predict("honest", lambda n: n % 3)
    relabelled_rows = predict("altered", lambda n: n % 3 if n % 5 else 3)
    assert compute_accuracy_gain(original_rows) > 0.5
    assert {row[0]: row.predicted for row in original_rows} == {
        row[0]: row.predicted for row in relabelled_rows
    }


def test_word_in_single_training_document_determines_prediction(spark, tmp_path):
    offers = [(n, 1, 1, n % 2, "poste", None, None, LOADED_AT) for n in range(1, 400)]
    rare_word_offers = {
        401: (0, "vigneron"),
        402: (1, "luthier"),
        403: (None, "vigneron"),
        404: (None, "luthier"),
    }
    offers += [
        (n, 1, 1, level, "poste", word, None, LOADED_AT)
        for n, (level, word) in rare_word_offers.items()
    ]
    predictions_df = offer_level_predict(
        spark, Lake.of(tmp_path, f_offres=offers, d_type_poste=enumerate("ab")).folder
    )
    assert_rows_equal(
        predictions_df.where("split = 'unlabelled'").select("id_offre", "predicted"),
        [(403, "a"), (404, "b")],
    )


@pytest.mark.parametrize(
    ("row_id", "wanted"), [(5, [None, None, None]), (1, ["Manager", 4.0, 1])]
)
def test_handles_empty_training_set_or_single_row_without_text(
    spark, tmp_path, row_id, wanted
):
    lake = Lake.of(
        tmp_path,
        f_offres=[(row_id, row_id, 1, 1, None, None, None, LOADED_AT)],
        f_avis=[(row_id, 1, None, "?", None, None, 1, LOADED_AT)],
        d_entreprise=[(row_id, "1", None, None)],
        d_type_poste=[(1, "Manager")],
        d_note=[(1, 4.0)],
        d_secteur=[(1, "Eau")],
    )
    models = (offer_level_predict, review_note_predict, company_sector_predict)
    assert [model(spark, lake.folder).first().predicted for model in models] == wanted
