import unicodedata
from datetime import date, timedelta
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from jobmart.functions import dates
from jobmart.functions.date_readings import rank_date_candidates
from jobmart.functions.date_tokens import tokenize_date_text
from jobmart.operators.date_guessing import infer_review_dates
from jobmart.operators.frames import create_small_df
from tests.support import assert_rows_equal, utc

# Reference timestamp for relative dates; falls on a Wednesday.
LOADED_AT = utc(2022, 6, 15, 1, 30)

CASES = {
    "samedi 15 août 2020": "2020-08-15 day",
    "lundi 1er février 2021": "2021-02-01 day",
    "le premier décembre 2019": "2019-12-01 day",
    "le 15 du mois de mars 2020": "2020-03-15 day",
    "mar. 5 mai 2020": "2020-05-05 day",
    "5 unheard wording March 2020": "2020-03-05 day",
    "le 29 février": "2020-02-29 day",
    "du 3 au 5 mars 2020": "2020-03-03 day",
    "3–5 mars 20": "2020-03-03 day",
    "du lundi 2 au vendredi 6 mars 2020": "2020-03-02 day",
    "entre le 3 et le 5 août": "2021-08-03 day",
    "du 28 au 3 janvier 2021": "2020-12-28 day",
    "du 28 février au 3 mars 2020": "2020-02-28 day",
    "du 28 décembre au 3 janvier 2021": "2020-12-28 day",
    "March 28 - April 2, 2020": "2020-03-28 day",
    "December 28th to January 2nd, 2021": "2020-12-28 day",
    "March 3-5, 2020": "2020-03-03 day",
    "de novembre à février 2021": "2020-11-01 month",
    "de mars 2019 au 5 juin 2020": "2019-03-01 month",
    "from 2018 to 5 June 2020": "2018-01-01 year",
    "du 03/04 au 15/04/2020": "2020-04-03 day",
    "03/04 - 03/15/2020": "2020-03-04 day",
    "du 3 au 5/04/2020": "2020-04-03 day",
    "du 13/04/2020 au 15/05/2020": "2020-04-13 day",
    "du 13/04/20 au 15/05/20": "2020-04-13 day",
    "from 2020-03-05 - 2020-04-06": "2020-03-05 day",
    "5 Jan 21 - 7 Feb 21": "2021-01-05 day",
    "09-Sep-19 - 10-Oct-19": "2019-09-09 day",
    "Sep-09-19": "2019-09-09 day",
    "March 5, 4 stars, 2020": "2020-03-05 day",
    "4 stars, March 2020": "2020-03-01 month",
    "March, 4 étoiles, 2020": "2020-03-01 month",
    "12 colleagues left in March 2020": "2020-03-01 month",
    "après 3 ans, mars 2020": "2020-03-01 month",
    "4/5, mars 2020": "2020-03-01 month",
    "4 sur 5, mars 2020": "2020-03-01 month",
    "rated 4.5 in March 2020": "2020-03-01 month",
    "note : 4, mars 2020": "2020-03-01 month",
    "noté le 4 mars 2020": "2020-03-04 day",
    "5 mars, 12 autres, 2020": "2020-03-05 day",
    "5 mars, 12 étoiles": "2022-03-05 day",
    "March 5, Paris, 2020": "2020-03-05 day",
    "5 mars 2020, salariés mécontents": "2020-03-05 day",
    "2000 employés en 2019": "2019-01-01 year",
    "en poste depuis 2015, avis du 5 mars 2020": "2020-03-05 day",
    "il y a 1 heure": "2022-06-15 day",
    "il y a 2 heures": "2022-06-14 day",
    "il y a environ 26h": "2022-06-13 day",
    "3h ago": "2022-06-14 day",
    "an hour ago": "2022-06-15 day",
    "95 minutes ago": "2022-06-14 day",
    "two weeks ago": "2022-06-01 week",
    "il y a sept jours": "2022-06-08 day",
    "il y a dix-sept jours": "2022-05-29 day",
    "il y a 120 jours": "2022-02-15 day",
    "il y a plus d’un an": "2021-06-15 year",
    "last month": "2022-05-15 month",
    "la semaine dernière": "2022-06-08 week",
    "lundi dernier": "2022-06-13 day",
    "last Wednesday": "2022-06-08 day",
    "the day before yesterday": "2022-06-13 day",
    "5 mars" + " mot 7 avis" * 2000 + " 2020": "2020-03-05 day",
    "du 30 février au 3 mars 2020": None,
    "2000 employés": None,
    "4 stars": None,
    "pendant 3 ans": None,
    "[80;a;day;$1]": None,
}


def infer_dates(spark, texts):
    reviews_df = create_small_df(
        spark,
        [(text, LOADED_AT) for text in texts],
        "date_publication string, date_ingestion timestamp",
    )
    inferred_rows = infer_review_dates(reviews_df.repartition(2)).collect()
    return {
        row.date_publication: row.jour and f"{row.jour} {row.precision}"
        for row in inferred_rows
    }


def test_infers_expected_dates_from_nfc_and_nfd_text(spark):
    expected = {
        unicodedata.normalize(form, text): day
        for text, day in CASES.items()
        for form in ("NFC", "NFD")
    }
    actual = infer_dates(spark, expected)
    assert {
        text[:60]: actual[text] for text in expected if actual[text] != expected[text]
    } == {}


def test_random_dates_round_trip_across_formats_with_noise(spark):
    rng, expected = Random(0), {}
    templates = [
        "{start.day} {fr} {start.year}",
        "{en} {start.day}, {noise}, {start.year}",
        "{start.year} {en} {start.day}",
        "{start:%Y/%m/%d}",
        "{start:%m.%d.%Y}",
        "du {start.day} {fr} au {end.day} {fr_end} {end.year}",
        "{en} {start.day} - {en_end} {end.day}, {end.year}",
        "{start.day} {fr} {start.year} jusqu'au {end.day} {fr_end} {end.year}",
    ]
    noise_phrases = [
        "posted",
        "5 étoiles",
        "réf. 83112",
        "at 10:45 PM",
        "à 9h30",
        "300 employés",
        "rated 3.5",
        "🙃 食堂",
    ]
    for _ in range(1500):
        start = date(2012, 1, 1) + timedelta(rng.randrange(3600))
        end = start + timedelta(rng.randrange(1, 300))
        month_names = {
            language + key_suffix: months[day.month - 1]
            for language, months in (
                ("fr", dates.FRENCH_MONTHS),
                ("en", dates.ENGLISH_MONTHS),
            )
            for key_suffix, day in (("", start), ("_end", end))
        }
        prefix, infix, suffix = rng.sample(noise_phrases, 3)
        text = f"{prefix}, {rng.choice(templates).format(start=start, end=end, noise=infix, **month_names)}, {suffix}"
        expected[rng.choice([text, text.upper()])] = f"{start} day"
    actual = infer_dates(spark, expected)
    assert {
        text: actual[text] for text in expected if actual[text] != expected[text]
    } == {}


def test_unicode_normalization_does_not_change_inferred_dates(spark, open_lake):
    texts = {
        row[2]
        for row in open_lake("sf0.1").rows("f_avis_libres")
        if row[2] and not row[2].isascii()
    }
    normalized_pairs = [
        [unicodedata.normalize(form, text) for form in ("NFC", "NFD")] for text in texts
    ]
    actual = infer_dates(spark, [text for pair in normalized_pairs for text in pair])
    assert len(normalized_pairs) > 500 and all(
        actual[composed] == actual[decomposed]
        for composed, decomposed in normalized_pairs
    )


def test_date_candidates_are_ranked_by_score(spark):
    tokens_df = spark.range(1).select(
        tokenize_date_text(lit("4 stars, March 2020")).alias("tokens")
    )
    candidates_df = tokens_df.select(
        "tokens", inline(F.slice(rank_date_candidates(col("tokens")), 1, 3))
    )
    expected = [
        (60, "month", [2020, 3, 1]),
        (53, "day_month", [2020, 3, 4]),
        (30, "year", [2020, 1, 1]),
    ]
    assert_rows_equal(
        candidates_df.select("tokens", "points", "method", "parts"),
        [("N4 p m3 y2020 ", *row) for row in expected],
    )
