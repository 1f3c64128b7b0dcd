"""Tests that review JSON parsing in the JVM matches Python's strict parser. The malformed values are synthetic."""

import json
import re
from random import Random

from jobmart.functions.review_json import parse_reviews
from jobmart.operators.frames import create_small_df
from tests.awkward import REVIEW_JSON_VALUES
from tests.brute_force import star

ADVERSARIAL_JSON = [
    None,
    "",
    "null",
    ' \n{"a": {"texte": "padded"}}\t',
    '{"a": {}}, {"end": ""}]}',
    '{"a": {}}, {"b": {}}',
    '{"a": {}}], "more": [1',
    '{"a": {}} {"b": {}}',
    '{"a": {},}',
    "{'a': {'texte': 'x'}}",
    '{"a": {"note": 01}}',
    '{"a": {"note": 1e999, "texte": ["x"], "date": {"date": "x"}, "avantage": true}}',
    '{"a": "{\\"texte\\": \\"x\\"}", "": {"texte": "_"}, "_": {"_texte": "x", "TEXTE": "x", "t\\u0065xte": "y"}}',
    '{"a": {"texte": "x"}, "b": {"texte": "y", "texte": null}, "a": 1, "c": 2, "d": {}, "c": {"note": "NULL"}}',
    '{"\\ud800": {"texte": "\\ud83d\\ude00 \\uD83D \\ude00\\ud83d \\\\ud800 \\\\\\udc00 🙃"}}',
    '{"a": {"texte": "raw\nbreak"}}',
    '{"a": {"texte": "' + '\\"' * 50_000,
]


def generate_random_json(count):
    rng = Random(0)
    keys = [key for aliases in star.REVIEW_FIELD_ALIASES for key in aliases] + [
        "a",
        "b",
    ]

    def generate_value(depth):
        if depth and rng.random() < 0.8:
            members = (
                f'"{rng.choice(keys)}": {generate_value(depth - 1)}'
                for _ in range(rng.randrange(7))
            )
            return "{" + ", ".join(members) + "}"
        leaf = rng.choice(
            [
                "",
                "NULL",
                " é ",
                'a"b\\',
                "🙃\n",
                "{}",
                "x:",
                4,
                -1.5,
                None,
                True,
                [{}],
                {"note": "1"},
            ]
        )
        return json.dumps(leaf, ensure_ascii=rng.random() < 0.5)

    for _ in range(count):
        text = generate_value(2)
        for _ in range(rng.choice([0, 0, 1, 2])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ u1'])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def parse_with_reference(text):
    def replace_surrogates(value):
        return value and re.sub("[\ud800-\udfff]", "\N{REPLACEMENT CHARACTER}", value)

    return [
        tuple(map(replace_surrogates, review))
        for review in star.parse_nested_reviews({"avis": text})
    ]


def test_matches_python_parser_on_valid_and_malformed_json(spark):
    values = [*REVIEW_JSON_VALUES, *ADVERSARIAL_JSON, *generate_random_json(6000)]
    json_df = create_small_df(spark, list(zip(values)), "avis string").repartition(4)
    actual = json_df.select("avis", parse_reviews("avis")).collect()
    assert [
        (text, reviews)
        for text, reviews in actual
        if reviews != parse_with_reference(text)
    ] == []
    assert sum(len(reviews) for _, reviews in actual) > 5000
