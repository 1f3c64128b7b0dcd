"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm.pii import PII_TYPES, PiiDetector, redact_pii
from jobmart.llm.queries import personal_data_spans
from tests.llm.corpus import documents, read_sample_rows, write_corpus
from tests.support import assert_rows_equal

DETECTOR = PiiDetector()

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    *"a @ . - + ( ) _ 0 1 25 256 0001 b.cd @x.org 1.2. 3.4 +1 5550100 4111111111111111 é 😀 о ＠ ​".split(),
    *(
        " ",
        "\n",
        " at ",
        " dot ",
        "[at]",
        "(.)",
        "one ",
        "Two",
        " un ",
        "plus ",
        "x.com",
        "&#64;",
        "%40",
        " point ",
    ),
    *("\t", "-at-", "-dot-", " oh ", " double ", "’", "l", "O", " dix ", "vingt"),
)


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        luhn_digits = [
            sum(map(int, str(digit * (1 + pos % 2))))
            for pos, digit in enumerate(digits[::-1])
        ]
        return 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def detect_pii_brute_force(text):
    matches = [
        (kind, match)
        for kind in PII_TYPES
        for match in re.finditer(PATTERNS[kind], text)
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda s: s[1],
    )


def spans(text):
    return next(DETECTOR.spans_in(pa.array([text])))


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_plain_spans_match_regexes_and_prefilter_has_no_false_negatives(text):
    actual = spans(text)
    assert [
        span[:3] for span in actual if not span.disguised
    ] == detect_pii_brute_force(text)
    assert all(0 <= span.start < span.end <= len(text) for span in actual)
    assert actual == DETECTOR.spans(text, suspect=[(0, len(text))])


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(AT)mail(dot)example(dot)org"),
        ("email", "jane dot doe at example dot com"),
        ("email", "jane.doe at example.com"),
        ("email", "jane AT example.com"),
        ("email", "jane @ example . com"),
        ("email", "jane@ example.com"),
        ("email", "jane @example.com"),
        ("email", "j a n e @ e x a m p l e . c o m"),
        ("email", "jane at " + "part dot " * 12 + "com"),
        ("email", "jane-at-" + "part-dot-" * 200 + "com"),
        ("email", "jane at stay-at-home dot org"),
        ("email", "jane_at_example_dot_com"),
        ("email", "jane-at-example-dot-com"),
        ("email", "jane  [at]  example   [dot] org"),
        ("email", "jane\tat\texample\tdot\tcom"),
        ("email", "jeanne arobase exemple point fr"),
        ("email", "jeanne arobase exemple point be"),
        ("email", "mario at example punto it"),
        ("email", "jan @ example . pl"),
        ("email", "jane&#64;example&#x2e;org"),
        ("email", "jane%40example.org"),
        ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jаne@еxample.оrg"),
        ("email", "ﬁona​@​example.oﬀ"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "４１１１–１１１１–１１１１–𝟏𝟏𝟏𝟏"),
        ("phone", "plus one two zero two, five five five, zero-one-zero-zero"),
        ("phone", "+44 two oh seven nine four six oh nine five eight"),
        ("phone", "+1 two oh two, triple five, oh one double oh"),
        ("phone", "+1 202 triple five 0100"),
        ("phone", "+1 4l5 555 O132"),
        (
            "phone",
            "plus trente-trois six douze quatre-vingt-dix-sept soixante et onze vingt et un",
        ),
        ("phone", "+44 twenty seventy-nine forty six oh nine fifty-eight"),
        ("phone", "+33 six zéro un deux trois quatre cinq six sept"),
        ("phone", "+١ ٢٠٢ ٥٥٥ ٠١٠٠"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguise):
    for prefix in ("", "😀 ﬁrst​ we met one [dot] of them; "):
        assert spans(f"{prefix}{disguise}; then more.") == [
            (kind, len(prefix), len(prefix + disguise), True)
        ]


@pytest.mark.parametrize(
    "top", ["pl", "it", "se", "us", "za", "dev", "museum", "xn--p1ai"]
)
@pytest.mark.parametrize(
    "start",
    [
        "jan dot nowak at example dot ",
        "jan at mail.example [dot] ",
        "jan @ example.",
        "jan_at_example_dot_",
        "jan-at-example-dot-",
        "jan%40example.",
        "jan [at] example punkt ",
    ],
)
def test_detects_obfuscated_email_with_any_top_level_domain(start, top):
    assert spans(f"Mail {start}{top} today.") == [
        ("email", 5, 5 + len(start + top), True)
    ]


@pytest.mark.parametrize(
    "prose",
    [
        "Read it at example.com.",
        "At some point in time, look at the dot com years.",
        "But at some point it broke, and at no point in time did we meet at noon . Today we do.",
        "Look at each dot in turn, then look at polka dot dresses.",
        "It fails in step_2 at setup.py again.",
        "One, two, three, go!",
        "Привет",
        "Thanks @jane, meet me @ noon: 10l of oil, ten or twenty-one items, a b c d e f.",
        "Oh, a double six! See stay-at-home.org for a polka-dot-dress.",
        "4111\t1111\t1111\t1111",
    ],
)
def test_no_false_positives_in_prose(prose):
    assert spans(prose) == []


def test_deobfuscation_extends_email_span_but_not_valid_phone_span():
    assert spans("jаne@example.org") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]
    assert spans("+1 202 555 0100 one day") == [("phone", 0, 15, False)]


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "0.", "+1", "@", "@a.b!", " at a", "one ", "[ ", "+1 (", "a@", "\tat "],
)
def test_scans_long_repeats_in_linear_time(unit):
    assert {span.kind for span in DETECTOR.spans(unit * 100_000)} <= {"ip"}


@pytest.mark.parametrize(
    "unit",
    [
        "x1 dot ",
        "x1-dot-",
        "x1-at-x2-dot-",
        "arroba dot x1 [.] ",
        "a ",
        "@ x1.",
        "dix ",
    ],
)
def test_scans_long_domain_label_chains_in_linear_time(unit):
    assert {span.kind for span in DETECTOR.spans("jane at " + unit * 20_000)} <= {
        "email"
    }


def test_typographic_punctuation_does_not_trigger_deobfuscation(monkeypatch):
    monkeypatch.setattr(DETECTOR, "transducers", None)
    assert spans("“It’s «fine»…”, at 5 €") == []


def test_spans_match_brute_force_on_sample_and_edge_case_documents(spark, tmp_path):
    texts = [None, "", "+41111111111114 a@b.c", "word " * 100_000 + "a@b.c"]
    texts += [row["text"] for row in read_sample_rows("documents")]
    rows = [*enumerate(texts), (None, "1.2.3.4"), (None, "1.2.3.4")]

    def build_expected_row(doc_id, text):
        expected_spans = detect_pii_brute_force(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in expected_spans)
        counts = (sum(span[0] == kind for span in expected_spans) for kind in PII_TYPES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    assert_rows_equal(
        personal_data_spans(spark, write_corpus(tmp_path, documents=rows)),
        [build_expected_row(*row) for row in rows],
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "No one here.",
        "Mail jаne@example.org or 192[.]0[.]2[.]1, call +41111111111114!",
    ]
    redacted_df = documents(spark, texts).select("doc_id", redact_pii("text"))
    assert_rows_equal(
        redacted_df, enumerate([*texts[:3], "Mail <EMAIL> or <IP>, call <PHONE>!"])
    )


def test_deobfuscating_only_candidate_lines_matches_full_text_scan():
    lines = [
        "",
        "Déjà vu, and it’s “plain” prose.",
        "write to jo@example.com",
        "𝐣𝐨 [at] example [dot] org\r",
        "jo at ",
        "example dot com",
        "+1 415 555 013",
        "two",
        "plus one 4l5 555 O132 – or 10.0.0.1",
    ]
    texts = ["\n".join(triple) for triple in product(lines, repeat=3)]
    actual = list(DETECTOR.spans_in(pa.array(["left out", *texts])[1:]))
    assert actual == [DETECTOR.spans(text) for text in texts]
    assert sum(span.disguised for text_spans in actual for span in text_spans) > 400


def test_detects_obfuscated_email_at_end_of_20mb_text():
    filler = "Nothing but prose on this line.\n" * 650_000
    (actual,) = DETECTOR.spans_in(pa.array([f"{filler}jo [at] example [dot] org"]))
    assert actual == [("email", len(filler), len(filler) + 25, True)]
