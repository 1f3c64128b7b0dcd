"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, whether plain or obfuscated.

A chain of transducers normalises homoglyphs, spelled-out digits and obfuscated forms of "@" and ".". Each records its
edits, so that PII detected in the normalised text can be mapped back to its offsets in the source text.
No identifier or obfuscation spans a line feed, so only lines with an obfuscation hint go through the transducers.
All patterns run in linear time, and texts are never truncated. An empty input table yields no rows.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from jobmart.llm.batches import apply_text_udf, start_offsets, to_python_strings
from jobmart.llm.top_domains import TOP_LEVEL_DOMAINS

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = f"{ascii_letters}{digits}._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, dashes and full stops, each followed by the ASCII character it resembles.
_HOMOGLYPHS = (
    "аa еe кk оo рp сc уy хx ѕs іi јj һh ԁd ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ЅS ІI ЈJ "
    "αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX ‐- ‑- ‒- –- —- −- 。. ｡."
)
# Words for the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Words for 10 to 19 and for the tens from 20 to 90, in English and French.
_TEENS_AND_TENS = (
    (
        "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen",
        "twenty thirty forty fifty sixty seventy eighty ninety",
    ),
    (
        "dix onze douze treize quatorze quinze seize dix-sept dix-huit dix-neuf",
        "vingt trente quarante cinquante soixante septante quatre-vingt nonante",
    ),
)
# Common top-level domains that are not also English words. They indicate an address even if the rest could be prose.
_COMMON_TLD = (
    r"(?:com|org|net|edu|gov|info|biz|io|co|eu|uk|fr|de|es|ch|nl|ca|au|ru|jp|cn|br)\b"
)
# Grouped by first letter so that the regex engine tries only a few alternatives.
_ANY_TLD = r"(?:xn--[a-z0-9-]{{1,59}}|{})\b".format(
    "|".join(
        f"{initial}(?:{'|'.join(tld[1:] for tld in tlds)})"
        for initial, tlds in groupby(TOP_LEVEL_DOMAINS, itemgetter(0))
    )
)
_AMBIGUOUS_COUNTRY_TLD = (
    r"(?:ad|ai|al|am|as|at|be|by|do|id|im|in|is|it|me|mr|ms|my|no|pm|so|st|to|tv|us)\b"
)

_NAME_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_DIGIT_NAME = "|".join(_NAME_TO_DIGIT)
_SPOKEN_DIGIT = rf"(?:double |triple )?(?:{_DIGIT_NAME})\b"
_SPELLED_DIGITS = rf"\b(?:(?:(double )|(triple ))?({_DIGIT_NAME})\b(?:(?:-|,? )(?={_SPOKEN_DIGIT}))?|plus (?=[0-9]|{_SPOKEN_DIGIT}))"
_NUMBER_WORD = "|".join(
    [
        _DIGIT_NAME,
        "vingts",
        *(word for row in _TEENS_AND_TENS for word in " ".join(row).split()),
    ]
)
_LETTERS_AS_DIGITS = (
    r"(?<![A-Za-z])(?:(?<=[0-9])[lIOo]{1,3}+(?![A-Za-z])|[lIOo]{1,3}+(?=[0-9]))"
)
_SPACED_OUT = r"(?<![\w.@-])[A-Za-z0-9](?: [A-Za-z0-9._@-](?![\w@])){4,}+"
_SEPARATOR = r"(?:at|dot|[\[({<] ?(?:at|dot|[@.]) ?[\])}>])"
_PADDED_SEPARATOR = rf"(?<![ \t])(?! {_SEPARATOR} [^ \t])[ \t]++({_SEPARATOR})[ \t]++"
_BRACKETED_TEMPLATE = r"[\[({{<] ?(?:{}) ?[\])}}>] ?"
_BRACKETED_DOT = _BRACKETED_TEMPLATE.format(r"dot|point|punkt|punto|\.")
_BRACKETED_AT = _BRACKETED_TEMPLATE.format("at|arobase|arroba|@")
_OBFUSCATED_DOT = (
    rf" (?:{_BRACKETED_DOT}|dot (?=\w)|(?:point|punkt|punto|\.) (?=[0-9]|{_COMMON_TLD}))|{_BRACKETED_DOT}"
    "|_dot_|-dot-"
)
_NOT_PROSE = rf"(?!(?:the|a|this|that) |(?:each|every|any|another|which) dot {_AMBIGUOUS_COUNTRY_TLD} )"
# A label matches without backtracking and never spans another obfuscated "@", so the label count needs no limit.
_DOMAIN_LABEL = (
    r"(?!(?:at|arobase|arroba) )(?:(?!-dot-|-at-[a-z0-9]{1,63}-dot-)[a-z0-9-]){1,63}+"
)
_LABEL_WITH_DOT = rf"(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT}))"
_OBFUSCATED_DOMAIN = rf"{_NOT_PROSE}{_LABEL_WITH_DOT}+{_ANY_TLD}"
# After an obfuscated "@", treat "point" and its variants as a dot before any top-level domain, unless that domain
# starts a sentence or the whole match reads as English ("at some point it").
_LAST_DOT = (
    rf"((?: (at|@) | (?:arobase|arroba) |{_BRACKETED_AT}|_at_|%40){_NOT_PROSE}{_LABEL_WITH_DOT}*"
    rf"(?![0-9]+ )[a-z0-9-]{{1,63}}) (?:punkt |punto |(?:point |\. (?-i:(?![A-Z][a-z])))"
    rf"(?(2)(?=[a-z]{{2}}\b)(?!{_AMBIGUOUS_COUNTRY_TLD})))(?!{_COMMON_TLD})(?={_ANY_TLD})"
)
_OBFUSCATED_AT = (
    rf" (?:{_BRACKETED_AT}|(?:arobase|arroba) |(at|@) (?=({_OBFUSCATED_DOMAIN})))|{_BRACKETED_AT}|_at_(?={_OBFUSCATED_DOMAIN})"
    rf"|(?:%40|-at-(?=[a-z0-9]{{1,63}}-dot-)|@ | @)(?={_OBFUSCATED_DOMAIN})"
)
# Prefilter: the transducers cannot uncover PII without one of these hints, and Arrow scans for them 100x faster.
_OBFUSCATION_HINTS = (
    r"[^\x00-\x7f\xc0-\xff‘’‚“”„«»…•€£°§©®¡¿]|@ | @|[0-9][lIOo]|[lIOo][0-9]"
    r"|(?i:&(?:#|commat|period)|[\[({<] ?(?:[@.]|a[tr]|dot|p[ou])|%40|_(?:at|dot)_|-dot-"
    rf"|(?:\t|  )(?:at|dot)[ \t]| (?:at|dot)(?:\t| [ \t])|(?:double|triple) (?:{_DIGIT_NAME})"
    r"| (?:[@.]|dot|point|punkt|punto|arobase|arroba) | at [\w-]+\.\w|plus [0-9]"
    rf"|\b(?:{_NUMBER_WORD})\W*(?:[0-9]|et |(?:{_NUMBER_WORD})\b)|[0-9]\W*(?:{_NUMBER_WORD})\b)"
)
_CHARACTER_REFERENCE = re.compile(r"&(?:#[0-9]{2,7}|#x[0-9a-fA-F]{2,6}|commat|period);")
_LOCAL_PART_SUFFIX = re.compile(r"[A-Za-z][._0-9][A-Za-z0-9._]*(?<!\.)$")


class Span(NamedTuple):
    """A PII match at code points [``start``, ``end``). ``disguised`` is true if it matches only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class RewriteResult(NamedTuple):
    """A transducer's output ``text``, with each edit's start and end offsets in the output and in the input."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source(self, position: int) -> tuple[int, int]:
        """Map an output position to the range of input characters that produced it."""
        index = bisect_right(self.edits, position, key=itemgetter(0))
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        source_position = source_end + position - end
        return (
            (source_start, source_end)
            if position < end
            else (source_position, source_position + 1)
        )


class Transducer(NamedTuple):
    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def rewrite(self, text: str) -> RewriteResult:
        edits, shift = [], 0

        def replace(match: re.Match) -> str:
            nonlocal shift
            new_text, (start, end) = self.replacement(match), match.span()
            if new_text != match[0] and not len(new_text) == end - start == 1:
                edits.append((start + shift, start + shift + len(new_text), start, end))
                shift += len(new_text) - (end - start)
            return new_text

        return RewriteResult(self.pattern.sub(replace, text), edits)


def _build_ascii_map() -> dict[str, str]:
    """Map homoglyphs, non-ASCII digits, and full-width and styled forms to their ASCII equivalents, and
    invisible characters to the empty string."""
    ascii_map = {}
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category in ("Cf", "Nd"):
            ascii_map[character] = str(unicodedata.digit(character, ""))
        elif (
            len(normalised := unicodedata.normalize("NFKC", character)) == 1
            or category[0] == "L"
        ):
            if normalised.isascii():
                ascii_map[character] = normalised
    return ascii_map | dict(_HOMOGLYPHS.split())


def _build_two_digit_lookup() -> dict[str, int]:
    """Map hyphenated number words to the values 10 to 99. French forms 61-79 and 81-99 by adding 1-19 to 60 and 80."""
    lookup = {"quatre-vingts": 80}
    for units, (teens, tens) in zip(_DIGIT_NAMES, _TEENS_AND_TENS):
        under_twenty = units.split() + teens.split()
        lookup |= dict(zip(under_twenty[10:], range(10, 20)))
        for tens_word, value in zip(tens.split(), range(20, 100, 10)):
            lookup[tens_word] = value
            for remainder in range(
                1, 20 if tens_word in ("soixante", "quatre-vingt") else 10
            ):
                separators = (
                    ("-", "-et-")
                    if under_twenty[remainder] in ("un", "onze")
                    else ("-",)
                )
                lookup |= {
                    tens_word + sep + under_twenty[remainder]: value + remainder
                    for sep in separators
                }
    return lookup


def _build_tens_transducer() -> Transducer:
    lookup = _build_two_digit_lookup()
    alternation = "|".join(
        name.replace("-", "[- ]") for name in sorted(lookup, key=len, reverse=True)
    )
    pattern = re.compile(
        rf"\b(?=(?:{_NUMBER_WORD})\b)(?:{alternation})\b", re.IGNORECASE
    )
    return Transducer(
        pattern,
        lambda match: str(lookup.get(match[0].lower().replace(" ", "-"), match[0])),
    )


def _replace_spelled_digits(match: re.Match) -> str:
    """Convert a match such as "five", "double five", "triple five" or "plus" to digits or "+"."""
    double, triple, name = match.groups()
    return (
        _NAME_TO_DIGIT.get(name.lower(), name) * (3 if triple else 2 if double else 1)
        if name
        else "+"
    )


def _replace_obfuscated_at(match: re.Match) -> str:
    """Replace an obfuscated "@". A bare "at" before a plain domain is left as prose ("see it at a.com"), unless the
    TLD is common and the "at" is either uppercase before a lowercase domain or follows a likely email local part.
    """
    at_token, domain = match.groups()
    if at_token in (None, "@") or not re.fullmatch(r"[A-Za-z0-9.-]+", domain):
        return "@"
    if not re.search(rf"\.{_COMMON_TLD}", domain, re.IGNORECASE):
        return match[0]
    if at_token.isupper() and domain.islower():
        return "@"
    return (
        "@"
        if _LOCAL_PART_SUFFIX.search(
            match.string, max(match.start() - 64, 0), match.start()
        )
        else match[0]
    )


class PiiDetector:
    """Detects plain and obfuscated PII in text."""

    def __init__(self):
        ascii_map = _build_ascii_map()
        flags = re.IGNORECASE
        # Use a single range for code points above U+FFFF so that the character class stays a fast lookup table.
        non_ascii_chars = (
            "".join(character for character in ascii_map if character <= "\uffff")
            + "\U00010000-\U0001ffff"
        )
        self.transducers = [
            Transducer(_CHARACTER_REFERENCE, lambda m: html.unescape(m[0])),
            Transducer(
                re.compile(f"[{non_ascii_chars}]"), lambda m: ascii_map.get(m[0], m[0])
            ),
            Transducer(
                re.compile(_SPACED_OUT),
                lambda m: m[0].replace(" ", "") if "@" in m[0][:-1] else m[0],
            ),
            Transducer(
                re.compile(_LETTERS_AS_DIGITS),
                lambda m: m[0].translate(str.maketrans("lIOo", "1100")),
            ),
            _build_tens_transducer(),
            Transducer(re.compile(_SPELLED_DIGITS, flags), _replace_spelled_digits),
            Transducer(re.compile(_PADDED_SEPARATOR, flags), lambda m: f" {m[1]} "),
            Transducer(re.compile(_LAST_DOT, flags), lambda m: f"{m[1]} dot "),
            Transducer(re.compile(_OBFUSCATED_AT, flags), _replace_obfuscated_at),
            Transducer(re.compile(_OBFUSCATED_DOT, flags), lambda m: "."),
        ]

    def spans_in(self, texts: pa.Array) -> Iterator[list[Span]]:
        return map(self.spans, to_python_strings(texts), _find_suspect_ranges(texts))

    def spans(
        self, text: str, suspect: Iterable[tuple[int, int]] | None = None
    ) -> list[Span]:
        """Return all plain PII spans plus any additional obfuscated ones, sorted by start, then in PII_TYPES order.

        ``suspect`` lists the (start, end) ranges to search for obfuscated PII. It defaults to the whole text.
        """
        detected = list(find_plain_spans(text))
        ranges = [(0, len(text))] if suspect is None else suspect
        if obfuscated := [
            span
            for start, end in ranges
            for span in self._revealed(text[start:end], start)
        ]:
            plain_by_kind = {
                kind: [span for span in detected if span.kind == kind]
                for kind in PII_TYPES
            }
            detected += [
                span
                for span in obfuscated
                if not _is_already_detected(span, plain_by_kind[span.kind])
            ]
        return sorted(
            detected,
            key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end),
        )

    def _revealed(self, segment: str, offset: int) -> Iterator[Span]:
        """Yield a segment's PII spans if normalisation changes it, with offsets mapped back to the full text."""
        rewrites, normalised = [], segment
        for transducer in self.transducers:
            rewrites.append(transducer.rewrite(normalised))
            normalised = rewrites[-1].text
        if normalised != segment:
            for kind, start, end, _ in find_plain_spans(normalised):
                for rewrite in reversed(rewrites):
                    start = rewrite.source(start)[0]
                    end = rewrite.source(end - 1)[1]
                yield Span(kind, offset + start, offset + end, True)


def _find_suspect_ranges(texts: pa.Array) -> list[list[tuple[int, int]]]:
    """Return, per text, the (start, end) range of each run of consecutive lines with an obfuscation hint."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    ranges = [[] for _ in range(len(texts))]
    suspect = np.flatnonzero(
        pc.match_substring_regex(lines, _OBFUSCATION_HINTS).to_numpy(
            zero_copy_only=False
        )
    )
    lengths = pc.utf8_length(lines).to_numpy()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[suspect]
    line_offsets = start_offsets(lengths + 1)
    starts = (
        line_offsets[suspect]
        - line_offsets[lines_by_text.offsets.to_numpy()[text_indices]]
    )
    for text_index, start, end in zip(
        text_indices.tolist(), starts.tolist(), (starts + lengths[suspect]).tolist()
    ):
        text_ranges = ranges[text_index]
        text_ranges.append(
            (
                (
                    text_ranges.pop()[0]
                    if text_ranges and text_ranges[-1][1] + 1 == start
                    else start
                ),
                end,
            )
        )
    return ranges


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _is_already_detected(span: Span, plain_spans: list[Span]) -> bool:
    """Check whether a span duplicates a plain one: by overlap for numbers, by containment for partly obfuscated emails."""
    index = bisect_right(plain_spans, span.end - 1, key=itemgetter(1))
    if not index or plain_spans[index - 1].end <= span.start:
        return False
    return (
        span.kind != "email"
        or plain_spans[index - 1].start <= span.start
        and span.end <= plain_spans[index - 1].end
    )


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type, skipping those that fail its validation."""
    # Match emails outwards from the "@", since trying every letter as a start is quadratic in the word length.
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    card_digits = [
        int(character) for character in reversed(match) if character.isdigit()
    ]
    luhn_sum = sum(card_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[1::2]
    )
    return 14 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def personal_data(text: Column | str) -> Column:
    """Return a text's PII spans (``kind``, ``start``, ``end``, ``disguised``) in order. A null text has none.

    Spans may overlap: the same digits can be a valid phone number and a valid card number.
    """
    detector = PiiDetector()

    def detect_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))
        )
        return pa.array(list(detector.spans_in(texts)), pa.list_(span_type))

    return apply_text_udf(
        detect_spans,
        "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>",
        text,
    )


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span, or run of overlapping spans, with a placeholder such as ``<EMAIL>``. Null stays null."""
    detector = PiiDetector()

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_mask_spans, to_python_strings(texts), detector.spans_in(texts))),
            pa.string(),
        )

    return when(isnotnull(text), apply_text_udf(mask, "string", text))
