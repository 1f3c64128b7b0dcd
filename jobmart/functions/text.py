"""Text cleaning. Whitespace always means Unicode whitespace, including tabs, line breaks and no-break spaces."""

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    decode,
    get,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

Text = Column | str

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Represents a missing value in text files.
NULL_SENTINEL = "NULL"
# Label for an unknown size or location.
UNKNOWN = "Inconnu"
# Lowercase placeholders for an unknown value.
UNKNOWN_PLACEHOLDERS = ("inconnu", "none", "nan")

# Matches a run of commas and whitespace. Skips single plain spaces, which are the common case and need no replacement.
_IRREGULAR_SEPARATOR = r"(?U)[\s,](?:[\s,]++|(?<! ))"


def decode_utf8(content: str) -> Column:
    """Decode UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return make_valid_utf8(col(content).cast("string"))


def decode_windows_1252(content: str) -> Column:
    """Decode Windows-1252, replacing undefined bytes with U+FFFD.

    Decodes as Latin-1, which Spark supports, then remaps the 32 bytes where the two encodings differ.
    """
    differing_bytes = bytes(range(0x80, 0xA0))
    as_latin_1 = decode(content, "ISO-8859-1")
    return translate(
        as_latin_1,
        differing_bytes.decode("latin-1"),
        differing_bytes.decode("cp1252", "replace"),
    )


def trim(text: Text) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Text) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(regexp_replace(text, r"(?U)\s+", " "))


def or_empty(text: Text) -> Column:
    return coalesce(text, lit(""))


def is_blank(text: Text) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return ~or_empty(text).rlike(r"(?U)\S")


def extract_or_null(text: Text, pattern: str) -> Column:
    """Extract the first group of an anchored pattern. Unlike ``regexp_extract``, return null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def replace_literals(text: Text, targets: Iterable[str], replacement: str) -> Column:
    """Replace each literal string in ``targets``, in order."""
    for target in targets:
        text = replace(text, lit(target), lit(replacement))
    return text


def null_if_missing(text: Text) -> Column:
    """Convert empty strings and ``NULL_SENTINEL`` to null."""
    return nullif(nullif(text, lit("")), lit(NULL_SENTINEL))


def first_two_words(text: Text) -> Column:
    return substring_index(normalize_whitespace(text), " ", 2)


def clean_review_text(column: str) -> Column:
    """Flatten a review to one line and remove double quotes, commas and leading dashes. Return null if empty."""
    text = col(column)
    unescaped = replace_literals(replace_literals(text, ['"'], ""), [r"\n", r"\t"], " ")
    # Most texts need none of these replacements, and checking is several times cheaper than replacing.
    one_line = when(text.contains('"') | text.contains("\\"), unescaped).otherwise(text)
    return _normalize_separators(ltrim(ltrim(one_line, lit(WHITE_SPACE)), lit("-–—")))


def clean_offer_text(text: Text) -> Column:
    """Flatten an offer to one line and remove enclosing quotes, commas and leading bullets. Return null if empty."""
    unquoted = regexp_replace(text, r'(?Us)^\s*+"(?:(.*)")?\s*+\z', "$1")
    one_line = replace_literals(unquoted, [r"\n"], " ")
    return _normalize_separators(ltrim(one_line, lit("-•" + WHITE_SPACE)))


def _normalize_separators(text: Column) -> Column:
    return null_if_missing(F.trim(regexp_replace(text, _IRREGULAR_SEPARATOR, " ")))


def fold(text: Text, form: str = "NFD") -> Column:
    """Lowercase the text, decompose it with the Unicode normalization ``form`` and strip combining marks.

    Spark has no Unicode normalization, so this runs as a Python UDF: use it on labels, not on long texts.
    """

    def strip_accents(value: str | None) -> str | None:
        if value is None or value.isascii():
            return value
        return "".join(
            char
            for char in unicodedata.normalize(form, value)
            if unicodedata.category(char)[0] != "M"
        )

    @arrow_udf("string")
    def strip_accents_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(strip_accents, values.to_pylist()), pa.string())

    return strip_accents_udf(lower(text))
