"""Tokenize free-form date text into a token string that the date grammar can match.

A token is a class, an optional number and a space: "le 3 août '20, 4 stars" becomes ``_ n3 m8 s20 N4 p``.

=====  ==================================  =====  ==============================================
``n``  a one- or two-digit number          ``u``  a time unit, by its index in UNITS
``o``  an ordinal                          ``d``  a number of days before the load date
``m``  a month                             ``w``  the last given weekday before the load date
``y``  a year; ``s`` a short year ('20)    ``c``  any other count, in digits or in words
``<``  "il y a"; ``>`` "ago"               ``/``  a slash or dot between digits
``-``  a dash; ``~`` a range word ("to")   ``_``  a filler word allowed inside a date
``p``  a quantity noun; ``q`` any plural   ``l``  a label for a number; ``x`` anything else
=====  ==================================  =====  ==============================================

Numbers are then tagged by context: ``N`` and ``Y`` are likely quantities, ``!`` marks a possible quantity, and ``+``
marks a year that ends the start date of a range.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

from jobmart.functions import dates
from jobmart.functions.literals import map_lookup
from jobmart.functions.text import Text

# Time units for relative dates such as "3 days ago", with their French and abbreviated spellings.
UNITS = {
    "second": "seconde",
    "minute": "minute min",
    "hour": "heure hr",
    "day": "jour",
    "week": "semaine",
    "month": "mois",
    "year": "an annee",
}

_ACCENTED = "àâçéèêëîïôùû’–—"
_PLAIN = "aaceeeeiiouu'--"
_ENGLISH_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
# The numbers from one to twenty, in English and French.
_NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty",
    "un deux trois quatre cinq six sept huit neuf dix onze douze treize quatorze quinze seize dix-sept dix-huit "
    "dix-neuf vingt",
)
# Hand-written lexicon entries: the words and phrases that map to each token.
_TOKEN_SYNONYMS = {
    "d0": "aujourd'hui, ce matin, ce soir, a l'instant, today, this morning, just now",
    "d1": "hier, yesterday, last night",
    "d2": "avant-hier, avant hier, day before yesterday",
    "c1": "une",
    "m2": "fev",
    "<": "il y a",
    ">": "ago",
    "-": "-",
    "/": "/, .",
    "~": "a, au, et, jusqu'a, jusqu'au, jusqu'en, and, through, till, to, until",
    "_": "d, de, du, en, le, in, of, on, the, mon, tue, wed, thu, fri, sat, sun",
    "l": "#, no, note, numero, ref, version, rated, rating, score",
    "p": "%, €, $, etoile, etoiles, employes, euros, fois, personnes, salaries, star, stars, employees, people, times",
}


def _build_lexicon() -> dict[str, str]:
    lexicon = {
        word: f"c{number}"
        for words in _NUMBER_WORDS
        for number, word in enumerate(words.split(), 1)
    }
    month_name_lists = (
        dates.FRENCH_MONTHS,
        dates.FRENCH_SHORT_MONTHS,
        dates.ENGLISH_MONTHS,
        dates.ENGLISH_SHORT_MONTHS,
    )
    accent_table = str.maketrans(_ACCENTED, _PLAIN)
    lexicon |= {
        name.translate(accent_table): f"m{month}"
        for name, month in dates.build_month_lookup(*month_name_lists).items()
    }
    for index, (french, english) in enumerate(
        zip(dates.FRENCH_WEEKDAYS, _ENGLISH_WEEKDAYS)
    ):
        lexicon |= {
            french: "_",
            english: "_",
            f"{french} dernier": f"w{index}",
            f"last {english}": f"w{index}",
        }
    for index, (english, aliases) in enumerate(UNITS.items()):
        lexicon |= {
            unit + suffix: f"u{index}"
            for unit in (english, *aliases.split())
            for suffix in ("", "s")
        }
    return lexicon | {
        word: token
        for token, synonyms in _TOKEN_SYNONYMS.items()
        for word in synonyms.split(", ")
    }


_LEXICON = _build_lexicon()
_UNIT = "|".join(word for word, token in _LEXICON.items() if token[0] == "u")
_MONTH = "|".join(word for word, token in _LEXICON.items() if token[0] == "m")
_PHRASES = "|".join(
    sorted(
        (word for word in _LEXICON if len(word) > 1 and not word.isalpha()),
        key=len,
        reverse=True,
    )
)
_WORD = (
    rf"\b(?:{_PHRASES})\b|\p{{L}}++|(?:(?<![a-z0-9])')?[0-9]++(?:(?:er|eme|e|st|nd|rd|th)\b)?"
    r"|(?<=[0-9])[/.](?=[0-9])|[-#%€$]"
)
_CLOCK_TIME = (
    r"(?<![0-9])[0-9]{1,2}(?:(?::[0-9]{2}){1,2}(?:\.[0-9]+)?(?: ?[+-][01][0-9]:?[0-9]{2}(?![0-9]))?(?: ?[ap]\.?m\b)?"
    r"| ?(?:[ap]\.?m|heures?|h(?:[0-9]{2})?)\b)"
)

# Regex replacements applied in order before the text is split into words.
_NORMALIZATION_RULES = {
    r"\p{M}++": "",
    r"(il y a (?:[a-z']+ ){0,2}[0-9]+) ?h(?:eures?|[0-9]{2})?\b|(?<=[0-9]) ?h(?= ago)": "$1 hours",
    _CLOCK_TIME: " ",
    rf"\blast (week|month|year)\b|\b({_UNIT}) (?:derniere?|passee?)\b": "1 $1$2 ago",
    rf"\ban? (?=(?:{'|'.join(UNITS)}) ago)": "1 ",
    rf"(?<=il y a )sept(?= (?:{_UNIT})\b)": "7",
    rf"\b(?:premier|first)(?= (?:of )?(?:{_MONTH})\b)": "1er",
    r"(?<=[0-9]) (?:sur|out of) (?=[0-9])": "/",
    r"(?<![0-9])((?:19|20)[0-9]{2})([01][0-9])([0-3][0-9])(?![0-9])": "$1-$2-$3",
}
# Fallback token classes for words not in the lexicon. The first matching pattern wins.
_TOKEN_CLASSES = {
    "y": "(?:19|20)[0-9]{2}",
    "n": "[0-9]{1,2}",
    "o": "[0-9]{1,2}[a-z]+",
    "s": "'[0-9]{2}",
    "c": "[0-9]{3}",
    "q": r"\p{L}{3,}[sx]",
}
_TAGGING_RULES = {
    r"x [x ]*+": "x ",
    r"(?<=l )n|n(?=\d+ [pu])|(?<!m\d{1,2} )n(?=\d+ q)": "N",
    r"(n\d+)(?= q)": "$1!",
    r"(?<=l )y|y(?=\d+ p)": "Y",
    r"(y\d+)(?= [_ ]*+[-~] [_/nom\d ]*+y)": "$1+",
}


def tokenize_date_text(text: Text) -> Column:
    """Convert text to a space-separated token string, ignoring case, accents and times of day."""

    def to_token(word: Column) -> Column:
        digits = regexp_extract(word, "[0-9]+", 0)
        fallbacks = (
            when(word.rlike(f"^{pattern}$"), concat(lit(name), digits))
            for name, pattern in _TOKEN_CLASSES.items()
        )
        return concat(
            coalesce(map_lookup(word, _LEXICON), *fallbacks, lit("x")), lit(" ")
        )

    normalized = _apply_replacements(
        translate(lower(text), _ACCENTED, _PLAIN), _NORMALIZATION_RULES
    )
    return _apply_replacements(
        array_join(
            transform(regexp_extract_all(normalized, lit(_WORD), 0), to_token), ""
        ),
        _TAGGING_RULES,
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, rule: regexp_replace(acc, *rule), replacements.items(), text
    )
