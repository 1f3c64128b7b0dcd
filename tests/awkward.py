"""A small data lake of edge-case test data. All of it is synthetic, including the malformed text and files."""

import json
from datetime import timedelta
from itertools import count, cycle
from random import Random

from tests.support import utc

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

MISSING_VALUES = [
    None,
    "",
    " ",
    "\t",
    NBSP,
    "NULL",
    " NULL ",
    '"NULL"',
    "nan",
    "None",
    "N/A",
    "null",
    "<NA>",
    " Inconnu",
    '"',
    "-",
]
TEXT_FRAGMENTS = [
    *"Salaire ÉQUIPE équipe télétravail de la les assez Être chez l'ambiance L'air l’eau 35h ٣ 🙃 食堂 R&D".split(),
    *[" "] * 12,
    *'" "" , ; - -- – — • . ! \\ \\n \\t \\"n $1'.split(),
    *[
        "il y a",
        "IL, Y  A",
        f"e{ACUTE}quipe",
        "\n",
        "\r\n",
        "\t",
        "\x85",
        "\N{LINE SEPARATOR}",
        NBSP,
        WIDE_SPACE,
    ],
]

LOCATIONS = [
    *MISSING_VALUES,
    *"Lyon|Lyon 03, FR|Lyon Area, France|Lyon AREA 3|Lyon 3 Area|Lyon 1 2".split("|"),
    *"Lyon 123|lyon,|, France|()|(Suisse)|Area".split("|"),
    *"75009, Paris, Italie|69230|12345, France|123456".split("|"),
    *"Oslo (Norvège)|Bâle ( SUISSE ) |A (b) (c)|A (b (c)|A (b) c".split("|"),
    *"Leeds, Angleterre (Royaume-Uni)|Kyiv, Ukraine|Le Cap, Afrique".split("|"),
    *"Boston, U.S.|Boston, us a|Colmar, Alsace".split("|"),
    *"De 1 à 50 employés|Entre-Deux|Entre deux|plus de rien|Nice, 3 EMPLOYÉS|Austin (États Unis, France)".split(
        "|"
    ),
    *[
        '"Metz, FR"',
        '"De Panne"',
        '""',
        f"Lund, Sue\N{COMBINING GRAVE ACCENT}de",
        f" Aix{NBSP}en\nProvence ,{NBSP}Rhône",
    ],
]
COMPANY_NAMES = [
    *[
        None,
        "",
        " ",
        "?",
        "---",
        "nan",
        "CONFIDENTIEL",
        "CONFIDENTIEL",
        "Confidentiel",
        "A",
        "a",
        "ab",
        "食堂 🙃",
        "食堂",
    ],
    *[
        "Vertelune",
        "VERTELUNE",
        " Vertelune ",
        "Verte-Lune",
        "Vertelune SA",
        "Vertalune SA",
        "Vertalune SAS",
        "Ver_telune",
    ],
    *[
        f"Cafe{ACUTE} du Port",
        "Café du Port",
        "Cafe du Port",
        "abcdefghijklmnopqrst",
        "abcdefghijklmnopqxyz",
    ],
    *[
        "aabbabaaab",
        "abababaaab",
        "aabbabaaab",
        "abbaabaaab",
        "abababaaab",
        "babbababba",
        "bababbabba",
        "babbababba",
    ],
    *[
        "Union des " + "ateliers réunis " * 15 + suffix
        for suffix in ("du Nord", "du Sud")
    ],
]
COMPANY_SIZES = [
    *MISSING_VALUES,
    *[
        "De 1 à 50 employés",
        " De  51 à 200 employés\t",
        f"De 1{NBSP}001 à 5{NBSP}000 employés",
        "Plus de 10 000 employés",
    ],
    *[
        "de 1 à 50 employés",
        "2004",
        "0 salarié",
        "PME",
        "PME de 0",
        "TPE 2 500",
        "9" + " 999" * 7,
        "1 0000",
    ],
]
SECTOR_IDS = [
    None,
    "",
    " ",
    "1.0",
    "1",
    " 2.0 ",
    "3.0",
    "3",
    "4.0",
    "42.0",
    "99.0",
    "nan",
    "1.00",
    ".0",
    "-1",
    "1" * 19,
]
REVIEW_DATES = [
    *MISSING_VALUES,
    *"2021-03-04|2021-03-04t10:00|2021-03-04 x|2021-03-04x".split("|"),
    *"2021-3-4|2021-02-30|0000-01-01|2099-12-31|2009-12-31".split("|"),
    *"3/4/2021|13/04/2021|04/31/2021|13/13/2021|0/5/2021".split("|"),
    *"1/2/21|Feb 29, 2020|FEB 29, 2021|Sept 1, 2020|Mar. 3 2020".split("|"),
    *"1 août 2020|1 AOÛT. 2020|1 aout 2020|02 févr. 2019".split("|"),
    *"2 fév. 2019|31 avril 2020|1 mai.. 2020|1er mai 2020|hier".split("|"),
    *['"Jun 9, 2021"', " - 2020-01-02 03:04:05\n", f"5{NBSP}déc{NBSP}2021"],
]
OFFER_DATES = [
    *MISSING_VALUES[:6],
    *[
        "2021-03-04",
        "2020-03-04T23:59:59-11:00",
        "2020-03-09 08:00",
        " 2021-12-31\n",
        "2021-05-05\t10:00",
        "2021-05-05x",
    ]
    * 2,
    *"2021-02-29|2021-3-4|0000-01-01|1970-01-01|2009-12-31".split("|"),
    *"2010-01-01|2014-06-01|2099-12-30|2099-12-31|04/03/2021".split("|"),
]
SCORES = [
    "4",
    "4,0",
    " 4.00 ",
    "3.5",
    ".5",
    "5.",
    "+2",
    "-1,5",
    "17",
    "1e3",
    "1.2.3",
    ".",
    "٣",
    "quatre",
    "NULL",
    "",
]
REVIEW_JSON_VALUES = [
    "{}",
    "[]",
    '"text"',
    '{"a": {"note": "1"}} and more',
    '{"a": {"note": "1"}, "b": {"note',
    '{"a": {"texte": "bad \\q escape"}}',
    '{"a": {"note": NaN}}',
    '{"a": {"note": "1"}, "b": 3, "c": "{}", "d": {}, "a": {"note": "2", "note": "2,5"}, "e": [{}]}',
    '{"a": {"note_avis": 4, "note": "3", "texte_avis": "", "texte": " x ", "date_avis": "NULL", "date": "1/1/2020"}}',
    '{"a": {"avantages": null, "avantage": "pro", "inconvienet": "con\\u00e9\\n"}}',
]

OPINION_TAG = '<div class="mt-md common__EiReviewTextStyles__allowLineBreaks">'
HTML_FRAGMENTS = [
    *[
        '<h1 class="topcard__title big">',
        '<H1 CLASS=" strong  tightAll">',
        '<h1 class="tightAll strong">',
        "</h1>",
    ],
    *[
        "<span class=topcard__flavor>",
        "<span class='topcard__flavor topcard__flavor--bullet'>",
        "<span/>",
    ],
    *[
        '<span title="a > b"class="job-criteria__text job-criteria__text--criteria">',
        '<span class="authorLocation">',
    ],
    *[
        '<span id="DivisionsDropdownComponent">',
        '<span class="value-title" title="4&#46;0">',
        '<span class="value-title">',
    ],
    *[
        '<span class="authorJobTitle middle reviewer">',
        '<span class="mini-rating">3</span>',
        '<span data-class="topcard__flavor">',
    ],
    *[
        '<div class="description__text description__text--rich">',
        '<div class="rating">',
        '<div class="x__ratingNum"><b> 4.5 </b>',
    ],
    *[
        '<div class="infoEntity"><span>',
        '<li class="empReview cf">',
        f"{OPINION_TAG}<p>Titre</p><p>",
        "</span>",
        "</div>",
    ]
    * 4,
    *[
        '<time class="date subtle small">',
        "</time>",
        '<p class="mainText mb-0">',
        "</p>",
        "</LI>",
        "<br>",
        "<br/>",
        "<b>",
        "</i>",
    ],
    *[
        '<!-- <h1 class="topcard__title">old 1.5</h1> -->',
        "<script>if (a<b) x = '<div class=\"rating\">2.5</div>'</script>",
    ],
    '<script type="application/ld+json">{"a": {"datePosted": "inner"}, "datePosted": "2020-01-02T03:04:05Z"}</script>',
    '<script type="application/ld+json">{"datePosted": "2020-01-02"} trailing</script>',
    '<SCRIPT type="application/ld+json">{"datePosted": 2020}</SCRIPT>',
]
PAGE_TEXTS = [
    "",
    "",
    " ",
    "4",
    "4,5",
    " 3.25\n",
    "R&amp;D &eacute;t&#233;&nbsp;",
    'say "hi"\\\t',
    "Vertelune",
    "Verte-Lune",
    "Lyon 03, FR",
]
PAGE_NAMES = [
    *[
        "INFO-EMP-LINKEDIN-FR.html",
        "INFO-SOC-GLASSDOOR.html",
        "AVIS-SOC-GLASSDOOR (copie é).html",
    ]
    * 5,
    *[
        "INFO-EMP-LINKEDIN-AVIS-SOC-GLASSDOOR.html",
        'INFO-EMP;"a"\\ +%20.html',
        "info-emp-linkedin.html",
        "INFO-SOC.html.tmp",
    ],
]

CSV_FILES = {
    "metadata_descriptives.csv": [
        b"h\r\n1;A;b;c;d\\;e\r\r\n \xc2\xa0\t\n 2 ; B \n;;;\nx1;A;b;\xff\xe2\x82 cut\xf0\x9f\n1;A;b;c\n1;A;b;c\xc2\x85",
        b"\n7;A;b;first line was empty\n",
    ],
    "F_avis.csv": [
        b'id_avis,texte,contenu,avantage\r\n1,a,"b, ""c""\r\n\r\nd", NULL \r\n\r\n'
        b'2\r\n3,a,b,c,\r\n""\r\n,,,\r\n4,5" disk,"x"y,""',
        b"numero,remarque\n1,a\n",
        b'\nid_note,"Mon AVIS",id_avis\n \n1,"cut off',
    ],
    "d_ville.csv": [
        b' ville\xc2\xa0, id_ville ,x\n"Lyon, FR", 1,y\nNice\n\nNice\na,b,c,d\n',
        b"code,commune,x\n1,Lyon,y\n2\n",
        b"ville\nLyon\n",
        b"id_ville\n1\n",
    ],
    "F_offres.csv": [
        b'h\r\n1,2,NULL,,"a,b",01/02/2020,x\r\n\r\n12.0, 2,-3,1234567890123456789,t,c,31/02/2020\n'
        b" \n7,7,7,7,a\rb,c,29/02/2020\n",
        b"h\n1,1,1,1,t,c,1/2/2020\n1,1,1,1,t,c,01/01/0000",
    ],
    "d_note.csv": [
        b"h\r\n1,4.5\r\n2,\xa04\xa0\r\n3,4,5\r\nx\r\n5,\r\n\r\n6,\x80\x81\x9c\xe9\r\n7,4.\r\n8,-1"
    ],
}


def _random_text(rng):
    if rng.random() < 0.2:
        return rng.choice(MISSING_VALUES)
    text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14)))
    return f' "{text}"\n' if rng.random() < 0.1 else text


def _random_timestamp(rng):
    return utc(2020, 1, 1) + timedelta(hours=rng.randrange(24 * 1000))


def _generate_fact_tables(rng, num_companies):
    def random_foreign_key(max_id):
        return rng.choice([None, 9999, 15, 15, *rng.choices(range(1, max_id + 1), k=6)])

    reviews = [
        (
            review_id,
            random_foreign_key(10),
            raw_date,
            _random_text(rng),
            _random_text(rng),
            _random_text(rng),
            random_foreign_key(num_companies),
            _random_timestamp(rng),
        )
        for review_id, raw_date in zip(range(-2, 400), cycle(REVIEW_DATES))
    ]
    offers = {}
    for raw_date in OFFER_DATES * 16:
        offer_id = rng.randrange(300)
        ingested_at = _random_timestamp(rng)
        offers[offer_id, ingested_at] = (
            offer_id,
            random_foreign_key(num_companies),
            random_foreign_key(len(LOCATIONS)),
            random_foreign_key(6),
            _random_text(rng),
            _random_text(rng),
            raw_date,
            ingested_at,
        )
    late_boundary_offers = [
        (
            900 + hour,
            1,
            1,
            1,
            "t",
            "c",
            "2020-01-01",
            utc(2020, 1, 31, 22) + timedelta(hours=hour),
        )
        for hour in range(4)
    ]
    offers = [*offers.values(), *late_boundary_offers]
    return {
        "f_avis": reviews + rng.choices(reviews, k=60),
        "f_offres": offers + rng.choices(offers, k=40),
    }


def _metadata(rng):
    def random_reviews_json():
        fields = {
            "date_avis": REVIEW_DATES,
            "note_avis": SCORES,
            "texte_avis": MISSING_VALUES + TEXT_FRAGMENTS,
            "avantages": TEXT_FRAGMENTS,
        }
        reviews = {
            f"avis_{n}": {key: rng.choice(values) for key, values in fields.items()}
            for n in range(12)
        }
        return rng.choice([json.dumps(reviews), *REVIEW_JSON_VALUES])

    options_by_field = {
        "nom_entreprise": COMPANY_NAMES,
        "entreprise": COMPANY_NAMES
        + ["Vertelunes", "Vertelune SAR", "aabbabaaba", "Sans rapport"],
        "ville": LOCATIONS,
        "Ville": LOCATIONS,
        "taille": COMPANY_SIZES[14:20],
        "secteur": ["Banque", "banque", "Édition", "Nouveau", "NULL"],
        "niveau_hierarchique": ["Manager", "Chef de", "Apprenti", None],
        "libelle_emploi": [
            f"Chef{NBSP}de projet",
            "Manager",
            "Analyste de données",
            "",
        ],
        "date_posted": OFFER_DATES,
        "note": SCORES,
        "note_moy_entreprise": SCORES,
    }
    eav_rows = []
    for page_index in range(1, 260):
        page_kind = rng.choice(["GLASSDOOR_SOC", "LINKEDIN_EMP", "GLASSDOOR_AVIS"])
        values = {
            field: rng.choice(options) for field, options in options_by_field.items()
        } | {"texte": _random_text(rng), "avis": random_reviews_json()}
        for field in rng.sample(sorted(values), rng.randint(1, 9)) + rng.choices(
            ["texte", "ville"], k=page_index % 3
        ):
            eav_rows.append(
                (
                    page_index % 240,
                    page_kind + rng.choice(["", " "]),
                    rng.choice(["", NBSP]) + field,
                    values[field],
                )
            )
    return [
        (line_number, *row)
        for line_number, row in zip(rng.sample(range(10**6), len(eav_rows)), eav_rows)
    ]


def _generate_page_tables(rng):
    def random_html():
        return "".join(
            tag + rng.choice(PAGE_TEXTS)
            for tag in rng.choices(HTML_FRAGMENTS, k=rng.randint(1, 150))
        )

    contents = [None] * 3 + [""] * 3 + [random_html() for _ in range(150)]
    timestamps = cycle([utc(2020, 12, 31, 23, 30), utc(2021, 1, 1, 0, 30)])
    files = [
        (f"{n}-{name}", next(timestamps), html)
        for n, name, html in zip(count(), cycle(PAGE_NAMES), contents)
    ]
    file_names = rng.choices(
        [name for name, *_ in files] + ["gone-INFO-EMP-LINKEDIN.html"] * 4, k=150
    )
    ledger = []
    for object_id, name in zip(rng.sample(range(1, 900), len(file_names)), file_names):
        entries = [
            ("fichier_source", f"0_SOURCE_WEB/{name}"),
            (
                "fichier_cible",
                f"1_LANDING_ZONE/{rng.choice(['LINKEDIN/EMP', 'GLASSDOOR/SOC'])}/{name}",
            ),
            (
                "date_ingestion",
                rng.choice(
                    [
                        f"{_random_timestamp(rng):%F %T}",
                        "2021-02-30 00:00:00",
                        "2021-01-01",
                        "hier",
                    ]
                ),
            ),
        ]
        ledger += [
            (object_id, *entry) for entry in entries[: rng.choice([1, 2, 3, 3, 3])]
        ]
    return {"web_files": files, "metadata_technique": ledger}


# Load jobs reject a source with no files, so even the empty data lake includes these header-only files.
HEADER_ONLY_TABLES = {
    "csv_files": [
        ("lot_0/metadata_descriptives.csv", b"OBJECT_ID;TYPE_FICHIER;colonne;valeur\n")
    ],
    "star_csv_files": [
        (f"{zone}/d_note/part-0.csv", b"id_note,note\n")
        for zone in ("raw", "published")
    ],
}
STAR_FILES = {
    "d_note/part-0.csv": b"\xef\xbb\xbf note , id_note\r\n\xa04.25,10\r\n\r\n\x80,9.0\r\n10,2,extra",
    "d_note/part-0.csv.bak": b"id_note\n77",
    "d_ville/part-0.csv": b'ville\n"Pau, ""la"" belle"\nNULL\n""\n"NULL"\n \n',
    "d_ville/part-1.csv": None,
    "f_avis/part-0.csv": b"id_avis,date_publication\n1,02/01/2020\n1,02/01/2020\n-2,30/02/2020\n3\n4,01/02/2019",
}


def generate_tables(seed=0):
    rng = Random(seed)
    names = COMPANY_NAMES + rng.sample(COMPANY_NAMES, len(COMPANY_NAMES))
    companies = [
        (n, rng.choice(SECTOR_IDS), name, size)
        for n, name, size in zip(count(1), names, cycle(COMPANY_SIZES))
    ]
    companies += [
        (len(companies) + 1, None, None, None),
        (len(companies) + 2, " ", NBSP, ""),
    ]
    csv_contents = {
        name: [None, b"", b"id_ville,contenu\n", *files]
        for name, files in CSV_FILES.items()
    }
    return {
        "d_entreprise": companies,
        "d_ville": list(enumerate(LOCATIONS, 1)),
        "d_secteur": [
            (1, "Banque"),
            (2, "Édition"),
            (3, "Banque"),
            (4, "eau"),
            (7, " Nouveau"),
        ],
        "d_type_poste": list(
            enumerate(
                [
                    "Premier emploi",
                    "Manager",
                    "Non pertinent",
                    "Premier emploi",
                    "Confirmé",
                    "Élu",
                ],
                1,
            )
        ),
        "d_note": list(
            enumerate([0.0, 0.5, 2.5, 3.5, 4.5, 4.5, 3.9, 4.1, 5.0, 6.5], 1)
        ),
        "stop_words": [("de",), ("la",), ("les",), ("de",)],
        "csv_files": [
            (f"lot_{n}/{name}", data)
            for name, files in csv_contents.items()
            for n, data in enumerate(files)
        ]
        + [("lot_0/old_d_note.csv", b"h\n1,1\n")],
        "star_csv_files": [
            (f"{zone}/{path}", data)
            for zone in ("raw", "published")
            for path, data in STAR_FILES.items()
        ],
        "new_companies": [
            (
                company_id,
                None,
                name and name + "e" * (company_id % 2),
                size,
                1 + company_id % 3 % 2,
            )
            for company_id, name, size in zip(
                [*range(-5, 3), *range(len(companies), 999)],
                COMPANY_NAMES,
                cycle(COMPANY_SIZES[::-1]),
            )
        ],
        "metadata_descriptives": _metadata(rng),
        **_generate_fact_tables(rng, len(companies)),
        **_generate_page_tables(rng),
    }
