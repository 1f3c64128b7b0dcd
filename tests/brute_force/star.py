"""Reference implementation of the star schema in plain Python."""

import json
import re
from collections import defaultdict

REVIEW_FIELD_ALIASES = [
    ["date_avis", "date"],
    ["note_avis", "note"],
    ["texte_avis", "texte"],
    ["avantages", "avantage"],
    ["inconvenients", "inconvenient", "inconvienet"],
]


def records(rows):
    """Pivot (object id, page type, field, value) rows, given in line order, into sorted records. Missing fields are None."""
    values_by_key = defaultdict(lambda: defaultdict(list))
    for object_id, page_type, field, value in rows:
        record = values_by_key[object_id, page_type.strip()]
        if (value or "").strip() not in ("", "None", "nan", "NULL"):
            record[field.strip()].append(value.strip())
    sorted_keys = sorted(values_by_key, key=lambda key: (str(key[0]), key[1]))
    pivoted = [
        {field: " ".join(values) for field, values in values_by_key[key].items()}
        | {"key": key}
        for key in sorted_keys
    ]
    return [defaultdict(lambda: None, record) for record in pivoted]


def parse_nested_reviews(record):
    """Parse the record's review JSON into (key, date, rating, text, pros, cons) tuples."""
    try:
        entries = json.loads(record["avis"], parse_constant=int).items()
    except (AttributeError, TypeError, ValueError):
        return []

    def get_field(review, aliases):
        values = [
            review[key]
            for key in aliases
            if isinstance(review.get(key), str) and review[key]
        ]
        return values[0] if values and values[0] != "NULL" else None

    return [
        (key, *(get_field(review, aliases) for aliases in REVIEW_FIELD_ALIASES))
        for key, review in entries
        if isinstance(review, dict)
    ]


def score(text):
    text = (text or "").strip().replace(",", ".")
    return (
        float(text)
        if re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", text) and re.search("[0-9]", text)
        else None
    )


def assign_surrogate_keys(values):
    return {
        value: key
        for key, value in enumerate(
            dict.fromkeys(v for v in values if v is not None), 1
        )
    }


def title_start(record):
    return record["libelle_emploi"] and " ".join(record["libelle_emploi"].split()[:2])


def build(all_records):
    """Build the five dimension tables and two fact tables as lists of tuples, keyed by table name."""
    city_ids = assign_surrogate_keys(record["ville"] for record in all_records)
    sector_ids = assign_surrogate_keys(record["secteur"] for record in all_records)
    level_ids = assign_surrogate_keys(
        record["niveau_hierarchique"] for record in all_records
    )
    level_ids = level_ids or assign_surrogate_keys(map(title_start, all_records))
    company_ids = assign_surrogate_keys(
        (record["nom_entreprise"], record["taille"], record["secteur"])
        for record in all_records
    )
    nested_reviews = [
        (record, review)
        for record in all_records
        for review in parse_nested_reviews(record)
    ]
    raw_ratings = [
        record[field]
        for field in ("note_moy_entreprise", "note")
        for record in all_records
    ]
    rating_ids = assign_surrogate_keys(
        map(score, raw_ratings + [review[2] for _, review in nested_reviews])
    )
    latest_company_ids = {
        (name, size): company_id
        for (name, size, _), company_id in company_ids.items()
        if name
    }

    def lookup_company_id(record, normalize):
        name = record["nom_entreprise"] or record["entreprise"]
        name_matches = (
            company_id
            for (candidate, _), company_id in latest_company_ids.items()
            if name and normalize(candidate) == normalize(name)
        )
        return latest_company_ids.get((name, record["taille"])) or next(
            name_matches, None
        )

    offers = [
        (
            lookup_company_id(record, str),
            city_ids.get(record["ville"]),
            level_ids.get(record["niveau_hierarchique"] or title_start(record)),
            record["libelle_emploi"],
            record["texte"],
            record["date_posted"],
        )
        for record in all_records
        if record["libelle_emploi"] or record["texte"]
    ]
    reviews = [
        (
            rating_ids.get(score(rating)),
            review_date,
            content,
            cons,
            pros,
            lookup_company_id(record, str.lower),
        )
        for record, (_, review_date, rating, content, pros, cons) in nested_reviews
    ]
    for record in all_records:
        rating_id = rating_ids.get(
            score(record["note_moy_entreprise"] or record["note"])
        )
        review_values = (
            rating_id,
            record["date_posted"],
            None if parse_nested_reviews(record) else record["avis"],
        )
        if (
            record["avis"] or record["note_moy_entreprise"] or record["date_posted"]
        ) and any(review_values):
            reviews.append(
                (*review_values, None, None, lookup_company_id(record, str.lower))
            )

    label_dimensions = {
        "d_ville": city_ids,
        "d_secteur": sector_ids,
        "d_type_poste": level_ids,
        "d_note": rating_ids,
    }
    return {
        name: [(key, label) for label, key in members.items()]
        for name, members in label_dimensions.items()
    } | {
        "d_entreprise": [
            (company_id, sector_ids.get(sector), name, size)
            for (name, size, sector), company_id in company_ids.items()
        ],
        "f_offres": [(offer_id, *row) for offer_id, row in enumerate(offers, 1)],
        "f_avis": [(review_id, *row) for review_id, row in enumerate(reviews, 1)],
    }
