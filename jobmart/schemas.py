"""Declared schemas of the tables ingested into the lake, before any cleaning."""

SCHEMAS = {
    "web_files": "file_name string, modified_at timestamp, html string",
    "csv_files": "file_path string, file_bytes binary",
    "metadata_technique": "object_id bigint, colonne string, valeur string",
    "metadata_descriptives": "line_no bigint, object_id bigint, type_fichier string, colonne string, valeur string",
    "f_offres": (
        "id_offre bigint, id_entreprise bigint, id_ville bigint, id_type_poste bigint, "
        "libelle_emploi string, contenu string, date_posted string, date_ingestion timestamp"
    ),
    "f_avis": (
        "id_avis bigint, id_note bigint, date_publication string, contenu_avis string, "
        "inconvenient string, avantage string, id_entreprise bigint, date_ingestion timestamp"
    ),
    "d_entreprise": "id_entreprise bigint, id_secteur string, nom_entreprise string, taille string",
    "d_ville": "id_ville bigint, ville string",
    "d_secteur": "id_secteur bigint, secteur string",
    "d_type_poste": "id_type_poste bigint, type_poste string",
    "d_note": "id_note bigint, note double",
    "stop_words": "mot string",
}
SCHEMAS |= {
    "f_avis_libres": SCHEMAS["f_avis"],
    "new_companies": f"{SCHEMAS['d_entreprise']}, lot bigint",
    "star_csv_files": SCHEMAS["csv_files"],
}

# Schemas of the cleaned tables published to reporting tools.
PUBLISHED_SCHEMAS = {
    name: SCHEMAS[name] for name in ("d_secteur", "d_type_poste", "d_note")
} | {
    "f_offres": (
        "id_offre bigint, id_entreprise bigint, id_ville bigint, id_type_poste bigint, "
        "libelle_emploi string, contenu string, date_posted date"
    ),
    "f_avis": (
        "id_avis bigint, id_note bigint, date_publication date, contenu_avis string, "
        "inconvenient string, avantage string, id_entreprise bigint"
    ),
    "d_entreprise": (
        "id_entreprise bigint, id_secteur bigint, nom_entreprise string, taille string, categorie string, "
        "siege_social string, pays string"
    ),
    "d_ville": "id_ville bigint, ville string, pays string",
}

# Primary key column of each star schema table.
DIMENSION_KEYS = {
    "d_ville": "id_ville",
    "d_secteur": "id_secteur",
    "d_type_poste": "id_type_poste",
    "d_note": "id_note",
    "d_entreprise": "id_entreprise",
}
FACT_KEYS = {"f_offres": "id_offre", "f_avis": "id_avis"}
STAR_KEYS = DIMENSION_KEYS | FACT_KEYS

# Dimensions referenced by each table. Each foreign key has the same name as the dimension's primary key.
REFERENCED_TABLES = {
    "f_offres": ("d_entreprise", "d_ville", "d_type_poste"),
    "f_avis": ("d_entreprise", "d_note"),
    "d_entreprise": ("d_secteur",),
}


def column_names(schema: str) -> list[str]:
    """The names in a flat schema like 'id bigint, label string'."""
    return [column.split()[0] for column in schema.split(",")]


def column_types(table: str, schemas: dict[str, str] = SCHEMAS) -> dict[str, str]:
    """Return a mapping of a table's column names to their data types, in schema order."""
    return dict(column.split() for column in schemas[table].split(","))


def foreign_keys(table: str) -> list[str]:
    """Return the foreign key columns of a star schema table."""
    return [DIMENSION_KEYS[dimension] for dimension in REFERENCED_TABLES.get(table, ())]
