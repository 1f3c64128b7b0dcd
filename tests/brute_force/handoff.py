"""Reference parsers for the hand-off files, using the csv module and string methods."""

import csv
import io
import re
from datetime import datetime


def texts(files, file_name, encoding="utf-8"):
    for file in files:
        if file["file_path"].endswith(f"/{file_name}"):
            yield file["file_path"], (file["file_bytes"] or b"").decode(
                encoding, "replace"
            )


def lines(files, file_name, encoding="utf-8", line_end=r"\r?\n"):
    for path, text in texts(files, file_name, encoding):
        for line_number, line in enumerate(re.split(line_end, text), 1):
            if line_number > 1 and line:
                yield path, line_number, line


def parse_csv_files(files, file_name):
    for path, text in texts(files, file_name):
        if rows := [row for row in csv.reader(io.StringIO(text, newline="")) if row]:
            yield path, rows[0], rows[1:]


def as_id(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def as_date(text):
    try:
        return (
            datetime.strptime(text, "%d/%m/%Y").date()
            if re.fullmatch(r"[0-9/]{10}", text)
            else None
        )
    except ValueError:
        return None


def metadata_lines(files):
    for path, line_number, line in lines(
        files, "metadata_descriptives.csv", line_end=r"\r\n|\r|\n"
    ):
        if line.strip():
            fields = [field.strip() for field in (line.split(";", 3) + [""] * 3)[:4]]
            yield path, line_number, *fields, line.count(";") >= 3 and fields[
                0
            ].isascii() and fields[0].isdigit()


def offers(files):
    for path, line_number, line in lines(files, "F_offres.csv"):
        fields = [
            None if field in ("", "NULL") else field
            for field in (line.split(",") + [""] * 6)[:7]
        ]
        values = [
            field and convert(field)
            for field, convert in zip(fields, [as_id] * 4 + [str, str, as_date])
        ]
        yield path, line_number, *values, values.count(None) - fields.count(None)


def notes(files):
    for path, line_number, line in lines(files, "d_note.csv", "cp1252"):
        raw_id, raw_rating = (line.split(",") + [None])[:2]
        is_number = re.fullmatch(r"[0-9]+(\.[0-9]+)?", (raw_rating or "").strip())
        yield path, line_number, as_id(raw_id), raw_rating, (
            float(raw_rating) if is_number else None
        )


def content_column(header):
    exact_matches = [
        name
        for name in ("contenu_avis", "contenu", "texte", "contenu_avis_fr")
        if name in header
    ]
    return next(
        iter(
            exact_matches
            + [name for name in header if re.search("conten|avis|texte", name.lower())]
        ),
        None,
    )


def reviews(files):
    for path, header, rows in parse_csv_files(files, "F_avis.csv"):
        content_col = content_column(header)
        columns = [
            content_col,
            "id_avis",
            "id_note",
            "date_publication",
            "inconvenient",
            "avantage",
            "id_entreprise",
        ]
        for row_number, row in enumerate(rows, 1):
            if len(row) <= len(header):
                row = row + [""] * len(header)
                yield path, row_number, content_col, *(
                    row[header.index(name)] if name in header else None
                    for name in columns
                )


def cities(files):
    for path, header, rows in parse_csv_files(files, "d_ville.csv"):
        header = [name.strip() for name in header]
        needs_rename = "id_ville" not in header
        if not needs_rename or len(header) > 1:
            for row_number, row in enumerate(rows, 1):
                values = dict(
                    zip(["id_ville", "ville"] if needs_rename else header, row)
                )
                yield path, row_number, values.get("id_ville", ""), values.get(
                    "ville", ""
                ), needs_rename


def parse_escaped_metadata(files):
    """Yield each metadata record in file order, or None for a malformed record."""
    for _, text in sorted(texts(files, "metadata_descriptives.csv")):
        records, characters = [[""]], iter(text)
        for character in characters:
            if character in "\r\n":
                records.append([""])
            elif character == ";" and len(records[-1]) < 4:
                records[-1].append("")
            else:
                records[-1][-1] += (
                    next(characters, character) if character == "\\" else character
                )
        for raw_id, *fields in [record for record in records if record != [""]][1:]:
            is_valid = len(fields) == 3 and as_id(raw_id) is not None
            yield (
                (int(raw_id), *fields[:2], None if fields[2] == "NULL" else fields[2])
                if is_valid
                else None
            )
