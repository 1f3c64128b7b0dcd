"""What the jobs and reports compute, stated a second time as plain DuckDB SQL. The tests compare the two.

Each statement is a file in the ``sql`` folder beside the code. It may select from any other statement by name,
and ``$SPACES`` stands for a string of all Unicode white space characters.
"""

import re
from importlib import resources

from jobmart.functions.text import WHITE_SPACE

_PACKAGES = ("jobmart.plans", "jobmart.streaming")


def _load_sql_files() -> dict[str, str]:
    folders = (resources.files(package) / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def build_statement(name: str) -> str:
    """One self-contained query over the lake's input tables."""
    files, ordered = _load_sql_files(), {}

    def include(current: str) -> None:
        for used in re.findall(r"\b(?:FROM|JOIN) (\w+)", files[current]):
            if used in files and used not in ordered:
                include(used)
        ordered[current] = f"{current} AS (\n{files[current]})"

    include(name)
    spaces = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    return (
        "WITH "
        + ",\n".join(ordered.values()).replace("$SPACES", f"({spaces})")
        + f"\nSELECT * FROM {name}"
    )
