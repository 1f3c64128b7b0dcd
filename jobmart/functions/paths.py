"""Column expressions for file names and paths."""

import fnmatch
import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, rlike, substring_index, url_decode

from jobmart.functions.text import Text


def matches_glob(path: Text, pattern: str) -> Column:
    """Check whether the full path matches a case-sensitive glob pattern. ``*`` also matches slashes."""
    return rlike(
        path, lit("^" + re.sub(r"\\[Zz]$", r"\\z", fnmatch.translate(pattern)))
    )


def base_name(path: Text) -> Column:
    return substring_index(path, "/", -1)


def decode_path(path: Text) -> Column:
    """Decode a percent-encoded path, preserving plus signs, which Spark leaves unencoded."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
