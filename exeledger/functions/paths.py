"""Column functions over task paths and catalog URLs.

A task path is relative (``/0/name.exe``); the catalog stores the full URL,
which is the base URL followed by the path unchanged. Every value the catalog
stores about a path is derived here, from the text alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DEFAULT_BASE_URL, FILE_TYPES


def full_url(path: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Base URL followed by the relative path, with no normalising (null stays null)."""
    return F.concat(F.lit(base_url), path)


def is_valid_path(path: Column) -> Column:
    """A path can become a catalog row only if it is non-null and has two characters."""
    return path.isNotNull() & (F.char_length(path) >= 2)


def file_type(path: Column) -> Column:
    """Last three characters, upper-cased: the dot and the bytes are ignored."""
    return F.upper(F.right(path, F.lit(3)))


def type_allowed(file_type_col: Column) -> Column:
    return file_type_col.isin(*FILE_TYPES)


def malicious_label(rel_path: Column) -> Column:
    """'malicious' when the second character of the relative path is '1'."""
    return F.when(F.substring(rel_path, 2, 1) == "1", F.lit("malicious")).otherwise(
        F.lit("clean")
    )


def strip_base(url: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Relative path of a full URL, or null when the URL does not start with the base."""
    return F.when(
        F.startswith(url, F.lit(base_url)), F.substr(url, F.lit(len(base_url) + 1))
    )


def unsafe_reason(path: Column) -> Column:
    """Why plain concatenation to the base would leave the base site or folder.

    Null for a safe path. Checked in order: no leading slash, a '.' or '..'
    segment, then '@', a backslash or a control/space character.
    """
    segments = F.split(path, "/", -1)
    return (
        F.when(F.substring(path, 1, 1) != "/", F.lit("no_leading_slash"))
        .when(
            F.exists(segments, lambda s: s.isin(".", "..")),
            F.lit("dot_segment"),
        )
        .when(path.rlike(r"[@\\\x00-\x20]"), F.lit("bad_character"))
    )
