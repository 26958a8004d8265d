"""Names derived from source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_table_name(path: Column) -> Column:
    """The file name without its folder and without its last extension; case is kept."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def is_safe_table_name(name: Column) -> Column:
    """True for names of ASCII letters, digits and underscores."""
    return name.rlike(r"^[A-Za-z0-9_]+\z")


def is_direct_csv(path: Column) -> Column:
    """True for a file directly in the folder whose name ends in lower-case ``.csv``."""
    return ~path.contains("/") & path.endswith(".csv")


def is_any_csv(path: Column) -> Column:
    """True for a file whose name ends in ``.csv`` or ``.CSV``, in any subfolder."""
    return path.endswith(".csv") | path.endswith(".CSV")
