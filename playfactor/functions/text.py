"""Locale-independent normalization of game titles."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, translate, trim, when


def clean_title(title: Column) -> Column:
    """Lowercase a title and replace each code point that is not ASCII alphanumeric with a space."""
    return regexp_replace(_lower(title), "[^a-z0-9]", " ")


def merged_title(title: Column) -> Column:
    """Clean a title, then collapse and trim spaces so spelling variants map to the same game.

    Titles with no ASCII letter are left unchanged; otherwise all non-Latin titles would collide.
    """
    normalized = trim(regexp_replace(_lower(title), "[^a-z0-9]+", " "))
    return when(_lower(title).rlike("[a-z]"), normalized).otherwise(title)


def _lower(title: Column) -> Column:
    """Apply Unicode lowercasing where it yields an ASCII letter; ``F.lower`` is locale-dependent.

    Besides A-Z, this covers the Kelvin sign and the dotted I, which becomes i plus a combining dot.
    """
    decomposed = replace(title, lit("\u0130"), lit("i\u0307"))
    return translate(
        decomposed, f"{string.ascii_uppercase}\u212a", f"{string.ascii_lowercase}k"
    )
