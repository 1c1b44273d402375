"""Format and parse the string keys used to exchange ratings: ``(17, 4, '503', "It's On", 'train')``.

Keys are parsed with a regex and never evaluated, which rules out code injection.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Control characters that are backslash-escaped inside quoted strings.
_CONTROL_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_QUOTE_ESCAPES = {"'": r"\'", '"': r"\""}

# Possessive quantifiers keep matching linear and prevent stack overflows on long titles.
_INDEX_PATTERN = "[0-9]{1,18}+"
_QUOTED_TEXT_PATTERN = "|".join(
    rf"""{q}(?:[^{q}\\]++|\\[\\'"tnr])*+{q}""" for q in _QUOTE_ESCAPES
)
_KEY_PATTERN = rf"\A\({_INDEX_PATTERN}, {_INDEX_PATTERN}, (?:{_QUOTED_TEXT_PATTERN}), (?:{_QUOTED_TEXT_PATTERN}), (?:{_QUOTED_TEXT_PATTERN})\)\z"


def format_key(user_index: Column, game_index: Column, *text_fields: Column) -> Column:
    """Build a key from the two indices and the user, game and dataset strings."""
    fields = [
        user_index.cast("string"),
        game_index.cast("string"),
        *map(quote, text_fields),
    ]
    return concat(lit("("), concat_ws(", ", *fields), lit(")"))


def key_fields(key: Column) -> Column:
    """Extract the five fields of a key, leaving strings quoted. Malformed keys return null."""
    return when(
        key.rlike(_KEY_PATTERN),
        regexp_extract_all(key, lit(f"{_INDEX_PATTERN}|{_QUOTED_TEXT_PATTERN}"), 0),
    )


def quote(text: Column) -> Column:
    """Escape a string and wrap it in single quotes, or double quotes if that avoids escaping."""
    escaped = _replace_all(text, {"\\": "\\\\", **_CONTROL_ESCAPES})
    double_quoted = concat(lit('"'), escaped, lit('"'))
    single_quoted = concat(lit("'"), _replace_all(escaped, {"'": r"\'"}), lit("'"))
    return when(text.contains("'") & ~text.contains('"'), double_quoted).otherwise(
        single_quoted
    )


def unquote(field: Column) -> Column:
    """Strip the quotes from a well-formed quoted field and unescape its contents."""
    inner = field.substr(lit(2), length(field) - 2)
    unescape_map = {
        escape: char for char, escape in (_CONTROL_ESCAPES | _QUOTE_ESCAPES).items()
    }
    # Split on escaped backslashes first so they cannot start another escape sequence.
    parts = transform(
        split(inner, r"\\\\"), lambda part: _replace_all(part, unescape_map)
    )
    return when(inner.contains("\\"), array_join(parts, "\\")).otherwise(inner)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
