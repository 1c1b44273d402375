"""Column expressions and join helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    transform,
    translate,
    unhex,
    xxhash64,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a string, treating null as empty."""
    return null_to_empty(text).cast("binary")


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of a string as an equality key, treating null as empty."""
    return unhex(sha2(utf8_bytes(text), 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def row_identity() -> Column:
    """Build a struct that uniquely identifies a row: a generated id, ``doc_id`` and a text hash.

    The generated id is not stable across evaluations, so materialize the rows before using it. It
    also makes Spark compute the hash once per document instead of once per exploded row.
    """
    return F.struct(
        monotonically_increasing_id().alias("row"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def row_identity_keys() -> dict[str, Column]:
    """Return the join keys that match a materialized :func:`row_identity` to its document."""
    return {"doc_id": col("own.doc_id"), "text_hash": xxhash64("own.text")}


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: dict[str, Column], how: str
) -> DataFrame:
    """Join with null-safe equality on the columns of ``right`` named in ``join_keys``.

    Key expressions refer to ``left`` by the alias ``own``, so both sides may share column names.
    """
    condition = [
        key.eqNullSafe(col(f"other.{name}")) for name, key in join_keys.items()
    ]
    return left.alias("own").join(right.alias("other"), condition, how)


def join_columns(
    df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, replacing columns with the same name."""
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    joined = null_safe_join(df.drop(*value_cols), lookup_df, join_keys, "left")
    return joined.select("own.*", *(f"other.{name}" for name in value_cols))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing columns with the same name."""
    temp_col = temp_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)
