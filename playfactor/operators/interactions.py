"""The interchange format for ratings: entries consisting of a serialized key and a rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct, when

from playfactor.functions.entry_keys import key_fields, format_key, unquote
from playfactor.functions.numeric import is_finite
from playfactor.operators.ranking import first_per_group
from playfactor.operators.splits import TRAIN, VAL
from playfactor.runtime import checkpoint_with_metrics
from playfactor.sides import INDEX_COLUMNS

_TEXT_FIELDS = ["user_id", "game", "dataset"]
_KEY_FIELDS = [*INDEX_COLUMNS, *_TEXT_FIELDS]


def encode_entries(ratings: DataFrame) -> DataFrame:
    """Encode each rating as an ``entry_key`` and a ``rating``."""
    return ratings.select(
        format_key(*map(col, _KEY_FIELDS)).alias("entry_key"), "rating"
    )


def decode_entries(
    entries: DataFrame, strict_labels: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split entries into valid rows with decoded keys and raw rejected rows with a ``reason``.

    With ``strict_labels``, raise ``ValueError`` if a well-formed key's dataset is not train or val.
    """
    fields = col("fields")
    decoded = entries.withColumn("fields", key_fields(col("entry_key"))).withColumns(
        {
            name: (
                fields[position].cast("bigint")
                if name in INDEX_COLUMNS
                else unquote(fields[position])
            )
            for position, name in enumerate(_KEY_FIELDS)
        }
    )
    reason = (
        when(col("entry_key").isNull(), "missing_key")
        .when(fields.isNull(), "malformed_key")
        .when(~col("dataset").isin(TRAIN, VAL), "unknown_dataset")
        .when(col("rating").isNull() | ~is_finite(col("rating")), "bad_rating")
    )
    validated = checkpoint_with_metrics(
        decoded.withColumn("reason", reason).drop("fields"),
        label=F.min(when(col("reason") == "unknown_dataset", col("dataset"))),
    )
    if strict_labels and validated.measures["label"] is not None:
        raise ValueError(
            f"dataset label {validated.measures['label']!r} is neither train nor val"
        )
    valid_entries = validated.rows.where(col("reason").isNull()).select(
        "entry_no", *_KEY_FIELDS, "rating"
    )
    return valid_entries, validated.rows.where(col("reason").isNotNull()).select(
        *entries.columns, "reason"
    )


def latest_entries(valid_entries: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate entries by ``keys``, returning the latest of each as a rating row."""
    return first_per_group(valid_entries, keys, [desc("entry_no")]).select(
        *_KEY_FIELDS, "rating"
    )


def entry_changes(ratings: DataFrame, valid_entries: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``ratings``, with an ``action`` of updated or inserted.

    Only the rating of an existing pair is updated, so it stays in the same train/validation split.
    """
    existing = ratings.select(*INDEX_COLUMNS, struct(*_TEXT_FIELDS).alias("stored"))
    is_update = col("stored").isNotNull()
    return (
        latest_entries(valid_entries, INDEX_COLUMNS)
        .join(existing, INDEX_COLUMNS, "left")
        .select(
            *INDEX_COLUMNS,
            *(
                coalesce(f"stored.{field}", field).alias(field)
                for field in _TEXT_FIELDS
            ),
            when(is_update, "updated").otherwise("inserted").alias("action"),
            "rating",
        )
    )
