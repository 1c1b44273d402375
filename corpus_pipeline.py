"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage reads the full output of the previous one, and all but the last preserve the input
columns. The first stage drops null and empty texts; later stages would pass them through. The
second stage removes duplicate rows and orders null ids last. Extra columns pass through unchanged
unless the last stage produces a column of the same name. Texts are never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from playfactor.llm.columns import temp_column_name
from playfactor.llm.credentials import redact_credentials
from playfactor.llm.decontamination import drop_contaminated
from playfactor.llm.near_duplicates import drop_near_duplicates
from playfactor.llm.pieces import Vocabulary
from playfactor.llm.quality import drop_low_quality
from playfactor.llm.segmentation import encode
from playfactor.llm.tables import read_table, table_fingerprint
from playfactor.runtime import new_temp_path
from playfactor.sources.versions import NumberedFolders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_credentials(docs)
    delta_col = temp_column_name(docs)
    text_length = length("text")
    redacted = redact_credentials(
        docs.withColumn(delta_col, col("n_chars") - text_length)
    )
    n_chars = coalesce(col(delta_col) + text_length, "n_chars")
    return redacted.withColumn("n_chars", n_chars).drop(delta_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids that match the serving tokenizer, and the next-best segmentations as edits."""
    encoded = encode(docs, Vocabulary.load(), follow_merges=True)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage is written to ``<output>/<stage>/<attempt>`` and then committed. A rerun with the same
    ``output`` resumes after the last committed stage, or fails if the input tables or the tokenizer
    have changed. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_temp_path(spark)
    fingerprints = {
        table: table_fingerprint(spark, sf_dir, table)
        for table in ("documents", "benchmark")
    }
    fingerprints["tokenizer pieces"] = Vocabulary.load().stamp()
    for name, stage in STAGES:
        attempts = NumberedFolders(spark, f"{output}/{name}")
        attempts.claim(fingerprints)
        if not attempts.committed():
            with attempts.next_step() as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(attempts.latest())
    return docs
