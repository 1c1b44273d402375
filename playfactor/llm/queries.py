"""Corpus jobs. Each applies one operator to an entire table and returns a result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playfactor.llm import quality, segmentation, warc
from playfactor.llm.columns import utf8_bytes
from playfactor.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from playfactor.llm.decontamination import measure_contamination
from playfactor.llm.language import identify_languages, train_language_model
from playfactor.llm.near_duplicates import near_duplicate_groups
from playfactor.llm.pieces import Vocabulary
from playfactor.llm.repeats import remove_repeats
from playfactor.llm.spans import total_span_length
from playfactor.llm.tables import read_table
from playfactor.llm.token_counts import count_tokens
from playfactor.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from playfactor.runtime import checkpoint, new_temp_path

# Allow and block rules for hosts and paths, manually curated by the crawl's owners.
SITE_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated passages of at least 400 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and result under the standard policy."""
    rule_results = checkpoint(
        quality.evaluate_rules(read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        *("kept", "policy_version", "failures"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, items).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    docs = read_table(spark, data_dir, "documents")
    return segmentation.encode(docs, Vocabulary.load(model), verify=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        *("token_ids", "score", "alternatives", "round_trip"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(model)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the site rules and then a model.

    The model is trained on ``url, blocked`` from ``labelled``, which defaults to ``url_labels``.
    """
    labelled = (
        read_table(spark, data_dir, "url_labels") if labelled is None else labelled
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), train_url_model(labelled), SITE_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong findings.

    Strong findings span the full match, so an assignment starts at its keyword. Other findings
    span only the value. Spans are sorted by start offset, then by ``CREDENTIAL_PATTERNS`` order.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        start = when(finding.kind.isin(strong_kinds), finding.match_start).otherwise(
            finding.start
        )
        precedence = array_position(
            lit([pattern.name for pattern in CREDENTIAL_PATTERNS]), finding.kind
        )
        label = concat_ws(":", finding.kind, start, finding.end)
        return struct(
            start.alias("start"), precedence.alias("precedence"), label.alias("label")
        )

    def format_spans(findings: Column | str) -> Column:
        return array_join(sort_array(transform(findings, to_sortable_span)).label, ",")

    strong_kinds = [
        pattern.name for pattern in CREDENTIAL_PATTERNS if pattern.is_strong
    ]
    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's record metadata.

    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    folder = folder or new_temp_path(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = checkpoint(
        warc.read_archive(spark, folder)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    return warc.with_responses(records, "page_id", *payload_cols).select(
        *(
            "page_id",
            "response.payload_bytes",
            "response.payload_digest",
            "record_type",
        ),
        when(isnotnull("response_id"), col("response.page_id")).alias("refers_to"),
    )
