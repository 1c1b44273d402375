"""A positional inverted index with phrase search, implemented using only DataFrame operations.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from playfactor.llm.columns import ascii_lower, null_to_empty, row_identity
from playfactor.runtime import checkpoint, broadcast_if_small, checkpoint_with_metrics

# Java matches this character class much faster than a negated class of separators.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Sentinel term with one posting per document, positioned just after the last word.
_END_MARKER = ""
# Candidate matches are verified against postings grouped into buckets of this many positions.
_POSITION_BUCKET_SIZE = 32


def tokenize_words(text: Column | str) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings ``term, row, position``, where ``row`` identifies an indexed document.

    The table is partitioned by document rather than by term, so writing it requires no shuffle and
    the postings of a frequent term are spread across all files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> Self:
        """Index every row of ``docs`` at a new path, limited to ``vocabulary.term`` if given."""
        tokenized = docs.select(
            row_identity().alias("origin"), tokenize_words("text").alias("words")
        )
        exploded = posexplode_outer(concat("words", array(lit(_END_MARKER))))
        postings = tokenized.select("origin", exploded.alias("position", "term"))
        if vocabulary is not None:
            end_marker = docs.sparkSession.range(1).select(lit(_END_MARKER))
            indexed_terms = vocabulary.select("term").union(end_marker).distinct()
            postings = postings.join(
                broadcast_if_small(indexed_terms), "term", "left_semi"
            )
        metadata_cols = (
            when(col("term") == _END_MARKER, col(f"origin.{name}")).alias(name)
            for name in ("doc_id", "text_hash")
        )
        postings.select("term", "origin.row", "position", *metadata_cols).write.parquet(
            path
        )
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a previously built index."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``row, doc_id, text_hash, n_words`` for every indexed document."""
        end_markers = self.postings.where(col("term") == _END_MARKER)
        return end_markers.select(
            "row", "doc_id", "text_hash", col("position").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a non-empty ``terms`` array.

        A match contains the phrase's terms in order, with at most ``slop`` other words inserted in
        total. Returns ``terms, row, start, end, n_inserted``, with the earliest (exclusive) end
        for each start. Exact matches have ``n_inserted = 0``.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        plans = checkpoint_with_metrics(
            self._plans(phrases), longest=F.max(size("terms"))
        )
        candidates = checkpoint(self._starts(plans.for_join(), slop))
        max_match_length = (plans.measures["longest"] or 1) + slop
        bucket_postings = self._stretches(
            candidates.select("row", "stretch").distinct(), max_match_length
        )
        start, n_terms = col("start"), size("terms")

        def advance_match(state: Column, posting: Column) -> Column:
            can_advance = when(state.n == 0, posting.position == start).otherwise(
                state.n < n_terms
            )
            next_state = struct(
                (state.n + 1).alias("n"), (posting.position + 1).alias("end")
            )
            is_next_term = can_advance & (posting.term == get("terms", state.n))
            return when(is_next_term, next_state).otherwise(state)

        end = aggregate(
            "nearby",
            struct(lit(0).alias("n"), start.alias("end")),
            advance_match,
            lambda state: when(state.n == n_terms, state.end),
        )
        return (
            candidates.join(bucket_postings, ["row", "stretch"])
            .join(plans.for_join().select("phrase", "terms"), "phrase")
            .select("terms", "row", "start", explode(array(end)).alias("end"))
            .withColumn("n_inserted", col("end") - start - n_terms)
            .where(col("n_inserted") <= slop)
        )

    def _plans(self, phrases: DataFrame) -> DataFrame:
        """Find each phrase's two rarest terms and their offsets. Skip phrases with unknown terms."""
        phrases = phrases.select("terms").distinct()
        phrases = checkpoint(
            phrases.withColumn("phrase", monotonically_increasing_id())
        )
        query_terms = phrases.select(
            "phrase", posexplode("terms").alias("offset", "term")
        )
        postings = self.postings.join(
            broadcast_if_small(query_terms.select("term").distinct()),
            "term",
            "left_semi",
        )
        query_terms = query_terms.join(
            broadcast_if_small(postings.groupBy("term").count()), "term"
        )
        terms_by_frequency = sort_array(collect_list(struct("count", "term", "offset")))
        plans = (
            query_terms.groupBy("phrase")
            .agg(terms_by_frequency.alias("slots"))
            .join(phrases, "phrase")
        )
        rarest = col("slots")[0]
        second_rarest = coalesce(get("slots", 1), rarest)
        return plans.where(size("slots") == size("terms")).select(
            "phrase",
            "terms",
            rarest.offset.alias("offset"),
            rarest.term.alias("rarest"),
            second_rarest.term.alias("second"),
            (second_rarest.offset - rarest.offset).alias("distance"),
        )

    def _starts(self, plans: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting the shifted posting lists of the two rarest terms.

        Overlapping phrases usually have the same term pair and distance, so they share this work.
        """
        pair_keys = ["rarest", "second", "distance"]
        term_pairs = broadcast_if_small(plans.select(pair_keys).distinct())
        position = col("position")
        distance = col("distance")
        slack = col("slack")
        slack_values = explode(sequence(lit(0), lit(slop)))

        def get_postings(term_col: str) -> DataFrame:
            postings = self.postings.join(term_pairs, col("term") == col(term_col))
            return postings.select(*pair_keys, "row", "position")

        expected_position = position + distance + signum(distance).cast("int") * slack
        rarest_postings = (
            get_postings("rarest")
            .withColumn("slack", slack_values)
            .withColumn("expected", expected_position)
        )
        second_postings = get_postings("second").withColumnRenamed(
            "position", "expected"
        )
        pair_matches = rarest_postings.join(
            second_postings, ["row", "expected", *pair_keys], "left_semi"
        )
        starts = pair_matches.join(plans, pair_keys).withColumn("slack", slack_values)
        starts = starts.select(
            "phrase", "row", (position - col("offset") - slack).alias("start")
        )
        return (
            starts.where("start >= 0")
            .distinct()
            .withColumn("stretch", _position_bucket(col("start")))
        )

    def _stretches(self, buckets: DataFrame, max_match_length: int) -> DataFrame:
        """Collect the postings that a match starting in each bucket can use, sorted by position."""
        bucket = col("stretch")
        covered_buckets = sequence(
            bucket,
            bucket
            + (max_match_length + _POSITION_BUCKET_SIZE - 2) // _POSITION_BUCKET_SIZE,
        )
        buckets = broadcast_if_small(
            buckets.withColumn("touched", explode(covered_buckets))
        )
        postings = self.postings.withColumn(
            "touched", _position_bucket(col("position"))
        )
        postings = postings.join(buckets, ["row", "touched"])
        postings = postings.where(
            col("position")
            < (bucket + 1) * _POSITION_BUCKET_SIZE + max_match_length - 1
        )
        sorted_postings = sort_array(collect_list(struct("position", "term")))
        return postings.groupBy("row", "stretch").agg(sorted_postings.alias("nearby"))


def _position_bucket(position: Column) -> Column:
    return (position / _POSITION_BUCKET_SIZE).cast("int")
