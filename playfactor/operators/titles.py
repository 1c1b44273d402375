"""Fuzzy matching of unknown titles to stored titles by edit distance, without a cross join.

Each stored title is split into ``max_distance + 2`` segments. Any string within that distance must
contain two of them unchanged and only slightly shifted (based on Li et al., "Pass-Join", VLDB
2011). Titles are therefore joined on segment pairs, and only the resulting candidates are compared.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, levenshtein, struct

from playfactor.functions.text import merged_title
from playfactor.operators.ranking import first_per_group
from playfactor.runtime import checkpoint


def match_titles(
    log: DataFrame, requests: DataFrame, ratings: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each logged or requested title missing from the ratings, with its closest match.

    Distances are computed on normalized titles. Ties are broken by highest rating count, then by
    title, and ``n_closest`` is the number of games tied at the minimum distance.
    """
    stored = (
        ratings.groupBy("game").count().withColumn("form", merged_title(col("game")))
    )
    stored = checkpoint(stored.toDF("matched_game", "n_ratings", "stored_form"))
    requested = (
        requests.select("request_id", "game")
        .distinct()
        .selectExpr("game", "false AS in_log")
    )
    unmatched = checkpoint(
        requested.union(log.selectExpr("game", "true"))
        .where("game IS NOT NULL")
        .groupBy("game")
        .agg(
            expr("count_if(in_log) AS n_log_rows"),
            expr("count_if(NOT in_log) AS n_requests"),
        )
        .join(stored, col("game") == col("matched_game"), "left_anti")
        .withColumn("form", merged_title(col("game")))
    )
    matches = _fuzzy_match_titles(
        unmatched.select("form"), stored.select("stored_form"), max_distance
    )
    best_match = F.min(struct(-col("n_ratings"), "matched_game")).matched_game.alias(
        "matched_game"
    )
    by_distance = matches.join(stored, "stored_form").groupBy("form", "distance")
    by_distance = by_distance.agg(best_match, count("*").alias("n_closest"))
    return (
        unmatched.join(
            first_per_group(by_distance, ["form"], ["distance"]), "form", "left"
        )
        .select(
            "game", "n_log_rows", "n_requests", "matched_game", "distance", "n_closest"
        )
        .fillna(0, ["n_closest"])
    )


def _fuzzy_match_titles(
    query_titles: DataFrame, stored_titles: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``form, stored_form, distance`` for all title pairs within ``max_distance``."""
    n_segments = max_distance + 2
    shifts = range(-max_distance, max_distance + 1)
    # An alignment is two unchanged segments, their shifts, and the overall length difference. Only
    # edits change the shift, so each change needs an intervening segment to contain those edits.
    alignments = [
        (a, b, shift_a, shift_b, length_diff)
        for a, b in combinations(range(n_segments), 2)
        for shift_a, shift_b, length_diff in product(shifts, repeat=3)
        if abs(shift_a) + abs(shift_b - shift_a) + abs(length_diff - shift_b)
        <= max_distance
        and (a > 0 or shift_a == 0)
        and (b > a + 1 or shift_b == shift_a)
        and (b < n_segments - 1 or length_diff == shift_b)
    ]

    def build_join_keys(
        titles: DataFrame, title_col: str, alignments: list[tuple]
    ) -> DataFrame:
        def build_segment_sql(segment_col: str) -> str:
            start, end = (
                f"({boundary}) * size DIV {n_segments}"
                for boundary in (segment_col, f"{segment_col} + 1")
            )
            return f"substring({title_col}, int({start}) + shift_{segment_col} + 1, int({end} - {start}))"

        structs_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
        return (
            titles.distinct()
            .selectExpr(
                title_col,
                f"inline(array({structs_sql})) AS (a, b, shift_a, shift_b, growth)",
            )
            .withColumn("size", length(title_col) - col("growth"))
            .selectExpr(
                title_col,
                f"xxhash64(size, a, b, {build_segment_sql('a')}, {build_segment_sql('b')}) AS key",
            )
        )

    unshifted = [alignment for alignment in alignments if not any(alignment[2:])]
    candidates = build_join_keys(query_titles, "form", alignments).join(
        build_join_keys(stored_titles, "stored_form", unshifted), "key"
    )
    distance = levenshtein("form", "stored_form", max_distance).alias("distance")
    return (
        candidates.select("form", "stored_form", distance)
        .where("distance >= 0")
        .distinct()
    )
