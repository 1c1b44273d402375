"""Tests for rating preparation, indexing, the holdout split and statistics."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from playfactor.operators.splits import assign_folds, resplit
from playfactor.plans.common_sql import LOG_RATINGS
from playfactor.settings import Preparation
from playfactor.sources.workspace import Workspace
from tests.helpers import assert_same_rows, read_report, collect_tuples


def assert_holdout_ratio(ratings):
    by_user = ratings.toArrow().to_pandas().groupby("user_index").dataset
    assert (
        by_user.agg(lambda labels: sum(labels == "val")) == (by_user.size() + 4) // 5
    ).all()
    assert (
        by_user.agg(lambda labels: sum(labels == "train")) == by_user.size() * 4 // 5
    ).all()


def test_split_depends_only_on_seed(spark, odd, request):
    ratings = Workspace(spark, odd.path).read("stored_ratings")
    default_split = resplit(ratings).toArrow()
    assert set(collect_tuples(resplit(ratings, Preparation(seed=1)))) != set(
        collect_tuples(default_split)
    )

    request.getfixturevalue("tight_limits")
    assert_same_rows(
        resplit(ratings.repartition(5).withColumn("dataset", lit("val"))), default_split
    )


def test_folds_are_balanced_per_user_and_overall(spark, large_sample):
    ratings = Workspace(spark, large_sample.path).read("stored_ratings")
    folds_pdf = assign_folds(ratings, 5, seed=3).toArrow().to_pandas()
    sizes = folds_pdf.groupby(["user_index", "fold"]).size().unstack(fill_value=0)
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() == 1
    assert sizes.sum().max() / sizes.sum().min() < 1.01


def compute_reference_k_core(data):
    hours = {
        (u, g): h
        for u, g, h, *_ in collect_tuples(data.sql(f"WITH {LOG_RATINGS} FROM pairs"))
    }
    while True:
        user_counts, game_counts = Counter(u for u, _ in hours), Counter(
            g for _, g in hours
        )
        filtered = {
            (u, g): h
            for (u, g), h in hours.items()
            if user_counts[u] >= 5 and game_counts[g] >= 5
        }
        if filtered == hours:
            max_hours = dict(sorted((u, h) for (u, _), h in hours.items()))
            return [
                (u, g, user_counts[u], game_counts[g], h / max_hours[u] * 10)
                for (u, g), h in hours.items()
            ]
        hours = filtered
