"""Tests that per-task memory usage stays bounded as the input grows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from playfactor.functions.arrays import serialize_arrays, to_list_array
from playfactor.operators.alternating import _ImplicitObjective
from playfactor.operators.blocks import Block, _game_sums
from playfactor.operators.model import FactorModel
from playfactor.operators.recommendations import explain
from playfactor.runtime import Limit
from playfactor.settings import ImplicitRanking
from tests.helpers import max_partition_size, session_conf


def test_explanations_are_partitioned_by_comparison_count(spark):
    recommendations_df = spark.range(30_000).selectExpr(
        "id DIV 10 user_index", "id % 10 game_index"
    )
    ratings_df = recommendations_df.selectExpr(
        "user_index", "game_index + 10 AS game_index", "1D AS rating"
    )
    games_df = spark.range(20).selectExpr(
        "id game_index", "array(1D, id) factors", "0D bias"
    )
    with session_conf(spark, {Limit.BLOCK_ROWS.key: "10000"}):
        explained_df = explain(
            recommendations_df, FactorModel(games_df, games_df, 0.0, 2), ratings_df
        )
        assert max_partition_size(explained_df) < 1500
        assert explained_df.where("because_index = 10").count() == 30_000


def test_solving_full_user_block_stays_within_memory_limit():
    users = np.arange(50_000)
    games = np.arange(4000)
    rng = np.random.default_rng(0)
    played_games = rng.choice(games, 500_000)
    ratings = serialize_arrays(
        users, users.repeat(10), games, played_games, np.ones(len(played_games))
    )
    factors = to_list_array(rng.normal(size=(len(games), 12)))
    game_params = pa.table(
        {"kind": ["game"] * len(games), "key": games, "values": factors}
    )
    block = Block(pa.table({"block": [0], "ratings": [ratings]}), game_params)

    tracemalloc.start()
    try:
        _game_sums(block, _ImplicitObjective(ImplicitRanking()), n_buckets=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 110e6
