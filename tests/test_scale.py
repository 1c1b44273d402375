"""Scalability tests for large and skewed tables: query plans, size limits and shared storage."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, row_number

from playfactor.operators.blocks import partition_by_user
from playfactor.operators.cooccurrence import requested_cosines
from playfactor.operators.game_tiles import SHARD_KEYS, partition_into_tiles
from playfactor.operators.ranking import number_rows, rank_in_groups, top_per_group
from playfactor.operators.ratings import pair_hours, compute_ratings
from playfactor.operators.visits import Rule
from playfactor.plans.evaluation import error_by_activity, rating_residuals
from playfactor.plans.recommendations import approx_top_games
from playfactor.runtime import (
    Limit,
    divided,
    broadcast_if_small,
    get_shared_folder,
    checkpoint_with_metrics,
)
from playfactor.session import SKEW_JOIN_CONF, configure_shuffle_partitions
from playfactor.settings import Training
from playfactor.sources.workspace import Workspace
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    max_partition_size,
    session_conf,
    collect_tuples,
)

NO_BROADCASTS = {
    Limit.BROADCAST_BYTES.key: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 60,000 user-game pairs, a third of which belong to a single user."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'shared', string(id % 2000)) AS user_id",
        "IF(id % 3 = 0, -1, id % 2000) AS user_index",
        "string(id) AS game",
        "id AS game_index",
        "double(id % 11 + 1) AS hours",
    )


def test_play_filter_is_pushed_down_and_timestamp_columns_are_pruned(spark, sample):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            pair_hours(Workspace(spark, sample.path).read("behavior_feed"))
        )
    assert re.search(
        r"PushedFilters: .*EqualTo\(behavior,play\).*GreaterThan\(hours,0.0\)", plan
    )
    assert (
        "ReadSchema: struct<user_id:string,game:string,behavior:string,hours:double>"
        in plan
    )
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(rating_residuals, 0), (error_by_activity, 1), (approx_top_games, 1)],
)
def test_final_plans_minimize_shuffles_and_prune_user_id(spark, sample, job, shuffles):
    plan = get_executed_plan(job(spark, sample.path))
    assert plan.count("ShuffleQueryStage") == shuffles
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython|user_id", plan)


def test_broadcast_depends_on_measured_bytes_not_row_count(spark, skewed):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).selectExpr(
            "id AS game_index", f"repeat('x', {text_length}) text"
        )
        return get_executed_plan(
            skewed.join(broadcast_if_small(lookup_df), "game_index")
        )

    with session_conf(spark, NO_BROADCASTS | {Limit.BROADCAST_BYTES.key: "5000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(1000)


def test_skew_join_splits_hot_user_when_totals_cannot_be_broadcast(spark, skewed):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_conf(
        spark, NO_BROADCASTS | NO_COALESCING | SKEW_JOIN_CONF | small_partition_conf
    ):
        assert (
            max_partition_size(
                compute_ratings(skewed.select("user_id", "game", "hours"))
            )
            < 12_000
        )


def test_skewed_group_is_ranked_exactly_across_partitions(spark, skewed):
    order = [desc("hours"), "game"]
    expected_rank = (
        row_number().over(Window.partitionBy("user_id").orderBy(order)).cast("bigint")
    )
    with session_conf(spark, NO_COALESCING | {Limit.GROUP_ROWS.key: "1000"}):
        ranked_df = rank_in_groups(skewed, ["user_id"], order)
        assert_same_rows(ranked_df, skewed.withColumn("place", expected_rank))
        assert max_partition_size(ranked_df) < 8_000


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["user_id"], ["game"], 3))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_row_numbers_are_contiguous_across_partitions(spark, skewed):
    with session_conf(spark, NO_COALESCING):
        numbered_df = number_rows(skewed, [desc("game_index")], "number", start=5).rows
        assert numbered_df.where("number != 60004 - game_index").isEmpty()
        assert max_partition_size(numbered_df) < 12_000


def test_only_hot_user_is_split_across_blocks(spark, skewed):
    with session_conf(
        spark, {Limit.GROUP_ROWS.key: "2500", Limit.BLOCK_ROWS.key: "7500"}
    ):
        partitioned = partition_by_user(skewed)
    assert (
        max(
            count
            for _, count in collect_tuples(partitioned.rows.groupBy("block").count())
        )
        < 9_000
    )
    block_counts_df = partitioned.rows.groupBy("user_id").agg(
        count_distinct("block").alias("n")
    )
    assert collect_tuples(block_counts_df.where("n > 1")) == [("shared", 8)]


def test_tiles_have_bounded_size_and_exclude_single_user_games(spark):
    hot_user_df = spark.range(6400).selectExpr("-1L AS user", "id AS game_id")
    other_users_df = spark.range(6000).selectExpr(
        "id DIV 3 AS user", "id % 64 AS game_id"
    )
    with session_conf(
        spark, {Limit.TILE_GAMES.key: "64", Limit.BLOCK_ROWS.key: "1000"}
    ):
        tiles_df, hot_tiles_df = partition_into_tiles(
            hot_user_df.union(other_users_df), min_users=2
        )
    assert collect_tuples(hot_tiles_df) == [(0, 0, 7)]
    sizes = [
        size
        for *_, size in collect_tuples(
            tiles_df.groupBy(SHARD_KEYS).agg(F.sum(F.size("basket")))
        )
    ]
    assert sum(sizes) == 6064 and max(sizes) < 1100


def test_shard_receives_cosines_only_for_requested_games(spark):
    df = spark.range(400).selectExpr(
        "id DIV 4 user", "id % 4 game_id", "id = 2 asks", "1D unit"
    )
    with session_conf(spark, {Limit.BLOCK_ROWS.key: "100"}):
        tiles_df, hot_tiles_df = partition_into_tiles(df, min_users=2)
    assert collect_tuples(hot_tiles_df) == [(0, 0, 4)]
    [row] = requested_cosines(tiles_df).collect()
    assert (row.game_id, dict(zip(row.others, row.cosines))) == (
        2,
        {0: 99, 1: 99, 3: 99},
    )


def test_splits_are_staged_in_shared_folder_and_cleaned_up(spark, skewed):
    with divided(skewed, col("game_index") % 3, 3) as splits:
        assert [split_df.count() for split_df in splits] == [20_000] * 3
        file = Path(urlparse(splits[0].inputFiles()[0]).path)
    root = Path(urlparse(get_shared_folder(spark)).path)
    assert file.parents[2] == root and root.exists() and not file.parents[1].exists()


def test_pickled_task_runs_without_importing_package():
    pickled_task = cloudpickle.dumps(lambda: Rule.of(Training(), 0).keep.shape)
    program = """
import pickle, sys
sys.modules["playfactor"] = None
print(pickle.load(sys.stdin.buffer)())
"""
    assert (
        subprocess.check_output([sys.executable, "-c", program], input=pickled_task)
        == b"(28, 28)\n"
    )


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = spark.newSession()
    configure_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(key, None) is None

    session.conf.unset("spark.sql.shuffle.partitions")
    configure_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(key) == "16384"


@pytest.mark.parametrize("master", ["yarn", "k8s://example", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_metrics_are_recomputed_when_observation_event_is_lost(
    spark, skewed, monkeypatch
):
    expected = checkpoint_with_metrics(skewed, top=F.max("hours"))
    monkeypatch.setattr("playfactor.runtime._arrives", lambda observation: False)
    actual = checkpoint_with_metrics(skewed, top=F.max("hours"))
    assert (actual.n_rows, actual.n_bytes, actual.measures) == (
        60_000,
        expected.n_bytes,
        {"top": 11},
    )
