"""Helpers for building test datasets and comparing results with expected rows."""

import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playfactor.runtime import Limit

Rows = DataFrame | pa.Table

# Low limits force small tables through all the code paths meant for large data. The time zone's
# hour and day boundaries deliberately differ from UTC's.
TIGHT_LIMITS = {
    Limit.BROADCAST_BYTES.key: "-1",
    Limit.GROUP_ROWS.key: "24",
    Limit.BLOCK_ROWS.key: "120",
    Limit.TILE_GAMES.key: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_NAME_FIELDS = {"user_id": _TEXT, "game": _TEXT}
_BEHAVIOR_FIELDS = {**_NAME_FIELDS, "behavior": _TEXT, "hours": _REAL}
_PARAMETER_FIELDS = {"factors": pa.list_(pa.float32()), "bias": _REAL}

SCHEMAS = {
    "behavior_log": _BEHAVIOR_FIELDS,
    "behavior_feed": {
        "event_id": _WHOLE,
        **_BEHAVIOR_FIELDS,
        "event_time": _TIME,
        "received_at": _TIME,
    },
    "stored_ratings": {
        "user_index": _WHOLE,
        "game_index": _WHOLE,
        **_NAME_FIELDS,
        "dataset": _TEXT,
        "rating": _REAL,
    },
    "interaction_map": {"entry_no": _WHOLE, "entry_key": _TEXT, "rating": _REAL},
    "score_requests": {"request_id": _WHOLE, **_NAME_FIELDS, "requested_at": _TIME},
    "user_model": {"user_index": _WHOLE, **_PARAMETER_FIELDS},
    "game_model": {"game_index": _WHOLE, **_PARAMETER_FIELDS},
    "model_meta": {
        "model_name": _TEXT,
        "mean_rating": _REAL,
        "latent_factors": pa.int32(),
    },
}


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write tuples as one Parquet file with the schema of an input table."""
    records = [dict(zip(SCHEMAS[table], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table])), path)


class DataFolder:
    """A folder of input tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.database = duckdb.connect()
        for table in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )

    @classmethod
    def create(cls, folder: Path, **tables: list[tuple]) -> "DataFolder":
        tables.setdefault("model_meta", [("test", 3.25, 12)])
        for table in SCHEMAS:
            write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
        return cls(folder)

    def sql(self, query: str) -> pa.Table:
        return pa.table(self.database.sql(query))

    def frame(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()

    def rows(self, table: str) -> list[tuple]:
        return collect_tuples(pq.read_table(f"{self.path}/{table}.parquet"))

    def parameters(self) -> dict[tuple[str, int], np.ndarray]:
        """Return the model's ``[*factors, bias]`` arrays, keyed by side and index."""
        return {
            (side, index): np.array([*factors, bias])
            for side in ("user", "game")
            for index, factors, bias in self.rows(f"{side}_model")
        }

    def mean_rating(self) -> float:
        return self.rows("model_meta")[0][1]


def _to_arrow(rows):
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def collect_tuples(rows: Rows) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(rows).columns)))


def collect_parameters(df: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Collect a job's model parameters in the format of :meth:`DataFolder.parameters`."""
    rows = collect_tuples(df.select("side", "model_index", "factors", "bias"))
    parameters = {
        (side, index): np.array([*factors, bias]) for side, index, factors, bias in rows
    }
    assert len(parameters) == len(rows)
    return parameters


def assert_same_parameters(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[k] for k in expected], list(expected.values()), atol=1e-9
    )


def assert_same_rows(actual: Rows, expected: Rows | list[tuple]) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point errors."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"array of {arrow_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    dtypes = {
        c.name: _WHOLE if pa.types.is_timestamp(c.type) else c.type
        for c in table.schema
    }
    sort_keys = [name for name, dtype in dtypes.items() if not pa.types.is_list(dtype)]
    sort_keys.sort(key=lambda name: pa.types.is_floating(dtypes[name]))
    return (
        table.cast(pa.schema(dtypes))
        .sort_by([(key, "ascending") for key in sort_keys])
        .to_pandas()
    )


def read_report(folder: Path) -> list[dict]:
    """Read the records of a JSON Lines report, which must be a single file."""
    [file] = folder.glob("*.json")
    return [json.loads(line) for line in file.read_text().splitlines()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_size(df: DataFrame) -> int:
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


@contextmanager
def session_conf(spark, conf: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
