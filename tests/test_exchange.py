"""Tests for exporting and importing ratings, and reading the behavior table over JDBC."""

import ast
import math
import uuid

import pytest

from playfactor.plans.end_to_end import log_to_scores
from playfactor.plans.maintenance import upsert_interactions
from playfactor.settings import DEFAULTS
from tests.helpers import assert_same_rows


def parse_valid_entries(data):
    """Parse the interaction map in plain Python and return the valid entries in write order."""
    valid = []
    for _, key, rating in sorted(data.rows("interaction_map")):
        try:
            fields = ast.literal_eval(key or "()")
        except SyntaxError:
            continue
        if (
            fields[4:] in [("train",), ("val",)]
            and rating is not None
            and math.isfinite(rating)
        ):
            valid.append((*fields, rating))
    return valid


def test_upsert_matches_reference_merge(spark, any_data):
    stored = {row[:2]: row for row in any_data.rows("stored_ratings")}
    expected = {pair: (*row[:5], "kept", row[5]) for pair, row in stored.items()}
    for entry in parse_valid_entries(any_data):
        action = "updated" if entry[:2] in stored else "inserted"
        expected[entry[:2]] = (*stored.get(entry[:2], entry)[:5], action, entry[5])

    assert_same_rows(upsert_interactions(spark, any_data.path), list(expected.values()))


def test_upsert_is_idempotent(spark, odd, settings):
    first = upsert_interactions(spark, odd.path, settings).drop("action").toArrow()
    second = upsert_interactions(spark, odd.path, settings)
    assert_same_rows(second.drop("action"), first)
    assert second.where("action = 'inserted'").isEmpty()


@pytest.fixture(scope="module")
def source_rows(odd):
    rows = odd.rows("behavior_log")
    return [
        (*row[:3], row[3] if row[3] is None or math.isfinite(row[3]) else None)
        for row in rows
    ]


@pytest.fixture(scope="module")
def database(spark, source_rows):
    """Create an in-memory Derby database in the Spark JVM, so no server is needed."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    columns = "user_id VARCHAR(99), game VARCHAR(9999), behavior VARCHAR(99)"
    connection.createStatement().execute(
        f"CREATE TABLE plays ({columns}, hours DOUBLE, extra INT)"
    )
    connection.createStatement().execute(f"CREATE TABLE incomplete ({columns})")
    insert = connection.prepareStatement("INSERT INTO plays VALUES (?, ?, ?, ?, ?)")
    for row_index, row in enumerate(source_rows):
        for position, value in enumerate((*row, row_index), start=1):
            insert.setObject(position, value)
        insert.execute()
    connection.close()
    return {
        "url": url,
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "table": "plays",
    }


def test_pipeline_scores_match_for_jdbc_and_file_sources(
    spark, odd, database, tmp_path
):
    file_settings = DEFAULTS.changed(training={"epochs": 1})
    jdbc_settings = file_settings.changed(
        database=database, locations={"behavior_log": str(tmp_path / "gone")}
    )
    assert_same_rows(
        log_to_scores(spark, odd.path, jdbc_settings),
        log_to_scores(spark, odd.path, file_settings),
    )
