"""Model persistence. A model can be loaded from any of three folder layouts:

- the tables ``user_model``, ``game_model`` and ``model_meta``, as exported by another system;
- numbered ``saves`` of those tables, of which the latest committed one is used;
- ``model_meta`` alongside the versioned ``parameters`` and ``names`` of a model trained online.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, exists, isnull, lit, when

from playfactor.operators.model import FactorModel
from playfactor.runtime import create_small_df, run_concurrently
from playfactor.sides import GAME, ENTITY_KEY, SIDES, USER, Side, union_sides
from playfactor.sources import files
from playfactor.sources.versions import NumberedFolders, VersionedTable

_META_SCHEMA = "model_name string, mean_rating double, latent_factors int"
_NAMES_SCHEMA = "side string, name string, model_index bigint"
_PARAMETERS_SCHEMA = (
    "side string, model_index bigint, factors array<double>, bias double"
)


def save_model(model: FactorModel, folder: str, name: str = "model") -> None:
    """Save a model as the folder's latest version, including user and game names if present.

    The previous save is left untouched and remains current until this one is fully committed.
    """
    spark = model.users.sparkSession
    components = {"model_meta": _build_meta_df(model, name)}
    for side in SIDES:
        table = model.table(side)
        columns = [
            c for c in (side.index, side.name, "factors", "bias") if c in table.columns
        ]
        components[f"{side.label}_model"] = table.select(columns)
    with list_saved_models(spark, folder).next_step() as path:
        run_concurrently(
            spark,
            *(
                partial(files.write_table, components[c], _component_path(path, c))
                for c in components
            ),
        )
        sizes = {
            component: files.get_table_bytes(spark, _component_path(path, component))
            for component in components
        }
        files.write_text_file(spark, f"{path}/sizes.json", json.dumps(sizes))


def list_saved_models(spark: SparkSession, folder: str) -> NumberedFolders:
    """Return the saved versions in a model folder. Each is itself a model folder."""
    return NumberedFolders(spark, f"{folder}/saves")


def load_model(spark: SparkSession, folder: str, verify: bool = True) -> FactorModel:
    """Load a model, raising if a component is missing or its size has changed since it was saved.

    ``verify`` also validates every row, at the cost of one pass over the data.
    """
    folder = _resolve_latest_folder(spark, folder)
    meta = read_meta(spark, folder)
    tables = _read_sides(spark, folder, SIDES)
    if verify:
        error_message = when(
            ~F.size("factors").eqNullSafe(meta.latent_factors),
            f"has a vector whose length is not {meta.latent_factors}",
        ).when(isnull("bias") | exists("factors", isnull), "lacks a number")
        errors = union_sides(
            lambda side: tables[side].select(error_message.alias("fault"))
        )
        if first_error := errors.agg(
            F.min(concat("side", lit("_model "), "fault"))
        ).first()[0]:
            raise ValueError(f"{first_error} in {folder}")
    return FactorModel(
        tables[USER], tables[GAME], meta.mean_rating, meta.latent_factors
    )


def read_meta(spark: SparkSession, folder: str) -> Row:
    """Read a model's name, ``mean_rating`` and ``latent_factors``."""
    rows = _read_component(
        spark, _resolve_latest_folder(spark, folder), "model_meta", _META_SCHEMA
    ).take(2)
    if len(rows) != 1 or None in (rows[0].mean_rating, rows[0].latent_factors):
        raise ValueError(f"model_meta in {folder} must hold exactly one complete row")
    return rows[0]


def read_parameters(spark: SparkSession, folder: str, side: Side) -> DataFrame:
    """Read one side's index, ``factors`` and ``bias`` without loading the full model."""
    table = _read_sides(spark, _resolve_latest_folder(spark, folder), (side,))[side]
    return table.select(side.index, "factors", "bias")


def get_model_fingerprint(spark: SparkSession, folder: str) -> str | None:
    """Return a fingerprint that changes with the folder's model, or None if there is no model."""
    pattern = (
        "{user_model.parquet,game_model.parquet,model_meta.parquet,parameters/changes}"
    )
    return files.stamp(spark, f"{_resolve_latest_folder(spark, folder)}/{pattern}")


class ModelVersions:
    """Incremental model storage: each version holds only the names and parameters it changed.

    A version becomes visible once its parameters are committed, so names must be committed first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.parameters = VersionedTable(
            spark, f"{folder}/parameters", _PARAMETERS_SCHEMA, ENTITY_KEY[::-1]
        )
        self.names = VersionedTable(
            spark, f"{folder}/names", _NAMES_SCHEMA, ["name", *ENTITY_KEY]
        )

    def begin(self, model: FactorModel, names: DataFrame) -> None:
        """Write version 0 unless it already exists."""
        if not self.parameters.has(0):
            files.write_table(
                _build_meta_df(model, "online"),
                _component_path(self.folder, "model_meta"),
            )
            self.names.write(names, 0)
            self.parameters.write(model.parameters(), 0)

    def rows(self, version: int | None = None) -> DataFrame:
        """Return the parameters as of a version, with their ``name`` and last-updated ``version``."""
        version = self.parameters.next_version() - 1 if version is None else version
        names = (
            self.names.read(version)
            .groupBy(ENTITY_KEY)
            .agg(F.min("name").alias("name"))
        )
        joined = self.parameters.read_versioned(version).join(names, ENTITY_KEY, "left")
        return joined.select(*ENTITY_KEY, "name", "version", "factors", "bias")


def _build_meta_df(model: FactorModel, name: str) -> DataFrame:
    meta_row = (name, model.mean_rating, model.latent_factors)
    return create_small_df(model.users.sparkSession, [meta_row], _META_SCHEMA)


def _resolve_latest_folder(spark: SparkSession, folder: str) -> str:
    saved_models = list_saved_models(spark, folder)
    return saved_models.latest() if saved_models.committed() else folder


def _read_sides(
    spark: SparkSession, folder: str, sides: tuple[Side, ...]
) -> dict[Side, DataFrame]:
    if files.exists(spark, f"{folder}/parameters/changes"):
        versions = ModelVersions(spark, folder)
        if not versions.parameters.has(0):
            raise FileNotFoundError(f"the model in {folder} has no committed version")
        parameters = versions.rows().drop("version")
        return {side: side.rows_of(parameters) for side in sides}

    def read_side(side: Side) -> DataFrame:
        schema = f"{side.index} bigint, {side.name} string, factors array<double>, bias double"
        return _read_component(spark, folder, f"{side.label}_model", schema)

    return {side: read_side(side) for side in sides}


def _read_component(
    spark: SparkSession, folder: str, component: str, schema: str
) -> DataFrame:
    size = files.get_table_bytes(spark, _component_path(folder, component))
    if not size:
        raise FileNotFoundError(f"the model in {folder} has no {component}")
    if size != json.loads(
        files.read_text_file(spark, f"{folder}/sizes.json") or "{}"
    ).get(component, size):
        raise ValueError(f"{component} in {folder} is not as it was saved")
    return spark.read.schema(schema).parquet(_component_path(folder, component))


def _component_path(folder: str, component: str) -> str:
    return f"{folder}/{component}.parquet"
