"""End-to-end pipeline that runs preparation, training and scoring as one job."""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from playfactor.plans.preparation import prepare_from_database, prepare_ratings
from playfactor.plans.scoring import score_pairs
from playfactor.plans.training import train_model
from playfactor.settings import DEFAULTS, Settings, section_to_json
from playfactor.sources import files
from playfactor.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_SCORES_SCHEMA = (
    "request_id bigint, user_id string, game string, known boolean, prediction double"
)


def log_to_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the pipeline from raw log to scored requests, feeding each stage's output to the next.

    Writes the outputs of the three stages, and ``finished_stages``. A rerun in the same directory
    resumes at the first stage not yet completed with the same settings and input. If
    ``database.url`` is set, the log is read from the database on every run, because changes there
    cannot be detected.
    """
    workspace = Workspace(spark, data_dir, settings)
    if settings.database.url:
        preparation_job = prepare_from_database
        source_fingerprint = uuid.uuid4().hex
    else:
        preparation_job = prepare_ratings
        source_fingerprint = workspace.stamps("behavior_log")
    downstream_settings = settings.changed(
        locations={
            "output": workspace.output,
            "stored_ratings": workspace.path("ratings"),
            "rating_stats": workspace.path("rating_stats"),
        }
    )
    stages = [
        (
            preparation_job,
            settings.changed(locations={"output": workspace.output}),
            [section_to_json(settings.preparation), source_fingerprint],
        ),
        (train_model, downstream_settings, [section_to_json(settings.training)]),
        (
            score_pairs,
            downstream_settings.changed(locations={"model": workspace.path("model")}),
            [workspace.stamps("score_requests")],
        ),
    ]
    progress_path = workspace.path("finished_stages")
    finished_stages = files.read_text_file(spark, progress_path).splitlines()
    for stage_index, (job, job_settings, dependencies) in enumerate(stages):
        stage_fingerprint = json.dumps([job.__name__, *dependencies])
        if finished_stages[stage_index : stage_index + 1] == [stage_fingerprint]:
            logger.info("%s is already finished", job.__name__)
            continue
        # Invalidate this stage and all downstream stages before modifying their outputs.
        del finished_stages[stage_index:]
        files.write_text_file(spark, progress_path, "\n".join(finished_stages))
        job(spark, data_dir, job_settings)
        finished_stages.append(stage_fingerprint)
        files.write_text_file(spark, progress_path, "\n".join(finished_stages))
    return spark.read.schema(_SCORES_SCHEMA).parquet(workspace.path("scores"))
