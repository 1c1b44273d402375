"""Command-line interface: ``python -m playfactor.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from playfactor.cli import jobs
from playfactor.llm import queries
from playfactor.llm.batches import TEXT_BATCH_CONF
from playfactor.session import open_session, configure_shuffle_partitions
from playfactor.sources import files


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus job and write its result to a new table at ``<output>/<job>``."""
    jobs_by_name = jobs([queries])
    parser = argparse.ArgumentParser(prog="playfactor.llm", description=queries.__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", default=".", help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="the folder to write into")
    args = parser.parse_args(argv)

    spark = open_session(f"playfactor {args.job}", TEXT_BATCH_CONF)
    job = jobs_by_name[args.job]
    configure_shuffle_partitions(
        spark, files.size(spark, f"{args.data}/{{documents,pages}}.parquet")
    )
    job_kwargs = (
        {"folder": f"{args.output}/warc"} if job is queries.archived_pages else {}
    )
    job(spark, args.data, **job_kwargs).write.parquet(f"{args.output}/{args.job}")


if __name__ == "__main__":
    main()
