"""Command-line interface: ``python -m playfactor JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from playfactor.plans import (
    alternating,
    audits,
    end_to_end,
    evaluation,
    exchange,
    live,
    maintenance,
    preparation,
    profiles,
    recommendations,
    release,
    scoring,
    training,
)
from playfactor.session import open_session
from playfactor.settings import DEFAULTS, Settings
from playfactor.sources.workspace import Workspace

_PLAN_MODULES = (
    preparation,
    training,
    scoring,
    end_to_end,
    exchange,
    maintenance,
    audits,
    profiles,
    alternating,
    recommendations,
    evaluation,
    release,
    live,
)


def jobs(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in ``modules`` whose first parameter is ``spark``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(func).parameters)) == "spark"
    }


def read_settings(config: Path | None, overrides: Sequence[str]) -> Settings:
    """The defaults, changed by a TOML file and then by ``section.name=value`` assignments."""
    sections = tomllib.loads(config.read_text(encoding="utf-8")) if config else {}
    for override in overrides:
        key, equals, raw_value = override.partition("=")
        section, dot, name = key.partition(".")
        if not (equals and dot):
            raise ValueError(f"expected section.name=value, got {override!r}")
        sections.setdefault(section, {})[name] = _parse_value(raw_value)
    return DEFAULTS.changed(**sections)


def _parse_value(raw_value: str) -> Any:
    """Parse a TOML value, falling back to the raw string so names and paths need no quotes."""
    try:
        return tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return raw_value


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="playfactor",
        description="Ratings, factor models and recommendations from hours played.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", default=".", help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="the folder to write into")
    parser.add_argument("--config", type=Path, help="a TOML file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="SECTION.NAME=VALUE",
        help="one setting",
    )
    parser.add_argument(
        "--save", metavar="NAME", help="also store the result as this table"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = read_settings(args.config, args.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    settings = settings.changed(locations={"output": args.output})
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playfactor").setLevel(logging.INFO)

    spark = open_session(f"playfactor {args.job}", settings.database.session_conf())
    workspace = Workspace(spark, args.data, settings)
    result = jobs()[args.job](spark, args.data, settings)
    if args.save:
        result = workspace.write(f"results/{args.save}", result)
    if args.show:
        result.show(args.show)
