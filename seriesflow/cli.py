"""Run one job from the command line: `python -m seriesflow JOB DATA_DIR [--option value ...]`."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from seriesflow.jobs import discover_jobs
from seriesflow.models.forest import Setting
from seriesflow.session import create_local_session
from seriesflow.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("run")
    cores = options.pop("local")
    output_path = options.pop("result")
    spark = create_local_session(cores) if cores else SparkSession.builder.getOrCreate()
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=False)


def forest_setting(text: str) -> Setting:
    """Parse random forest hyperparameters in `TREESxDEPTH` format, such as `100x10`."""
    num_trees, max_depth = text.split("x")
    return Setting(max_depth=int(max_depth), trees=int(num_trees))


def json_file(path: str) -> dict:
    """Load settings from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    kwargs_by_annotation = {
        int: {"type": int},
        Sequence[str]: {"nargs": "*"},
        Mapping[str, str] | None: {"type": json_file, "metavar": "JSON_FILE"},
        Setting: {"type": forest_setting, "metavar": "TREESxDEPTH"},
        Sequence[Setting]: {
            "type": forest_setting,
            "metavar": "TREESxDEPTH",
            "nargs": "+",
        },
    }
    parser = argparse.ArgumentParser(prog="seriesflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--local", metavar="CORES", help="run on this machine, not a cluster"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                required=parameter.default is parameter.empty,
                **kwargs_by_annotation.get(parameter.annotation, {}),
            )
    return parser
