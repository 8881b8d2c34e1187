"""Command-line interface: ``reelsift JOB --input DATA_DIR --output OUTPUT_DIR``.

Each public function in the job modules becomes a subcommand, with its scalar parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reelsift.plans.camera import frames, overlays, tensors, timing
from reelsift.plans.ingest import csv_loads, deliveries, profiling
from reelsift.plans.movies import (
    content,
    evaluation,
    factorization,
    neighborhood,
    preparation,
    refresh,
)
from reelsift.plans.tagging import (
    baselines,
    families,
    statistics,
    suggestions,
    taggers,
    text,
    tuning,
)
from reelsift.session import build_session
from reelsift.sources.outputs import Outputs
from reelsift.streaming import detection, monitoring, questions, ratings
from reelsift.workspace import scratch_scope

JOB_MODULES = (
    *(csv_loads, deliveries, profiling),
    *(preparation, neighborhood, refresh, factorization, content, evaluation),
    *(statistics, text, families, baselines, taggers, tuning, suggestions),
    *(frames, tensors, overlays, timing),
    *(ratings, questions, detection, monitoring),
)

_OPTION_TYPES = {int: int, float: float, str: str, str | None: str}
_OPTION_HELP = {
    "sample_percent": "the share of the ratings to use",
    "since": "the instant from which ratings count as newly arrived",
    "min_tag_count": "the uses that make a tag a label, even below 1%% of all uses",
    "tune_forest": "choose the forest's size and depth by cross-validation first",
    "model_dir": "where the tagger is saved, or is to be",
    "model_path": "an ONNX detector",
    "layout": "what the detector outputs: corners or centers",
    "pick": "which detection of a frame to keep: first or best",
    "threshold": "the confidence that a detection must exceed",
    "channels": "the number of values that the detector outputs per anchor",
    "full_pictures": "decode whole JPEGs, not their thumbnails",
    "tokenizer_dir": "the folder of the vocabulary files, in place of TOKENIZER_DIR",
    "every": "keep running, with a batch this often, such as '10 seconds'",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. If it takes no ``output_dir``, write its result to a table named after it."""
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result")
    job = discover_jobs(modules)[job_name]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelsift").setLevel(logging.INFO)

    spark = build_session(f"reelsift {job_name}")
    with scratch_scope(spark):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, **options)
        else:
            outputs = Outputs(spark, options.pop("output_dir"))
            result = outputs.table(job_name, job(spark, **options))
        if result_dir:
            result.write.parquet(result_dir)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsift")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--input", dest="data_dir", required=True, help="the tables' folder"
        )
        command.add_argument(
            "--output", dest="output_dir", required=True, help="where to write"
        )
        command.add_argument(
            "--result", help="a new folder for a copy of the job's result rows"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("data_dir", "output_dir"):
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _OPTION_HELP.get(parameter.name, "")
    if parameter.annotation is bool:
        command.add_argument(flag, action="store_true", help=help_text)
    elif option_type := _OPTION_TYPES.get(parameter.annotation):
        is_required = parameter.default is parameter.empty
        default = None if is_required else parameter.default
        help_text += "" if default is None else f" (default: {default})"
        command.add_argument(
            flag,
            type=option_type,
            required=is_required,
            default=default,
            help=help_text,
        )
