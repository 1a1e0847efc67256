"""Command-line interface: ``python -m tabulark market clean --data-dir DIR --out-dir DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from tabulark.plans import health, imports, market, students, survey, wine
from tabulark.session import build_session
from tabulark.sources.sinks import publish
from tabulark.sources.tables import create_table
from tabulark.storage import scratch_space

DOMAINS = {
    "market": market,
    "survey": survey,
    "health": health,
    "students": students,
    "wine": wine,
}

# A job exposes one of these options only if its function has a parameter with the same name.
_JOB_OPTIONS = {
    "files_dir": {"help": "read this folder of files instead of the landed uploads"},
    "archive_dir": {"help": "write the archives to this new folder"},
    "model_dir": {"help": "score with the model saved here"},
    "months": {"nargs": "+", "metavar": "TABLE", "help": "the monthly tables to stack"},
    "names": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "run only these analyses or models",
    },
    "student_numbers": {
        "nargs": "+",
        "metavar": "RA",
        "help": "look up only these students",
    },
    "make_model": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FACTORY",
        "help": "the text model to use",
    },
    "depth": {"type": int, "help": "the depth of the forest's trees"},
    "landmarks": {
        "type": int,
        "help": "the number of landmarks that approximate the kernel",
    },
    "horizon": {"type": int, "help": "the number of days to forecast"},
    "profiles": {"metavar": "PARQUET", "help": "score this table of profiles"},
    "scenarios": {"metavar": "PARQUET", "help": "score this table of scenarios"},
}
_TABLE_OPTIONS = {"profiles", "scenarios"}


def main(
    argv: Sequence[str] | None = None, subjects: Mapping[str, ModuleType] = DOMAINS
) -> None:
    """Run a job from one of the ``subjects`` modules, or import raw files into an input table."""
    options = _build_parser(subjects).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabulark").setLevel(logging.INFO)
    with scratch_space():
        options.run(options)


def _run_job(options: argparse.Namespace) -> None:
    job_params = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in job_params and value is not None
    }
    spark = build_session()
    tables = {
        name: spark.read.parquet(job_kwargs[name])
        for name in job_kwargs.keys() & _TABLE_OPTIONS
    }
    result = options.job(spark, **job_kwargs | tables)
    if options.out_dir:
        publish(result, f"{options.out_dir}/result")
    else:
        result.show()


def _run_import(options: argparse.Namespace) -> None:
    df = imports.IMPORTERS_BY_TABLE[options.table](
        build_session(), options.files_dir, options.out_dir
    )
    create_table(df, options.data_dir, options.table)


def _build_parser(packages: Mapping[str, ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabulark", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="SUBJECT")
    for subject, package in packages.items():
        subject_parser = subparsers.add_parser(
            subject, help=package.__doc__.splitlines()[0]
        )
        job_subparsers = subject_parser.add_subparsers(required=True, metavar="JOB")
        for name in package.__all__:
            description = inspect.getdoc(job := getattr(package, name)).replace(
                "``", "'"
            )
            summary = description.splitlines()[0].replace("%", "%%")
            _add_job_arguments(
                job_subparsers.add_parser(name, help=summary, description=description),
                job,
            )

    import_parser = subparsers.add_parser(
        "import", help="Build an input table from a folder of raw files."
    )
    import_parser.set_defaults(run=_run_import)
    import_parser.add_argument("table", choices=imports.IMPORTERS_BY_TABLE)
    import_parser.add_argument(
        "--files-dir", required=True, help="the folder of raw files"
    )
    import_parser.add_argument(
        "--data-dir", required=True, help="the folder in which to create the table"
    )
    import_parser.add_argument(
        "--out-dir", help="the folder for the list of rejected files"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(run=_run_job, job=job)
    parser.add_argument("--data-dir", default=".", help="the folder of input tables")
    parser.add_argument(
        "--out-dir",
        help="the folder for all outputs; without it, the first rows are shown",
    )
    for option, settings in _JOB_OPTIONS.items():
        if option in inspect.signature(job).parameters:
            parser.add_argument(f"--{option.replace('_', '-')}", **settings)
