"""CLI for running a built-in job: ``python -m freshjoin.queries JOB DATA_DIR``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from freshjoin import Folder, build_session, queries
from freshjoin.sources.catalog import write_to_new_folder


def find_jobs(
    package: ModuleType = queries,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return a package's functions with the signature ``(spark, data_dir)``, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(package.__path__))
    modules = (
        importlib.import_module(f"{package.__name__}.{name}") for name in module_names
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, package: ModuleType = queries) -> None:
    """Run the job named on the command line. ``--help`` lists the available jobs."""
    parser = argparse.ArgumentParser(prog=f"python -m {package.__name__}")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(package).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--out", help="new folder for the result (default: print its start)"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    result_df = args.job(spark, args.data_dir)
    if args.out:
        write_to_new_folder(result_df, Folder(spark, args.out))
    else:
        result_df.show()


if __name__ == "__main__":
    main()
