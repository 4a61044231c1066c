"""Build a CLI from job functions, with one subcommand per job and one option per parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame

from paysieve.runtime import local_session, submitted_session

Job = Callable[..., DataFrame]


def find_jobs(
    modules: Iterable[ModuleType], input_params: Collection[str]
) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that accept any of ``input_params``, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                if inspect.signature(function).parameters.keys() & input_params:
                    jobs[name] = function
    return jobs


@dataclass(frozen=True)
class CommandLine:
    """A CLI that runs ``jobs``. ``options`` maps each parameter exposed on the command line to its help text."""

    name: str
    description: str
    jobs: Mapping[str, Job]
    options: Mapping[str, str]

    def _add_options(self, parser: argparse.ArgumentParser, job: Job) -> None:
        for name, parameter in inspect.signature(job).parameters.items():
            if name not in self.options:
                continue
            if (default := parameter.default) is False:
                kwargs = {"action": "store_true"}
            elif default is parameter.empty:
                kwargs = {"required": True}
            else:
                kwargs = {
                    "default": default,
                    "type": type(default) if isinstance(default, int | float) else str,
                }
            parser.add_argument(
                f"--{name.replace('_', '-')}", help=self.options[name], **kwargs
            )
        parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet table",
        )
        parser.add_argument(
            "--local",
            action="store_true",
            help="use settings that suit a single machine",
        )

    def parser(self) -> argparse.ArgumentParser:
        """Build an argument parser with one subcommand per job."""
        parser = argparse.ArgumentParser(prog=self.name, description=self.description)
        subparsers = parser.add_subparsers(required=True, metavar="JOB")
        for name, job in self.jobs.items():
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=description
            )
            subparser.set_defaults(job=job)
            self._add_options(subparser, job)
        return parser

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run one job, and save its result or show the first rows."""
        options = vars(self.parser().parse_args(argv))
        job = options.pop("job")
        save_path = options.pop("save")
        is_local = options.pop("local")
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("paysieve").setLevel(logging.INFO)
        spark = (
            local_session()
            if is_local
            else submitted_session(f"{self.name} {job.__name__}")
        )
        result_df = job(spark, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(truncate=60)
