"""Run one job from the command line or a scheduler.

``python -m martlayer JOB DATA_DIR [name=value ...]`` prints the job's result; values are
the job's text parameters. The exit status is 1 if the job fails. Reconciliations fail when
their two sides differ, after writing their report.
"""

from __future__ import annotations

import argparse
import inspect

from martlayer import entrypoints, streaming_entrypoints
from martlayer.session import build_session


def find_job(name: str):
    job = getattr(entrypoints, name, None) or getattr(streaming_entrypoints, name, None)
    if not inspect.isfunction(job) or name.startswith("_") or list(inspect.signature(job).parameters)[:2] != ["spark", "data_dir"]:
        raise SystemExit(f"no job is named {name!r}")
    return job


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martlayer", description="Run one job of the warehouse.")
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder of the raw tables, each <name>.parquet")
    parser.add_argument("parameters", nargs="*", metavar="name=value")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to print")
    given = parser.parse_args(arguments)
    job = find_job(given.job)
    parameters = dict(p.split("=", 1) for p in given.parameters)
    if "must_agree" in inspect.signature(job).parameters:
        parameters["must_agree"] = True
    job(build_session(), given.data_dir, **parameters).show(given.rows, truncate=False)


if __name__ == "__main__":
    main()
