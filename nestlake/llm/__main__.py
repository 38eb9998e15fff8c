"""Run a corpus job on a data directory and show the first rows of its result."""

import argparse
import inspect
from collections.abc import Sequence

from nestlake import llm
from nestlake.cli import add_run_options, run_job


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {name: getattr(llm, name) for name in llm.__all__}
    parser = argparse.ArgumentParser(
        prog="nestlake.llm",
        description=__doc__,
        epilog="jobs:"
        + "".join(f"\n  {name:26} {inspect.getdoc(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    add_run_options(parser, jobs)
    options = parser.parse_args(argv)
    run_job(jobs[options.job], options)


if __name__ == "__main__":
    main()
