"""Command line: ``python -m quarry <job> <data_dir> [--out PATH] [name=value ...]``.

Runs one job and prints its first rows (or, with ``--explain``, the physical plan of its
result).  ``name=value`` pairs become keyword arguments
(values are read as Python literals when they parse as one, e.g. ``keys=[1,2,3]``).
"""

from __future__ import annotations

import argparse
import ast
import inspect

from quarry import jobs
from quarry.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print its first rows."""
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value keyword arguments")
    parser.add_argument("--out", help="output folder (jobs that write)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the result instead of rows")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(jobs.names()))
        return
    fn = jobs.job(args.job)
    kwargs = dict(p.split("=", 1) for p in args.params)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.out:
        accepted = inspect.signature(fn).parameters
        key = next((k for k in ("out", "work", "model_path") if k in accepted), None)
        if key is None:
            parser.error(f"{args.job} writes no output")
        kwargs[key] = args.out
    spark = build_session(f"quarry-{args.job}")
    result = fn(spark, args.data_dir, **kwargs)
    if args.explain:
        result.explain("formatted")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
