"""Run one job from the command line and store its result.

    python -m benefitlens JOB BASE_DIR --out PATH [--param NAME=VALUE ...]
                          [--model MODULE:FACTORY] [--list]

JOB is the name of a job function in ``benefitlens.plans`` (for example
``deductible_change_report`` or ``extraction_records``). BASE_DIR holds the
input tables as ``<table>.parquet``. Parameters are passed as keyword
arguments (integers and dates are recognised). Model-backed jobs take
``--model``: an importable zero-argument factory returning
``model(system_prompt, user_prompt) -> text``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from benefitlens.plans import (catalog, extraction, markets, model_runs, plan_loss, release, transitions,
                               upserts)

MODULES = (transitions, plan_loss, markets, extraction, catalog, upserts, model_runs, release)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def _value(text: str):
    for parse in (int, dt.date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="benefitlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--model", help="MODULE:FACTORY for model-backed jobs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:42s} {doc}")
        return 0
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job or missing BASE_DIR: {args.job}")
    kwargs = {}
    for item in args.param:
        key, _, raw = item.partition("=")
        kwargs[key] = _value(raw)
    if args.model:
        module, _, attr = args.model.partition(":")
        kwargs["factory"] = getattr(importlib.import_module(module), attr)

    from benefitlens.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.base_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
