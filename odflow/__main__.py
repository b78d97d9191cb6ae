"""Runs one job over an input folder: ``python -m odflow <job> <folder> [--show N]``.

``python -m odflow --list`` prints the job names. The session comes from
``odflow.session.build_session`` unless a master is given with ``--master``.
"""

from __future__ import annotations

import argparse
import sys

from odflow.plans import audits, forecast, gold, ingest, monthly, months, silver
from odflow.streaming import landed_ingest, station_flow

MODULES = (audits, silver, gold, ingest, months, monthly, forecast, landed_ingest, station_flow)


def jobs() -> dict:
    """Every public job of the plan modules: functions of (spark, folder)."""
    out = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "source"):
                continue
            required = code.co_argcount - len(fn.__defaults__ or ())
            if required == 2 and fn.__annotations__.get("return") == "DataFrame":
                out[name] = fn
    return out


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="python -m odflow", description=__doc__)
    p.add_argument("job", nargs="?")
    p.add_argument("folder", nargs="?")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--list", action="store_true", help="print the job names")
    args = p.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.folder:
        p.error(f"unknown job or missing folder: {args.job}")
    from odflow.session import build_session
    spark = build_session(args.master)
    table[args.job](spark, args.folder).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
