"""Run a job from the command line.

    python -m callscope <job> <tables_dir> [--rows N] [--out PATH]

``job`` is any function of ``callscope.jobs`` taking (spark, tables_dir),
e.g. call_level_build, agent_scorecard or wtd_vs_p4wa. The result is
shown (first N rows) or, with --out, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv=None) -> int:
    from pyspark.sql import SparkSession

    from callscope import jobs

    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and f.__module__ == jobs.__name__
                   and not n.startswith("_")
                   and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])
    ap = argparse.ArgumentParser(prog="python -m callscope", description=__doc__.split("\n")[0])
    ap.add_argument("job", choices=names)
    ap.add_argument("tables_dir")
    ap.add_argument("--rows", type=int, default=20)
    ap.add_argument("--out", default=None)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"callscope-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
