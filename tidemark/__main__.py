"""Run a batch job over a folder of tables and write its result as Parquet.

    python -m tidemark list
    python -m tidemark run hot_items_sql --tables /data/shop --out /data/results/hot_items
"""

from __future__ import annotations

import argparse

from tidemark.jobs import JOBS
from tidemark.session import apply_defaults, local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to (Parquet)")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]; omit under spark-submit")
    run.add_argument("--shared", help="shared folder for intermediate outputs (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"), checkpoint_dir=args.shared)
    else:
        from pyspark.sql import SparkSession

        builder = SparkSession.builder.appName(f"tidemark-{args.job}")
        if args.shared:
            builder = builder.config("spark.checkpoint.dir", args.shared)
        spark = builder.getOrCreate()
        apply_defaults(spark)
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
