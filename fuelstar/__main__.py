"""Run one job from the command line and write its result as Parquet.

    python -m fuelstar plans.loads:refresh_star_schema /data/raw /data/out/facts
    python -m fuelstar plans.analytics:weekly_energy_panel /data/raw /data/out/panel --master local[8]

The job is named as ``<module under fuelstar>:<function>``; every job takes
``(spark, data_dir)``. Extra ``--conf key=value`` settings go to the session.
"""

from __future__ import annotations

import argparse
import importlib

from fuelstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fuelstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under the fuelstar package, e.g. plans.loads:load_price_fact")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the job's result to (replaced)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"fuelstar.{module_name}"), function_name)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, **conf)
    try:
        job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
