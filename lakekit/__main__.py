"""Run a job from the command line.

    python -m lakekit <job> <tables_folder> <output_folder>
    python -m lakekit list
    spark-submit lakekit/__main__.py <job> <tables_folder> <output_folder>

The job's result is written as Parquet to ``output_folder`` (which must not exist).
"""

from __future__ import annotations

import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import DataFrame

from lakekit.plans import access, bikes, customers, runs, sales, sales_cdc, sensors, star, streams, tables

MODULES = [streams, bikes, sales, customers, runs, access, sales_cdc, sensors, tables, star]


def jobs() -> dict:
    """Every public job taking ``(spark, base)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "base"] and sig.return_annotation in ("DataFrame", DataFrame):
                found.setdefault(name, fn)
    return found


def main(argv: list[str]) -> int:
    if not argv or argv[0] == "list":
        print("\n".join(sorted(jobs())))
        return 0
    if len(argv) != 3:
        print(__doc__)
        return 2
    from pyspark.sql import SparkSession

    name, tables_folder, output = argv
    spark = SparkSession.builder.appName(f"lakekit {name}").getOrCreate()
    jobs()[name](spark, tables_folder).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
