"""Command line: ``python -m failscope.cli --input-file logs.csv --output-directory out``.

Runs the suite error report over one or more CSV files (any path Spark can
read) and writes ``suite_error_summary/`` under the output directory. Use
``spark-submit`` with this module to run it on a cluster.
"""

from __future__ import annotations

import argparse
import csv
import logging
import sys

from pyspark.sql import SparkSession

from failscope.plans.report_job import DEFAULT_STATUS, DEFAULT_SUITE, InputError, Roles, run_report


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Report the most frequent failure signatures of every test suite")
    p.add_argument("--input-file", required=True, nargs="+", help="CSV file(s) or folders of test results")
    p.add_argument("--output-directory", required=True, help="folder that receives suite_error_summary/")
    p.add_argument(
        "--error-message-columns",
        required=True,
        help="names of the message columns as one CSV line; quote a name that holds a comma",
    )
    p.add_argument("--test-suite-column", default=DEFAULT_SUITE)
    p.add_argument("--test-status-column", default=DEFAULT_STATUS)
    p.add_argument("--top-errors-count", type=int, default=5)
    return p.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    [names] = csv.reader([args.error_message_columns], skipinitialspace=True)
    messages = tuple(filter(None, map(str.strip, names)))
    roles = Roles(args.test_suite_column, args.test_status_column, messages)
    spark = SparkSession.builder.appName("failscope-report").getOrCreate()
    try:
        path = run_report(spark, args.input_file, args.output_directory, roles, args.top_errors_count)
    except InputError as e:
        logging.error("%s", e)
        return 2
    logging.info("Generated: %s", path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
