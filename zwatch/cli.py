"""Command line: run one domain's alert job.

    spark-submit -m zwatch.cli --domain iot --input /data/sensor_readings.parquet \\
        --output /data/alerts/iot --threshold 3

Parameters are checked before any data is read; on failure nothing is
written and the exit status is non-zero.
"""

from __future__ import annotations

import argparse
import logging
import sys

from zwatch.plans.domains import DOMAINS
from zwatch.plans.jobs import alert_job_entry, validate_job_parameters


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zwatch", description="Run one domain's z-score alert job.")
    parser.add_argument("--domain", required=True, help=f"one of {', '.join(DOMAINS)}")
    parser.add_argument("--input", required=True, help="path of the domain's raw table")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="input format")
    parser.add_argument("--output", required=True, help="folder for the alert CSV (replaced)")
    parser.add_argument("--threshold", default="3", help="z-score threshold, a positive number")
    args = parser.parse_args(argv)
    try:
        validate_job_parameters(args.domain, args.threshold)
    except ValueError as err:
        print(f"zwatch: {err}", file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO)
    from zwatch.session import build_session

    spark = build_session("zwatch-alert-job")
    row = alert_job_entry(spark, args.domain, args.input, args.output, args.threshold, args.format).first()
    print(f"{row.domain}: {row.records} records, {row.alerts} alerts at z > {row.threshold}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
