"""Command line: run one domain's alert stream against a saved baseline.

    python -m zwatch.streaming --domain logs --source /landing/server_logs \\
        --baseline /warehouse/zwatch_tables/domain_baselines \\
        --sink /alerts/logs --checkpoint /checkpoints/logs_alerts

The source is a folder that receives the raw table's Parquet files; the
baseline is the folder of a table of saved baselines. The
query resumes from its checkpoint, so a restart never loses or repeats an
alert row. With ``--once`` it processes what is present and stops.
"""

from __future__ import annotations

import argparse
import sys

from zwatch.plans.domains import DOMAINS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zwatch.streaming", description="Run a domain's alert stream.")
    parser.add_argument("--domain", required=True, help=f"one of {', '.join(DOMAINS)}")
    parser.add_argument("--source", required=True, help="folder receiving the raw table's Parquet files")
    parser.add_argument("--baseline", required=True, help="folder of a saved baseline table")
    parser.add_argument("--sink", required=True, help="folder the alert rows are appended to")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    parser.add_argument("--threshold", type=float, default=3.0)
    parser.add_argument("--files-per-trigger", type=int, default=1000)
    parser.add_argument("--once", action="store_true", help="process what is present, then stop")
    args = parser.parse_args(argv)
    if args.domain not in DOMAINS or not args.threshold > 0:
        print("zwatch.streaming: unknown domain or non-positive threshold", file=sys.stderr)
        return 2
    from zwatch.session import build_session
    from zwatch.sources.io import read_saved
    from zwatch.streaming.alerts import alert_stream, follow

    spark = build_session("zwatch-alert-stream")
    domain = DOMAINS[args.domain]
    schema = spark.read.parquet(args.source).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", args.files_per_trigger)
              .parquet(args.source))
    saved = read_saved(spark, args.baseline)
    query = alert_stream(spark, stream, domain, saved, args.sink, args.checkpoint, args.threshold,
                         available_now=args.once)
    if not args.once:
        follow(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
