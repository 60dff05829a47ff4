"""Command line: ``python -m shoplog <job> ...``.

Each job takes its input and output locations; Spark settings come from the
usual ``spark-submit`` configuration."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shoplog", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("hourly-sales", help="totals purchases per hour from a log folder into the report store")
    s.add_argument("--input", required=True, help="folder of *.txt log files")
    s.add_argument("--output", required=True, help="report store (partitioned by date and hour)")
    s.add_argument("--recursive", action="store_true", help="also read files in sub-folders")
    s.add_argument("--parsed", help="also write every parsed line, with its parse_error flag, here")

    s = sub.add_parser("range-report", help="totals per product and category for a date range")
    s.add_argument("--reports", required=True, help="folder of yyyyMMddHH.txt report files, or a report store")
    s.add_argument("--start", required=True, help="first day, yyyy-MM-dd")
    s.add_argument("--end", required=True, help="last day, yyyy-MM-dd")
    s.add_argument("--store", action="store_true", help="--reports is a partitioned report store")
    s.add_argument("--output", help="write the result as Parquet here instead of printing it")

    s = sub.add_parser("import-reports", help="loads archived text reports into the report store")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("report-text", help="writes the hourly report of a log folder as yyyyMMddHH.txt files")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("collect-events", help="decodes request bodies into the hour-partitioned event log")
    s.add_argument("--input", required=True, help="Parquet table of received_at, body")
    s.add_argument("--output", required=True)
    s.add_argument("--rejects", required=True)
    s.add_argument("--run-id", required=True, help="id of this input; rerunning it replaces its own output")

    s = sub.add_parser("catalog", help="writes the shop listing from stored catalogue feeds")
    s.add_argument("--products", required=True)
    s.add_argument("--subjects", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--rejects", required=True)

    s = sub.add_parser("schedule-hourly", help="reruns hourly-sales at start-up and every full hour")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--every", default="1 hour", help="interval between runs (default: '1 hour')")

    for name, helptext in (
        ("ingest-stream", "lands delivered log rows in the processed store"),
        ("hourly-stream", "keeps the hourly report store current"),
        ("collect-stream", "appends arriving request bodies to the event log"),
    ):
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--landing", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--state", help="state folder (hourly-stream) or rejects folder (collect-stream)")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--every", help="processing-time trigger, e.g. '1 hour'; default: catch up and stop")
        s.add_argument(
            "--source", choices=("rows", "text"), default="rows",
            help="landed Parquet rows, or the collector's *.txt files (ingest-stream, hourly-stream)",
        )
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"shoplog-{args.job}").getOrCreate()
    from shoplog.session import use_utc

    use_utc(spark)
    from shoplog.operators import sales
    from shoplog.plans import jobs
    from shoplog import schemas
    from shoplog.sources import logs, reports

    if args.job == "hourly-sales":
        jobs.run_hourly_sales_job(spark, args.input, args.output, args.recursive, args.parsed)
    elif args.job == "range-report":
        first, last = sales.validate_range(args.start, args.end)
        if args.store:
            result = jobs.store_range_report(spark, args.reports, args.start, args.end)
        else:
            result = sales.totals_by_product(reports.read_report_folder(spark, args.reports, first, last))
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(truncate=False)
    elif args.job == "import-reports":
        jobs.import_report_archive(reports.read_report_folder(spark, args.input), args.output)
    elif args.job == "report-text":
        jobs.write_report_text(sales.hourly_sales(logs.read_log_folder(spark, args.input)), args.output)
    elif args.job == "collect-events":
        payloads = spark.read.parquet(args.input)
        jobs.collect_events_job(payloads, args.output, args.rejects, args.run_id)
    elif args.job == "catalog":
        products = spark.read.schema(schemas.PRODUCT_FEEDS).parquet(args.products)
        subjects = spark.read.schema(schemas.SUBJECT_FEEDS).parquet(args.subjects)
        jobs.catalog_job(products, subjects, args.output, args.rejects)
    elif args.job == "schedule-hourly":
        from shoplog.streaming.schedule import scheduled_hourly_sales

        scheduled_hourly_sales(spark, args.input, args.output, args.checkpoint, args.every).awaitTermination()
    else:
        from shoplog.streaming import collector
        from shoplog.streaming import logs as streams

        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        if args.job == "ingest-stream":
            q = streams.ingest_logs_stream(spark, args.landing, args.output, args.checkpoint, trigger, source=args.source)
        elif args.job == "hourly-stream":
            q = streams.hourly_sales_stream(
                spark, args.landing, args.output, args.state, args.checkpoint, trigger, source=args.source
            )
        else:
            q = collector.collect_events_stream(spark, args.landing, args.output, args.state, args.checkpoint, trigger)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
