"""Command line: run the two jobs, or any named query, on a Spark session.

    python -m caseflow daily-report --data-dir DIR --report-table PATH [--run-date MM-dd-yyyy]
    python -m caseflow daily-report --count-log PATH --snapshots DIR --lookup FILE --report-table PATH
    python -m caseflow post-stream --source DIR --word-table PATH --count-log PATH \\
        --quarantine PATH --checkpoint PATH [--continuous --trigger "60 seconds"]
    python -m caseflow posts-to-report --source DIR --count-log PATH --checkpoint PATH --snapshots DIR \\
        --lookup FILE --report-table NAME --from MM-dd-yyyy --through MM-dd-yyyy
    python -m caseflow compact-counts --source DIR --compacted-log PATH --checkpoint PATH
    python -m caseflow query NAME --data-dir DIR --out PATH
    python -m caseflow list

Where posts or the count log are a broker topic, posts-to-report takes
``--servers HOST:PORT`` with ``--post-topic`` or ``--count-topic`` in place of the path.

Master, memory and the checkpoint folder come from spark-submit or
spark-defaults as usual.
"""

from __future__ import annotations

import argparse
import sys

from caseflow.session import build_session


def _queries():
    from caseflow.plans import associations, cases, counts, forecast, posts, report
    from caseflow.streaming import jobs

    named = {}
    for module in (posts, cases, counts, report, associations, forecast):
        for name in getattr(module, "QUERY_NAMES", ()):
            named[name] = getattr(module, name)
    for name in jobs.QUERY_NAMES:
        named[name] = getattr(jobs, name)
    return named


def _posts_to_report(spark, args) -> None:
    from caseflow.functions.dates import parse_run_date
    from caseflow.sources import warehouse
    from caseflow.sources.count_log import Topic
    from caseflow.streaming.jobs import run_posts_to_report
    from caseflow.streaming.sources import kafka_record_stream, post_message_stream

    messages = (kafka_record_stream(spark, args.servers, args.post_topic) if args.post_topic
                else post_message_stream(spark, args.source, None))
    count_log = Topic(args.servers, args.count_topic) if args.count_topic else args.count_log
    warehouse.ensure_named_table(spark, args.report_table, warehouse.REPORT_SCHEMA)
    run_posts_to_report(spark, messages, count_log, args.checkpoint, args.snapshots, args.lookup, args.report_table,
                        parse_run_date(args.first), parse_run_date(args.last))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caseflow")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("daily-report", help="build one day's country report and store it")
    rep.add_argument("--data-dir", help="folder of input tables, for what the next three leave out")
    rep.add_argument("--count-log", help="count log written by post-stream")
    rep.add_argument("--compacted-log", help="count log written by compact-counts, in place of --count-log")
    rep.add_argument("--snapshots", help="folder of daily case files MM-dd-yyyy.csv")
    rep.add_argument("--lookup", help="country lookup CSV")
    rep.add_argument("--report-table", required=True)
    rep.add_argument("--run-date", default=None, help="MM-dd-yyyy; default today (UTC)")

    stream = sub.add_parser("post-stream", help="word counts, count log and quarantine from the post topic")
    stream.add_argument("--source", required=True, help="folder of landed post-topic Parquet files")
    stream.add_argument("--pattern", default="*.parquet")
    stream.add_argument("--word-table", required=True)
    stream.add_argument("--count-log", required=True)
    stream.add_argument("--quarantine", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--lateness", default="48 hours")
    stream.add_argument("--continuous", action="store_true", help="keep running on a trigger")
    stream.add_argument("--trigger", default="60 seconds")

    chain = sub.add_parser("posts-to-report", help="count the post stream, then store the reports of many days")
    posts_from = chain.add_mutually_exclusive_group(required=True)
    posts_from.add_argument("--source", help="folder of landed post-topic Parquet files")
    posts_from.add_argument("--post-topic")
    counts_in = chain.add_mutually_exclusive_group(required=True)
    counts_in.add_argument("--count-log", help="folder of the count log")
    counts_in.add_argument("--count-topic")
    chain.add_argument("--servers", help="broker addresses, for topics")
    chain.add_argument("--checkpoint", required=True)
    chain.add_argument("--snapshots", required=True, help="folder of daily case files MM-dd-yyyy.csv")
    chain.add_argument("--lookup", required=True, help="country lookup CSV")
    chain.add_argument("--report-table", required=True, help="name of a catalog table, created if there is none")
    chain.add_argument("--from", dest="first", required=True, help="first report day, MM-dd-yyyy")
    chain.add_argument("--through", dest="last", required=True, help="last report day, MM-dd-yyyy")

    compact = sub.add_parser("compact-counts", help="merge new count records into one per minute and key")
    compact.add_argument("--source", required=True, help="folder of landed count-topic Parquet files")
    compact.add_argument("--compacted-log", required=True)
    compact.add_argument("--checkpoint", required=True)

    query = sub.add_parser("query", help="run a named query and write its result as Parquet")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True)
    query.add_argument("--out", required=True)

    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_queries())))
        return 0

    spark = build_session()
    if args.command == "daily-report":
        from caseflow.plans.report import daily_report_job
        from caseflow.sources.count_log import CompactedLog

        count_log = CompactedLog(args.compacted_log) if args.compacted_log else args.count_log
        daily_report_job(spark, args.data_dir, args.report_table, args.run_date,
                         count_log, args.snapshots, args.lookup)
    elif args.command == "post-stream":
        from caseflow.streaming import jobs
        from caseflow.streaming import posts as post_stream
        from caseflow.streaming.sources import post_message_stream

        if args.continuous:
            jobs.warehouse.ensure_table(spark, args.word_table, jobs.warehouse.WORD_SCHEMA)
            words = post_stream.start_word_counts(
                post_message_stream(spark, args.source, args.pattern), args.word_table,
                f"{args.checkpoint}/words", args.lateness, available_now=False,
                processing_time=args.trigger)
            minutes = post_stream.start_minute_counts(
                post_message_stream(spark, args.source, args.pattern), args.count_log,
                f"{args.checkpoint}/minutes", args.quarantine, available_now=False,
                processing_time=args.trigger)
            spark.streams.awaitAnyTermination()
            for q in (words, minutes):
                q.stop()
        else:
            jobs.run_post_stream_job(spark, args.source, args.word_table, args.count_log,
                                     args.quarantine, args.checkpoint, args.pattern, args.lateness)
    elif args.command == "posts-to-report":
        _posts_to_report(spark, args)
    elif args.command == "compact-counts":
        from caseflow.sources.count_log import CompactedLog
        from caseflow.streaming.jobs import run_compaction
        from caseflow.streaming.sources import count_message_stream

        run_compaction(spark, count_message_stream(spark, args.source, None), CompactedLog(args.compacted_log),
                       args.checkpoint)
    elif args.command == "query":
        named = _queries()
        if args.name not in named:
            parser.error(f"unknown query {args.name}; see 'list'")
        named[args.name](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
