"""Runnable jobs: each wires a source, the operators and its sinks.

Connection settings (brokers, hosts, database URL and credentials, output
folders) are arguments; nothing is built in. Streaming jobs return the
started ``StreamingQuery`` objects; batch jobs return a DataFrame.

Run one from the command line, for example::

    spark-submit --py-files sitepulse.zip sitepulse/jobs.py word-count --host feed --port 9999
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.sinks.console import print_rows as print_lines
from sitepulse.config import build_session
from sitepulse.operators import decode, students as student_ops
from sitepulse.sinks.jdbc import ExactlyOnceAppender
from sitepulse.sinks.kv import RedisStore, VersionedFileStore
from sitepulse.sources import topics
from sitepulse.sources.tables import read_messages, read_students
from sitepulse.streaming import change_feed, dashboard, landing, running_state, words


def word_count(spark: SparkSession, host: str, port: int, out: str) -> StreamingQuery:
    """Words per 5 seconds of arrival time from a text socket, printed and stored."""
    lines = topics.socket_lines(spark, host, port)
    return words.start_word_count(lines, os.path.join(out, "counts"), os.path.join(out, "checkpoint"),
                                  print_rows=True)


def student_feed(spark: SparkSession, servers: str, topic: str, out: str) -> StreamingQuery:
    """Decode student messages from the topic's latest position and print them."""
    messages = topics.kafka_messages(spark, servers, topic)
    return landing.start_student_decode(messages, os.path.join(out, "decoded"),
                                        os.path.join(out, "checkpoint"), print_rows=True)


def student_load(spark: SparkSession, servers: str, topic: str, url: str, user: str,
                 password: str, out: str, table: str = "t_student") -> StreamingQuery:
    """Insert every accepted student message into a relational table exactly once."""
    messages = topics.kafka_messages(spark, servers, topic)
    target = ExactlyOnceAppender(url, table, landing.STUDENT_TABLE_SCHEMA,
                                 {"user": user, "password": password})
    return landing.start_student_load(messages, target, os.path.join(out, "quarantine"),
                                      os.path.join(out, "checkpoint"))


def order_landing(spark: SparkSession, servers: str, topic: str, out: str) -> StreamingQuery:
    """Land order lines as a typed table with a quarantine of rejected records."""
    messages = topics.kafka_messages(spark, servers, topic)
    return landing.start_order_landing(messages, os.path.join(out, "lines"),
                                       os.path.join(out, "quarantine"), os.path.join(out, "checkpoint"))


def wall_clock_dashboard(spark: SparkSession, servers: str, topic: str,
                         out: str, audit: bool = True) -> list[StreamingQuery]:
    """Site metrics per UTC+8 day of the processing clock, refreshed and printed every second."""
    messages = topics.kafka_messages(spark, servers, topic).withColumn("clock", F.current_timestamp())
    results = dashboard.wall_clock_results(messages, clock="clock", audit=audit)
    outputs = dashboard.DashboardOutputs(updates=os.path.join(out, "updates"), console=True)
    return [
        dashboard.start_dashboard(results, outputs, os.path.join(out, "checkpoint"), refresh="1 second",
                                  complete=True),
        dashboard.start_quarantine(messages.drop("clock"), os.path.join(out, "quarantine"),
                                   os.path.join(out, "quarantine-checkpoint")),
    ]


def event_time_dashboard(spark: SparkSession, servers: str, topic: str, out: str,
                         redis_host: str | None = None, redis_db: int = 0,
                         change_records: bool = False, audit: bool = True) -> list[StreamingQuery]:
    """Site metrics per UTC day of event time under a 3-second watermark, every 5 seconds.

    Each refresh is logged with its time and stored per site in the key-value
    store (Redis when a host is given, otherwise a versioned file store);
    optionally a change feed follows the refreshed results.
    """
    messages = topics.kafka_messages(spark, servers, topic)
    store = (RedisStore(redis_host, db=redis_db) if redis_host
             else VersionedFileStore(os.path.join(out, "kv")))
    outputs = dashboard.DashboardOutputs(updates=os.path.join(out, "updates"),
                                         log=os.path.join(out, "log"), kv=store)
    queries = [
        dashboard.start_dashboard(dashboard.event_time_results(messages, audit=audit), outputs,
                                  os.path.join(out, "checkpoint"), refresh="5 seconds"),
        dashboard.start_quarantine(messages, os.path.join(out, "quarantine"),
                                   os.path.join(out, "quarantine-checkpoint")),
    ]
    if change_records:
        refreshed = (spark.readStream.schema(dashboard.result_schema())
                     .parquet(os.path.join(outputs.updates, "batch_id=*", "*.parquet")))
        queries.append(running_state.start_appending(
            change_feed.change_feed_stream(refreshed), os.path.join(out, "changes"),
            os.path.join(out, "changes-checkpoint")))
    return queries


def student_table_job(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    """The bounded student jobs over a folder holding ``students``.

    kind: aged-15-to-20, running-count, partition-by-age, running-reduce,
    running-sum or self-union.
    """
    rows = read_students(spark, table_dir)
    jobs = {
        "aged-15-to-20": lambda: student_ops.aged_between(rows, 15, 20),
        "running-count": lambda: student_ops.running_count_per_age(rows),
        "partition-by-age": lambda: student_ops.partition_by_age(rows),
        "running-reduce": lambda: student_ops.running_reduce_per_band(rows),
        "running-sum": lambda: student_ops.running_age_sum_per_band(rows),
        "self-union": lambda: student_ops.self_union(rows),
    }
    return jobs[kind]()


def running_count_stream(spark: SparkSession, source_dir: str, out: str) -> StreamingQuery:
    """Running count per age over student rows arriving as Parquet files."""
    from sitepulse.schemas import STUDENT_SCHEMA
    stream = spark.readStream.schema(STUDENT_SCHEMA).parquet(source_dir)
    return running_state.start_appending(running_state.running_count_stream(stream),
                                         os.path.join(out, "rows"), os.path.join(out, "checkpoint"))


def publish_students(spark: SparkSession, table_dir: str, servers: str, topic: str) -> None:
    """Send every student row to the topic as a JSON message without a key."""
    topics.publish_json(student_ops.student_json(read_students(spark, table_dir)), servers, topic)


def publish_orders(messages: DataFrame, servers: str, topic: str) -> None:
    """Re-publish accepted order lines as the producer's JSON messages."""
    from sitepulse.operators.publish import order_json
    topics.publish_json(order_json(decode.order_lines(messages)), servers, topic)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sitepulse.jobs")
    parser.add_argument("job", choices=["word-count", "student-feed", "student-load", "order-landing",
                                        "wall-clock-dashboard", "event-time-dashboard", "students",
                                        "publish-students", "publish-orders"])
    parser.add_argument("--host")
    parser.add_argument("--port", type=int)
    parser.add_argument("--servers")
    parser.add_argument("--topic")
    parser.add_argument("--out")
    parser.add_argument("--url")
    parser.add_argument("--user")
    parser.add_argument("--password")
    parser.add_argument("--redis-host")
    parser.add_argument("--tables")
    parser.add_argument("--kind", default="aged-15-to-20")
    parser.add_argument("--no-audit", action="store_true",
                        help="leave the per-line event-time list out of dashboard results")
    args = parser.parse_args(argv)
    spark = build_session("sitepulse-" + args.job)
    if args.job == "students":
        print_lines(student_table_job(spark, args.tables, args.kind))
        return
    if args.job == "publish-students":
        publish_students(spark, args.tables, args.servers, args.topic)
        return
    if args.job == "publish-orders":
        publish_orders(read_messages(spark, args.tables, "order_messages"), args.servers, args.topic)
        return
    started = {
        "word-count": lambda: [word_count(spark, args.host, args.port, args.out)],
        "student-feed": lambda: [student_feed(spark, args.servers, args.topic, args.out)],
        "student-load": lambda: [student_load(spark, args.servers, args.topic, args.url, args.user,
                                              args.password, args.out)],
        "order-landing": lambda: [order_landing(spark, args.servers, args.topic, args.out)],
        "wall-clock-dashboard": lambda: wall_clock_dashboard(spark, args.servers, args.topic, args.out,
                                                             audit=not args.no_audit),
        "event-time-dashboard": lambda: event_time_dashboard(spark, args.servers, args.topic, args.out,
                                                             args.redis_host, audit=not args.no_audit),
    }[args.job]()
    spark.streams.awaitAnyTermination()
    for query in started:
        query.stop()


if __name__ == "__main__":
    main()
