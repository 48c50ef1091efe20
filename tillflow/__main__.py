"""Command line: ``python -m tillflow <command> ...``.

Commands:

``consumer SERVERS``
    Subscribe to the sale topic on the Kafka brokers ``SERVERS``, decode each
    message and keep revenue and transaction count per shop per one-minute
    event-time window under a 5-minute watermark.  Each micro-batch prints its
    first 20 rows untruncated.  Runs until
    stopped; ``--checkpoint`` makes it resume where it stopped.
``producer SERVERS TABLES_DIR``
    Turn the ticks in ``TABLES_DIR`` into drawn, priced sale messages and
    publish them to the sale topic (``--stream`` keeps watching for new ticks).
``run JOB TABLES_DIR``
    Run a named batch job and print (``--show``) or store (``--out``) its result.
"""

from __future__ import annotations

import argparse
import sys


def _session(args):
    from tillflow.session import build_session
    return build_session(f"tillflow-{args.command}", master=args.master)


def consumer(args) -> None:
    from tillflow.plans import streams
    from tillflow.session import run_folder
    from tillflow.sources.kafka import read_kafka_stream
    from tillflow.streaming import consumer as cons
    spark = _session(args)
    work = args.checkpoint or run_folder(spark, "consumer")
    envelopes = read_kafka_stream(spark, args.topic, args.servers, starting_offsets=args.starting_offsets)
    if args.sink == "console":
        totals = cons.consumer_totals(envelopes, args.topic, dedup=False)
        flat = totals.select("window", "shopId", "total_cost", "txn_count")
        query = (flat.writeStream.outputMode(args.mode).format("console").option("truncate", False)
                 .option("numRows", 20).option("checkpointLocation", f"{work}/checkpoint").start())
    elif args.mode == "update":
        query, _ = streams.run_update_totals(envelopes, work, preview_rows=20, processing_time=args.trigger,
                                             dedup=False, topic=args.topic)
    else:
        query, _ = streams.run_complete_totals(envelopes, work, preview_rows=20, processing_time=args.trigger,
                                               dedup=False, topic=args.topic)
    query.awaitTermination()


def producer(args) -> None:
    from tillflow.plans import producer as prod
    from tillflow.plans import streams
    spark = _session(args)
    if args.stream:
        from tillflow.session import run_folder
        streams.start_producer(spark, args.tables_dir, args.checkpoint or run_folder(spark, "producer"), args.topic,
                               publish="kafka", servers=args.servers, processing_time="10 seconds").awaitTermination()
    else:
        prod.sale_message_producer(spark, args.tables_dir, topic=args.topic, publish="kafka", servers=args.servers)


def run(args) -> None:
    from tillflow.plans import catalog
    spark = _session(args)
    df = catalog.JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("consumer", help="windowed shop totals from the sale topic")
    c.add_argument("servers")
    c.add_argument("--topic", default="shops_records")
    c.add_argument("--mode", choices=["complete", "update"], default="complete")
    c.add_argument("--sink", choices=["preview", "console"], default="preview")
    c.add_argument("--trigger", default="0 seconds")
    c.add_argument("--starting-offsets", default="latest")
    c.add_argument("--checkpoint", default=None)
    c.set_defaults(fn=consumer)
    p = sub.add_parser("producer", help="publish drawn sales for the ticks of a tables folder")
    p.add_argument("servers")
    p.add_argument("tables_dir")
    p.add_argument("--topic", default="shops_records")
    p.add_argument("--stream", action="store_true")
    p.add_argument("--checkpoint", default=None)
    p.set_defaults(fn=producer)
    r = sub.add_parser("run", help="run a named job")
    r.add_argument("job")
    r.add_argument("tables_dir")
    r.add_argument("--out", default=None)
    r.add_argument("--show", type=int, default=20)
    r.set_defaults(fn=run)
    args = parser.parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main(sys.argv[1:])
