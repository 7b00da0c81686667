"""Command line: run one job on a landing folder, once or until stopped.

    python -m shopstream tumbling-counts --source /landing/events --mode append --until-stopped
    python -m shopstream generate-events --ticks /tables/ticks.parquet --out /landing/generated

``--source-kind`` says what the folder holds: typed event Parquet files
(``events``, or ``sequenced`` with the producers' numbers), raw landing line
records (``lines``), JSON-lines event files (``json``), tick Parquet files
(``ticks``) or the live ``rate`` source.  Without ``--until-stopped`` a job
processes what is available and exits.  Started again on the same source, it goes
on where it stopped.
"""

from __future__ import annotations

import argparse

from shopstream.plans.generate import write_event_files
from shopstream.plans.jobs import SOURCE_KINDS, STREAM_JOBS, StreamJob
from shopstream.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shopstream", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=(*STREAM_JOBS, "generate-events"))
    parser.add_argument("--source", help="folder the stream reads")
    parser.add_argument("--source-kind", default="events", choices=SOURCE_KINDS)
    parser.add_argument("--work", help="shared folder for checkpoint and output (default: one for this job, source and options)")
    parser.add_argument("--mode", default="update", choices=("append", "update", "complete"))
    parser.add_argument("--until-stopped", action="store_true", help="keep running on a processing-time trigger")
    parser.add_argument("--trigger-seconds", type=int, default=10)
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--archive", help="folder that files move to once they are processed, so that the source folder stays small")
    parser.add_argument("--rows-per-second", type=int, default=5)
    parser.add_argument("--ticks", help="tick table for generate-events")
    parser.add_argument("--out", help="output folder for generate-events")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print at the end")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: as configured)")
    parser.add_argument("--state-partitions", type=int, default=None, help="state partitions, fixed at a checkpoint's first start")
    parser.add_argument("--rocksdb-state", action="store_true", help="keep stream state in RocksDB with changelog checkpoints")
    args = parser.parse_args(argv)
    if args.job != "generate-events" and args.source_kind != "rate" and not args.source:
        parser.error("--source is needed unless --source-kind is rate")

    spark = build_session("shopstream-" + args.job, args.master, {"spark.ui.enabled": "false"}, args.rocksdb_state)
    if args.job == "generate-events":
        write_event_files(spark.read.parquet(args.ticks), args.out, args.seed)
        return
    job = StreamJob(args.job, args.source, args.source_kind, args.mode, args.seed, args.rows_per_second)
    trigger = {"processingTime": f"{args.trigger_seconds} seconds"} if args.until_stopped else None
    result = job.run(spark, args.work, trigger, args.max_files_per_trigger, args.state_partitions, args.archive)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
