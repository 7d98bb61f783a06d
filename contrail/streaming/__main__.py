"""Command line: ``python -m contrail.streaming --use-case NAME --source DIR --output DIR --checkpoint DIR``."""

from __future__ import annotations

import argparse

from contrail.session import build_session
from contrail.streaming.jobs import USE_CASES, StreamSettings, run_to_end, start


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run one streaming flight-analytics job.")
    p.add_argument("--use-case", required=True, choices=sorted(USE_CASES))
    p.add_argument("--source", required=True, help="folder the input files arrive in")
    p.add_argument("--output", required=True, help="folder results are written below")
    p.add_argument("--checkpoint", required=True, help="shared folder for progress and state")
    p.add_argument("--available-now", action="store_true",
                   help="process what is there and stop, instead of running continuously")
    p.add_argument("--trigger", default="5 seconds", help="micro-batch interval")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--now", default=None, help="pin the clock of delay rules (ISO time, UTC)")
    p.add_argument("--compact-every", type=int, default=100,
                   help="fold keyed outputs into a snapshot after this many micro-batches")
    args = p.parse_args(argv)
    spark = build_session(f"contrail-{args.use_case}")
    settings = StreamSettings(args.source, args.output, args.checkpoint,
                              processing_time=args.trigger,
                              max_files_per_trigger=args.max_files_per_trigger, now=args.now,
                              compact_every=args.compact_every)
    if args.available_now:
        run_to_end(args.use_case, spark, settings)
    else:
        for q in start(args.use_case, spark, settings):
            q.awaitTermination()


if __name__ == "__main__":
    main()
