"""Command line: run one job over a folder of tables, or start a stream.

    python -m candlewick list
    python -m candlewick run candles_1h /data/market [--output /data/out/candles_1h] [--master local[8]]
    python -m candlewick stream candles --source '/data/incoming/ticks/*.parquet' --root /data/live/candles_1m
"""

from __future__ import annotations

import argparse
import inspect

from candlewick.plans import jobs
from candlewick.plans.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"])


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="candlewick")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("base_dir")
    r.add_argument("--output")
    r.add_argument("--master")
    s = sub.add_parser("stream")
    s.add_argument("kind", choices=["ingest_ticks", "ingest_events", "candles", "latest_prices"])
    s.add_argument("--source", required=True)
    s.add_argument("--root", required=True)
    s.add_argument("--trigger", default="1 minute")
    s.add_argument("--master")
    a = p.parse_args(argv)
    if a.cmd == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(master=a.master)
    if a.cmd == "run":
        if a.job not in job_names():
            raise SystemExit(f"unknown job {a.job!r}; see `python -m candlewick list`")
        df = getattr(jobs, a.job)(spark, a.base_dir)
        if a.output:
            df.write.mode("errorifexists").parquet(a.output)
        else:
            df.show(20, truncate=False)
        return
    from candlewick.sources import ingest as ING
    from candlewick.sources.store import TimeSeriesStore
    from candlewick.streaming.ticks import StreamCandles, StreamLatestPrices

    if a.kind in ("ingest_ticks", "ingest_events"):
        table = "price_ticks" if a.kind == "ingest_ticks" else "market_events"
        queries = ING.start_ingest(spark, a.source, TimeSeriesStore(spark, a.root, table), available_now=False,
                                   processing_time=a.trigger)
    elif a.kind == "candles":
        queries = [StreamCandles(spark, a.root).start(a.source, available_now=False, processing_time=a.trigger)]
    else:
        queries = [StreamLatestPrices(spark, a.root).start(a.source, available_now=False, processing_time=a.trigger)]
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
