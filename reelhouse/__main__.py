"""Run one warehouse job, or the whole build, over an export folder and store what it yields.

    python -m reelhouse playback_activity --exports /exports/latest --output /warehouse/playback_activity \
        [--tenant BRANDID] [--start 2022-01-01 --end 2022-01-31 --window-days 0] [--history-months 24] [--format csv]

    python -m reelhouse warehouse_build --exports /exports/latest --output /warehouse [--history-months 24]

The second form stores all warehouse tables, one folder each.  History counts back from --end,
by default the last export day of the sessions.

Without --start/--end the run replaces the whole table, or the tenant's part of it.  With a
range the run is a date-range refresh: the tenant's event days in [start - window_days, end]
are replaced and every other tenant and day is left as it is.  Tables are plain
partitioned Parquet.  spark.checkpoint.dir must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from reelhouse import jobs
from reelhouse.plans.refresh import history_horizon, refresh_days
from reelhouse.plans.subscriptions import export_day_span
from reelhouse.session import build_session
from reelhouse.settings import Settings
from reelhouse.sources.feeds import read_feed
from reelhouse.sources.sinks import replace_rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="name of a function in reelhouse.jobs, e.g. playback_activity")
    parser.add_argument("--exports", required=True, help="folder with one file or folder per feed, e.g. households.parquet")
    parser.add_argument("--output", required=True, help="table folder, partitioned by brandid and daydate")
    parser.add_argument("--tenant", help="restrict the run to one brandid")
    parser.add_argument("--start", type=dt.date.fromisoformat)
    parser.add_argument("--end", type=dt.date.fromisoformat)
    parser.add_argument("--window-days", type=int, default=0)
    parser.add_argument("--history-months", type=int, help="keep only rows of so many months before --end (default: the last export day)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"], help="format of the exports")
    parser.add_argument("--multi-line", action="store_true", help="comma-separated values may hold line breaks")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"reelhouse-{args.job}")
    settings = Settings(tenant=args.tenant, export_format=args.format, multi_line=args.multi_line)
    if args.job == "warehouse_build":
        jobs.warehouse_build(spark, args.exports, settings, args.output, args.end, args.history_months or 24, args.start)
        return
    table = getattr(jobs, args.job)(spark, args.exports, settings)
    if args.history_months is not None:
        sessions = read_feed(spark, args.exports, "playback_sessions", args.tenant, args.format, args.multi_line)
        table = history_horizon(table, args.end or export_day_span(sessions)[1], args.history_months)
    if args.start or args.end:
        if not (args.start and args.end and args.tenant):
            parser.error("a date-range refresh needs --tenant, --start and --end")
        refresh_days(table, args.output, args.tenant, args.start, args.end, args.window_days)
    else:
        replace_rows(table, args.output, args.tenant)


if __name__ == "__main__":
    main()
