"""Command-line entry point for ``spark-submit``.

    spark-submit --py-files cadenza.zip cadenza/__main__.py keyed-star --input /data/music --output /warehouse/keyed
    python -m cadenza session-summary --input /data/music --output /reports/sessions

Loaders write their tables under ``--output`` and print the per-table row
counts.  Reports write their rows as Parquet to ``--output`` (replacing it)
and print the number of rows written.
"""

from __future__ import annotations

import argparse
import sys

from cadenza.plans import (activity, approximate, catalog, deliveries, graph, keyed, lake, lake_changes, listening,
                           loading, lookups, reports, serving, warehouse)
from cadenza.session import build_session

# Jobs that take (spark, input_dir, output_dir) and write their own tables.
LOADERS = {
    "keyed-star": keyed.load_star,
    "warehouse-staging": warehouse.load_staging,
    "warehouse-star": warehouse.load_star,
    "lake-star": lake.run_star_job,
    "serving-tables": serving.load_tables,
    "catalog-ingest": catalog.catalog_drop_ingest,
    "incremental-load": loading.load_incremental,
    "restart-load": loading.resume_load,
    "warehouse-append": deliveries.warehouse_monthly_append,
    "lake-refresh": lake_changes.lake_late_refresh,
    "lake-erasure": lake_changes.cancelled_user_erasure,
}

# Jobs that take (spark, input_dir) and return rows to store.
REPORTS = {
    "popular-songs": keyed.popular_songs,
    "popular-songs-by-gender": keyed.popular_songs_by_gender,
    "traffic-by-day": keyed.traffic_by_day,
    "star-key-audit": warehouse.star_key_audit,
    "session-summary": activity.session_summary,
    "user-listening-time": activity.user_listening_time,
    "top-artists-by-month": activity.top_artists_by_month,
    "top-songs-by-level": activity.top_songs_by_level,
    "plays-by-state": activity.plays_by_state,
    "hourly-weekday-heatmap": activity.hourly_weekday_heatmap,
    "daily-active-users": activity.daily_active_users,
    "weekly-active-users": activity.weekly_active_users,
    "monthly-cohort-retention": activity.monthly_cohort_retention,
    "upgrade-conversions": activity.upgrade_conversions,
    "user-level-history": activity.user_level_history,
    "churned-users": activity.churned_users,
    "session-gap-rebuild": activity.session_gap_rebuild,
    "user-agent-breakdown": activity.user_agent_breakdown,
    "peak-concurrent-streams": listening.peak_concurrent_streams,
    "listening-streaks": listening.listening_streaks,
    "songs-missing-from-catalog": listening.songs_missing_from_catalog,
    "stored-lookups": lookups.serving_stored_lookups,
    "log-file-inventory": reports.log_file_inventory,
    "late-event-report": reports.late_event_report,
    "load-counts": reports.load_counts,
    "duplicate-event-report": reports.duplicate_event_report,
    "null-check-report": reports.null_check_report,
    "artist-conflict-report": reports.artist_conflict_report,
    "catalog-song-dedup": reports.catalog_song_dedup,
    "play-song-match-report": reports.play_song_match_report,
    "normalized-song-match": reports.normalized_song_match,
    "approx-distinct-listeners": approximate.approx_distinct_listeners,
    "approx-top-songs": approximate.approx_top_songs,
    "approx-session-length-quantiles": approximate.approx_session_length_quantiles,
    "artist-colisten-components": graph.artist_colisten_components,
    "artist-colisten-rank": graph.artist_colisten_rank,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cadenza", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*LOADERS, *REPORTS]))
    parser.add_argument("--input", required=True, help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master, app_name=f"cadenza-{args.job}")
    if args.job in LOADERS:
        result = LOADERS[args.job](spark, args.input, args.output)
        if "row_count" in result.columns:
            for row in result.collect():
                print("\t".join(str(v) for v in row))
        else:
            print(f"{args.job}\t{result.count()}")
    else:
        REPORTS[args.job](spark, args.input).write.mode("overwrite").parquet(args.output)
        print(f"{args.job}\t{spark.read.parquet(args.output).count()}")
    return 0
