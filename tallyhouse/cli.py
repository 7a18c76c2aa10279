"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import (
    activity,
    actors,
    catch_up,
    clickstream,
    devices,
    engagement,
    events,
    experiments,
    games,
    graph,
    late_hits,
    matches,
    metrics,
    players,
    profit,
    quality,
    traffic,
)
from tallyhouse.jobs.snapshots import read_snapshot
from tallyhouse.runtime import build_session
from tallyhouse.sources.inputs import INPUT_FORMATS, Inputs
from tallyhouse.sources.layout import write_parquet
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming import upserts
from tallyhouse.streaming.config import load_settings
from tallyhouse.streaming.runner import await_streams

COMMANDS: Mapping[str, Callable[..., object]] = {
    "seed-players": players.seed_players,
    "load-players": players.load_players,
    "backfill-players": players.backfill_players,
    "rebuild-players-scd": players.rebuild_players_scd,
    "seed-players-history": players.seed_players_history,
    "merge-players-history": players.merge_players_history,
    "seasons-played": players.seasons_played,
    "points-ratio": players.points_ratio,
    "player-states": players.state_changes,
    "seed-actors": actors.seed_actors,
    "load-actors": actors.load_actors,
    "backfill-actors-history": actors.backfill_actors_history,
    "merge-actors-history": actors.merge_actors_history,
    "seed-daily-models": catch_up.seed_daily_models,
    "catch-up": catch_up.catch_up,
    "restate": catch_up.restate,
    "restate-late-hits": late_hits.restate_late_hits,
    "totals-to-date": late_hits.totals_to_date,
    "reconcile": catch_up.reconcile,
    "load-users": activity.USERS_CUMULATED.load,
    "load-user-bitmaps": activity.load_user_bitmaps,
    "activity-flags": activity.activity_flags,
    "user-calendar": activity.user_calendar,
    "seed-user-devices": activity.USER_DEVICES_CUMULATED.seed,
    "load-user-devices": activity.USER_DEVICES_CUMULATED.load,
    "browser-weeks": activity.browser_week_bitmaps,
    "browser-dates": activity.browser_date_maps,
    "seed-hosts": activity.HOSTS_CUMULATED.seed,
    "load-hosts": activity.HOSTS_CUMULATED.load,
    "load-growth": activity.GROWTH_ACCOUNTING.load,
    "backfill-growth": activity.backfill_growth,
    "load-user-arrays": metrics.USER_SITE_HITS.load,
    "load-host-arrays": metrics.HOST_ACTIVITY.load,
    "seed-monthly-hits": metrics.seed_monthly_hits,
    "load-monthly-hits": metrics.load_monthly_hits,
    "backfill-monthly-hits": metrics.backfill_monthly_hits,
    "roll-up-monthly-hits": metrics.roll_up_monthly_hits,
    "audit-monthly-hits": metrics.audit_monthly_hits,
    "metric-totals": metrics.daily_metric_totals,
    "retention": engagement.daily_retention,
    "cohort-retention": engagement.weekly_cohort_retention,
    "weekly-growth": engagement.weekly_growth_report,
    "engagement": engagement.engagement_report,
    "predict-returns": engagement.predict_returns,
    "page-activity": traffic.page_activity,
    "page-totals": traffic.page_running_totals,
    "page-follows": traffic.page_follows,
    "signup-conversion": traffic.signup_conversion,
    "signup-steps": traffic.signup_steps,
    "referrer-trends": traffic.referrer_trends,
    "build-device-dashboard": traffic.build_device_dashboard,
    "store-host-sketches": traffic.store_host_sketches,
    "host-visitors": traffic.host_visitor_estimates,
    "stage-user-devices": devices.stage_user_devices,
    "devices-per-user": devices.devices_per_user,
    "users-per-device": devices.users_per_device,
    "assign-variants": experiments.user_assignments,
    "task-exposures": experiments.task_exposures,
    "exposure-balance": experiments.exposure_balance,
    "variant-metrics": experiments.variant_metrics,
    "variant-growth": experiments.variant_daily_growth,
    "variant-retention": experiments.variant_retention,
    "button-lift": experiments.button_lift,
    "offer-lift": experiments.offer_lift,
    "decide-hypotheses": experiments.decide_hypotheses,
    "load-unit-profit": profit.load_unit_profit,
    "investor-report": profit.publish_investor_report,
    "leading-metric": experiments.leading_metric_fit,
    "dedupe-box-scores": games.deduped_lines,
    "scoring-rollups": games.scoring_rollups,
    "best-stretches": games.team_best_stretch,
    "scoring-streaks": games.scoring_streaks,
    "points-by-class": games.points_by_scoring_class,
    "load-team-vertices": graph.load_team_vertices,
    "load-game-edges": graph.load_player_game_edges,
    "load-pair-edges": graph.load_player_pair_edges,
    "build-graph": graph.build_property_graph,
    "scoring-records": graph.player_scoring_records,
    "teammate-components": graph.teammate_components,
    "hops-to-star": graph.hops_to_star,
    "player-rank": graph.player_rank,
    "leaderboards": matches.run_leaderboards,
    "unweighted-leaderboards": matches.unweighted_leaderboards,
    "export-match-facts": matches.export_match_facts,
    "store-matches": matches.store_matches_by_day,
    "match-results": matches.results_of_day,
    "match-dashboard": matches.dashboard_counts,
    "build-match-explorer": matches.build_match_explorer,
    "ingest-events": events.ingest_events_csv,
    "load-events": events.load_events_table,
    "enrich-events": events.enrich_typed_events,
    "compare-event-layouts": events.compare_event_layouts,
    "export-events": events.export_sorted_events,
    "audit-inputs": quality.audit_inputs,
    "clean-csv": quality.clean_csv,
    "fill-medians": quality.fill_with_medians,
    "session-stats": clickstream.host_session_stats,
    "session-report": clickstream.report_stored_sessions,
    "session-quantiles": clickstream.host_session_quantiles,
    "lateness": clickstream.lateness_audit,
    "build-ip-locations": clickstream.build_ip_locations,
    "stream-decode": streams.start_decoding,
    "stream-enrich": streams.start_enrichment,
    "stream-hits": streams.start_hit_counts,
    "stream-sessions": streams.start_sessions,
    "stream-republish": streams.start_republishing,
    "stream-site": streams.start_site_jobs,
    "stream-host-activity": upserts.start_host_activity,
    "stream-signups": upserts.start_signup_tracking,
    "live-host-activity": upserts.host_activity,
    "exposed-addresses": upserts.exposed_addresses,
}

# Job parameters that receive a stored snapshot. Each maps to the source table and the name and
# type of the CLI option that selects the period.
SNAPSHOT_PARAMETERS = {
    "lists": (activity.USERS_CUMULATED.table, "day", "date"),
    "browser_lists": (activity.USER_DEVICES_CUMULATED.table, "day", "date"),
    "summary": (devices.USER_DEVICE_STAGING, "day", "date"),
    "careers": (players.PLAYERS, "season", "int"),
}

# Maps a job parameter's type annotation to its `add_argument` keyword arguments.
OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "*"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    result = job(
        **_build_job_arguments(job, options, spark or build_session(options["command"]))
    )
    if "config" in options:
        await_streams(result)
    elif options.get("output"):
        write_parquet(result, options["output"])
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result:
        print(*result, sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Run a warehouse or stream job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., object]) -> None:
    signature = inspect.signature(job)
    params = signature.parameters
    periods = dict(
        SNAPSHOT_PARAMETERS[name][1:] for name in params if name in SNAPSHOT_PARAMETERS
    )
    if "inputs" in params:
        parser.add_argument(
            "--input", required=True, help="the raw tables' folder or namespace"
        )
        parser.add_argument("--format", choices=INPUT_FORMATS, default="parquet")
    if "warehouse" in params or periods:
        parser.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        parser.add_argument("--namespace", default="tallyhouse")
    if "config" in params:
        parser.add_argument(
            "--config", required=True, help="a TOML file naming source and sink"
        )
    elif "locate" in params:
        locate_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
        parser.add_argument(
            "--locate", required=True, help="the location service", **locate_kwargs
        )
    if signature.return_annotation == "DataFrame":
        parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    for name, type_name in periods.items():
        parser.add_argument(f"--{name}", required=True, **OPTION_TYPES[type_name])
    for name, param in params.items():
        kwargs = OPTION_TYPES.get(param.annotation.removesuffix(" | None"))
        if kwargs is not None and name not in periods:
            required = param.default is param.empty
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **kwargs
            )


def _build_job_arguments(
    job: Callable[..., object], options: Mapping[str, object], spark: SparkSession
) -> dict[str, object]:
    params = inspect.signature(job).parameters
    kwargs = {**options, "spark": spark}
    if "input" in options:
        kwargs["inputs"] = Inputs(spark, options["input"], options["format"])
    if "warehouse" in options:
        kwargs["warehouse"] = Warehouse(
            spark, options["warehouse"], options["namespace"]
        )
    for name, (table, period, _) in SNAPSHOT_PARAMETERS.items():
        if name in params:
            kwargs[name] = read_snapshot(kwargs["warehouse"], table, options[period])
    if "config" in options:
        kwargs["config"], kwargs["locate"] = load_settings(spark, options["config"])
        if "locate" in params and kwargs["locate"] is None:
            raise SystemExit(f"{options['config']} must name a location_service")
    return {name: kwargs[name] for name in params if name in kwargs}
