"""Run any job from the command line. Options and help text are generated from its signature and docstring."""

import argparse
import inspect
import json
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.functions.times import as_utc
from clickloom.jobs import (
    adhoc,
    archiving,
    metrics,
    publishing,
    retention,
    sessions,
    tables,
)
from clickloom.models import forecast, propensity, recommendations, segments
from clickloom.operators import insights, routing, scan_cost
from clickloom.plans.catalog import run_query
from clickloom.runtime import build_session
from clickloom.sources.avro import decode_avro_records
from clickloom.sources.log import ShardedLog
from clickloom.sources.metric_store import MetricStore
from clickloom.streaming import attribution as live_attribution
from clickloom.streaming import insights as live_insights
from clickloom.streaming import intake
from clickloom.streaming import metrics as live_metrics
from clickloom.streaming import sessions as live_sessions
from clickloom.streaming.runner import Pace

# Converts an option's string value, usually a path, into the object that a job expects.
ArgumentLoader = Callable[[SparkSession, str], object]


class Command(NamedTuple):
    """A job and the loaders for any parameters that are not plain values."""

    job: Callable
    openers: Mapping[str, ArgumentLoader] = {}


def _parquet_loader(schema: str) -> ArgumentLoader:
    return lambda spark, path: spark.read.schema(schema).parquet(path)


def _choice_loader(**choices: object) -> ArgumentLoader:
    def load_choice(_: SparkSession, name: str) -> object:
        if name not in choices:
            raise SystemExit(f"Choose one of {', '.join(choices)}, not {name}.")
        return choices[name]

    return load_choice


_EVENTS_LOADERS = {"events": _parquet_loader(schemas.AD_EVENT)}
_REQUESTS_LOADERS = {"requests": _parquet_loader(schemas.INSIGHT_REQUEST)}
_SETTINGS_LOADERS = {"settings": _parquet_loader(schemas.TENANT_SETTINGS)}
_WRITER_SCHEMAS_LOADERS = {"writer_schemas": _parquet_loader(schemas.WRITER_SCHEMA)}
_LOG_LOADERS = {"log": ShardedLog}
_STORE_LOADERS = {"metrics": tables.open_table, "events": tables.open_table}
_RULE_LOADERS = {"rule": _choice_loader(end=routing.by_end, span=routing.by_span)}
_TARGET_LOADERS = {
    "target": _choice_loader(click=propensity.CLICK, basket=propensity.BASKET_TARGET)
}

COMMANDS = {
    "query": Command(run_query),
    "publish": Command(
        publishing.publish_events, {"calls": _parquet_loader(schemas.PUBLISH_CALL)}
    ),
    "ingest": Command(
        publishing.ingest_ad_events, {"records": _parquet_loader(schemas.AD_RECORD)}
    ),
    "validate": Command(publishing.validate_events, _EVENTS_LOADERS),
    "decode-avro": Command(
        decode_avro_records,
        {"records": _parquet_loader(schemas.AVRO_RECORD)} | _WRITER_SCHEMAS_LOADERS,
    ),
    "replay": Command(retention.replay_log, _LOG_LOADERS),
    "trim": Command(retention.trim_log, _LOG_LOADERS),
    "retained": Command(retention.retained_per_shard, _LOG_LOADERS),
    "expired-folders": Command(retention.list_expired_folders, _LOG_LOADERS),
    "load-sessions": Command(
        sessions.load_sessions_by_week,
        {"events": _parquet_loader(schemas.SHOPPER_EVENT)},
    ),
    "merge-archive": Command(archiving.merge_into_archive, _EVENTS_LOADERS),
    "export": Command(archiving.export_tenant_events),
    "sql": Command(adhoc.query_archive),
    "sql-batch": Command(
        adhoc.run_statements, {"statements": _parquet_loader(schemas.ANALYST_STATEMENT)}
    ),
    "ask": Command(metrics.ask),
    "answer": Command(
        insights.answer_requests,
        _REQUESTS_LOADERS | _STORE_LOADERS | _SETTINGS_LOADERS | _RULE_LOADERS,
    ),
    "scan-cost": Command(scan_cost.scan_costs, _REQUESTS_LOADERS | _STORE_LOADERS),
    "build-and-answer": Command(
        metrics.build_stores_and_answer,
        _EVENTS_LOADERS | _REQUESTS_LOADERS | _SETTINGS_LOADERS,
    ),
    "backfill": Command(
        metrics.backfill_metrics, {"archived": tables.open_table, "store": MetricStore}
    ),
    "sketch": Command(
        metrics.refresh_customer_sketches, {"archived": tables.open_table}
    ),
    "estimate": Command(
        insights.estimate_customers, _REQUESTS_LOADERS | {"sketches": tables.open_table}
    ),
    "expire": Command(metrics.expire_store, {"store": MetricStore} | _SETTINGS_LOADERS),
    "show": Command(tables.open_table),
    "compact": Command(tables.compact_table),
    "stream-insights": Command(
        live_insights.run_realtime_insights, _WRITER_SCHEMAS_LOADERS
    ),
    "stream-intake": Command(intake.take_in_ad_events, _WRITER_SCHEMAS_LOADERS),
    "stream-updates": Command(
        live_insights.apply_metric_updates,
        {"snapshot": _parquet_loader(schemas.METRIC)},
    ),
    "stream-consume": Command(intake.consume_stream),
    "stream-archive": Command(intake.archive_ad_log),
    "stream-drop-retries": Command(intake.drop_retries),
    "stream-limits": Command(intake.watch_tenant_limits, _SETTINGS_LOADERS),
    "stream-sessions": Command(live_sessions.summarize_sessions),
    "stream-live-sessions": Command(live_sessions.track_live_sessions),
    "stream-ad-sessions": Command(live_sessions.window_ad_sessions),
    "stream-impressions": Command(live_attribution.stream_impression_matches),
    "stream-conversions": Command(live_attribution.stream_conversions),
    "stream-totals": Command(live_metrics.stream_campaign_totals),
    "stream-customers": Command(live_metrics.stream_customer_counts),
    "stream-reach": Command(live_metrics.stream_reach),
    "propensity": Command(
        propensity.train_and_score, _EVENTS_LOADERS | _TARGET_LOADERS
    ),
    "segments": Command(segments.segment_shoppers, _EVENTS_LOADERS),
    "recommend": Command(recommendations.recommend_products, _EVENTS_LOADERS),
    "forecast": Command(forecast.forecast_impressions, _EVENTS_LOADERS),
}


def duration(text: str) -> timedelta:
    """Parse a duration such as 10s, 30m, 2h or 7d."""
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{units[text[-1]]: int(text[:-1])})


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": as_utc, "metavar": "TIME"},
    timedelta: {"type": duration, "metavar": "10s|30m|2h|7d"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, object]: {"type": json.loads, "metavar": "JSON"},
}


def build_parser(
    commands: Mapping[str, Command] = COMMANDS, program: str = "clickloom"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in commands.items():
        description = inspect.getdoc(command.job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, command.job, command.openers)
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Command] = COMMANDS,
    program: str = "clickloom",
) -> None:
    """Run the selected job and show or save its result."""
    options = vars(build_parser(commands, program).parse_args(argv))
    job, loaders = commands[options["command"]]
    spark = SparkSession.getActiveSession() or build_session()
    options |= {
        name: loader(spark, options[name])
        for name, loader in loaders.items()
        if name in options
    }
    result = _call_with_matching_args(
        job,
        {**options, "spark": spark, "pace": _call_with_matching_args(Pace, options)},
    )

    if isinstance(result, publishing.PublishResult):
        result = result.combined().groupBy("reject_reason").count()
    if not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(truncate=False)


def _add_options(
    parser: argparse.ArgumentParser,
    job: Callable,
    loaders: Mapping[str, ArgumentLoader],
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        default = parameter.default
        if annotation is Pace:
            _add_options(parser, Pace, {})
        elif annotation is not SparkSession:
            arg_types = (
                [str] if name in loaders else [annotation, *typing.get_args(annotation)]
            )
            show_default = (
                default not in (parameter.empty, None, False) and name not in loaders
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=default is parameter.empty,
                default=argparse.SUPPRESS,
                help=f"default: {default}" if show_default else None,
                **next(
                    _ARGPARSE_KWARGS_BY_TYPE[arg_type]
                    for arg_type in arg_types
                    if arg_type in _ARGPARSE_KWARGS_BY_TYPE
                ),
            )


def _call_with_matching_args(func: Callable, arguments: Mapping[str, object]) -> object:
    return func(
        **{
            name: arguments[name]
            for name in inspect.signature(func).parameters
            if name in arguments
        }
    )
