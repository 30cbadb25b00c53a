"""CLI argument parsing. Each command takes a SparkSession; its other parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime

from hydrolake.cli import batch, reports, streams
from hydrolake.plans import compaction, gold, silver_load, silver_repair
from hydrolake.session import session_builder
from hydrolake.sources.storage import MissingInputError
from hydrolake.streaming.runner import StreamSettings

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable] = {
    "daily-run": batch.daily_run,
    "load-silver": silver_load.load_silver,
    "merge-corrections": silver_repair.merge_corrections,
    "backfill-silver": silver_repair.backfill_date,
    "dedup-silver": silver_repair.deduplicate_silver,
    "repair-units": batch.repair_units,
    "compact-silver": compaction.compact_silver,
    "rebuild-gold": gold.rebuild_gold,
    "backfill-gold": gold.backfill_gold_date,
    "refresh-gold": batch.refresh_gold,
    "train-model": batch.train_model,
    "train-unit-models": batch.train_unit_models,
    "publish": batch.publish,
    "stream-bronze": streams.stream_bronze,
    "stream-silver": streams.stream_silver,
    "stream-gold": streams.stream_gold,
    "stream-events": streams.stream_events,
    "stream-monitor": streams.stream_monitor,
    "stream-bursts": streams.stream_bursts,
    "stream-risk": streams.stream_risk,
    "report": reports.report,
    "rehearse": reports.rehearse,
}

# A parameter named `settings` expands to these options.
_STREAM_OPTIONS = inspect.signature(StreamSettings).parameters


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "checkpoint" in options:
        stream_options = {name: options.pop(name) for name in _STREAM_OPTIONS}
        options["settings"] = StreamSettings(**stream_options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hydrolake").setLevel(logging.INFO)
    try:
        COMMANDS[command](
            session_builder(f"hydrolake {command}").getOrCreate(), **options
        )
    except (MissingInputError, argparse.ArgumentError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="hydrolake", description="Telemetry lakehouse jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    option_specs = _option_specs(datetime.now(UTC))
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _option_parameters(function):
            spec = option_specs[parameter.name]
            if parameter.default is not parameter.empty:
                spec = spec | {"default": parameter.default}
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, required="default" not in spec, **spec)
    return parser


def _option_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "settings":
            yield from _STREAM_OPTIONS.values()
        elif name != "spark":
            yield parameter


def _option_specs(now: datetime) -> dict[str, dict]:
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    time_arg = {"type": datetime.fromisoformat, "metavar": "ISO-TIME"}
    return {
        "bronze": {"help": "Bronze zone: the bucket or folder that holds telemetry/"},
        "silver": {"help": "folder of the Silver table"},
        "gold": {"help": "folder of the Gold table"},
        "silver_zone": {"help": "bucket or folder that holds the Silver table"},
        "gold_zone": {
            "help": "bucket or folder that holds the Gold table and the model"
        },
        "quarantine": {"help": "folder for input that is no event"},
        "model": {"help": "folder of the saved model"},
        "candidate_model": {
            "help": "folder of a model that might replace the deployed one"
        },
        "unit_models": {"help": "folder of the saved models per operating unit"},
        "model_history": {
            "help": "let the model adapt, and keep its versions in this folder"
        },
        "operating_units": {"help": "Parquet table of the operating units"},
        "topic": {"help": "folder to which the topic is delivered as Parquet files"},
        "snapshot": {"help": "folder of a snapshot's five tables"},
        "output": {"help": "folder of the result"},
        "checkpoint": {"help": "this streaming job's own folder on shared storage"},
        "interval": {
            "help": "time between micro-batches; without it, catch up and stop"
        },
        "shuffle_partitions": {
            "help": "tasks over which a micro-batch is shuffled",
            "type": int,
        },
        "monitor": {"choices": streams.MONITORS},
        "name": {"choices": reports.REPORTS},
        "query": {"choices": reports.SNAPSHOT_QUERIES},
        "run_date": {
            "help": "UTC date of the load; today by default",
            "default": now.date(),
        }
        | date_arg,
        "run_time": {"help": "time of the run; now by default", "default": now}
        | time_arg,
        "execution_date": {
            "help": "UTC event date to rebuild",
            "metavar": "YYYY-MM-DD",
        },
        "loaded_since": {
            "help": "date of the first load that Gold does not reflect yet"
        }
        | date_arg,
        "landed_after": {"help": "skip Bronze files that landed up to this time"}
        | time_arg,
        "top_level_only": {
            "help": "read only telemetry/*.json",
            "action": "store_true",
        },
        "break_ties": {
            "help": "let versions with equal times compete",
            "action": "store_true",
        },
        "start_from": {
            "help": "folder of a model whose centres and cluster numbers to continue"
        },
        "min_files": {"help": "leave partitions with fewer files alone", "type": int},
        "retries": {"help": "how often a failed stage is tried again", "type": int},
        "retry_seconds": {"help": "pause before a stage is tried again", "type": float},
    }
