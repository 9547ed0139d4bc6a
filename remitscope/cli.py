"""Command-line interface. Run as ``remitscope COMMAND ...`` or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from remitscope.catalog import discover_jobs
from remitscope.config import ConfigError, Settings, load_settings
from remitscope.plans.audit.repair import find_lost_records
from remitscope.plans.dashboard import charts, figures, listings
from remitscope.plans.dashboard.page import open_pages
from remitscope.plans.dashboard.report import refresh_report
from remitscope.plans.intake.messages import publish
from remitscope.plans.scoring.archive import backfill, recover
from remitscope.policy import ALL_PAIRS_CHOICE
from remitscope.sources.versioned import obsolete_folders
from remitscope.streaming.monitors import AuditMonitor
from remitscope.streaming.scorer import score_and_report, start_scorer


def score(spark: SparkSession, settings: Settings) -> None:
    """Score the topic's messages as they arrive, until the process is stopped."""
    start_scorer(spark, settings).awaitTermination()


def monitor(spark: SparkSession, settings: Settings) -> None:
    """Update the live metrics, rate alarm and alert console until the process is stopped."""
    AuditMonitor(spark, settings).run()


# Subcommands that each run one component of a deployment from a config file.
SERVICES = {
    "publish": publish,
    "score": score,
    "monitor": monitor,
    "report": refresh_report,
    "page": open_pages,
    "run": score_and_report,
    "backfill": backfill,
    "recover": recover,
}

# Audit table views available to ``show``. The ``tiles`` view is handled separately.
VIEWS = {
    "rows": listings.number_newest_first,
    "alerts": listings.newest_alerts,
    "alerts_by_pair": listings.newest_alerts_by_pair,
    "figures": figures.headline_figures,
    "filter_choices": figures.filter_choices,
    "cube": figures.figure_cube,
    "chart_points": charts.all_points,
    "chart_grid": charts.density_grid,
    "chart_sample": charts.thinned_points,
    "lost_ranges": find_lost_records,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    chosen = parser.parse_args(argv)
    try:
        chosen.action(
            chosen, load_settings(chosen.config) if chosen.config else Settings()
        )
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="remitscope", description="Payment anomalies on Spark."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    parser.set_defaults(config=None, pairs=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, action: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    for name, service in SERVICES.items():
        add_command(name, _get_doc_summary(service), _run_service).add_argument(
            "config", help="a TOML file"
        )
    subparsers.choices["page"].add_argument(
        "--pair", dest="pairs", action="append", help="a currency pair; may be repeated"
    )

    show_parser = add_command(
        "show", "Show one view of the configured audit table.", _show_view
    )
    show_parser.add_argument("view", choices=["tiles", *VIEWS])
    show_parser.add_argument("config", help="a TOML file")
    show_parser.add_argument(
        "--pair", default=ALL_PAIRS_CHOICE, help="only this currency pair"
    )

    add_command("jobs", "List the jobs.", _list_jobs)
    job_parser = add_command(
        "job", "Run one job on the tables of a data folder.", _run_job
    )
    job_parser.add_argument("name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output-dir", help="where the job keeps its own tables and checkpoints"
    )
    job_parser.add_argument(
        "--config", help="a TOML file, for a job that uses the audit database"
    )
    for subparser in (show_parser, job_parser):
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )

    obsolete_parser = add_command(
        "obsolete", "List the superseded folders of earlier runs.", _list_obsolete
    )
    obsolete_parser.add_argument("folder", help="an audit, report, model or job folder")
    return parser


def _run_service(chosen: argparse.Namespace, settings: Settings) -> None:
    settings = replace(settings, pairs=chosen.pairs or settings.pairs)
    SERVICES[chosen.command](_get_spark_session(chosen, settings), settings)


def _show_view(chosen: argparse.Namespace, settings: Settings) -> None:
    if chosen.view == "lost_ranges" and chosen.pair != ALL_PAIRS_CHOICE:
        raise ConfigError("lost messages have no known pair")
    audit_df = settings.require("audit").read_with_origin(
        _get_spark_session(chosen, settings)
    )
    if chosen.view == "tiles":
        _save_or_show(figures.tiles(audit_df, chosen.pair), chosen)
    else:
        _save_or_show(
            VIEWS[chosen.view](figures.filter_by_pair(audit_df, chosen.pair)), chosen
        )


def _list_jobs(chosen: argparse.Namespace, settings: Settings) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{_get_doc_summary(job)}")


def _run_job(chosen: argparse.Namespace, settings: Settings) -> None:
    job = discover_jobs().get(chosen.name)
    if job is None:
        raise ConfigError(f"there is no job '{chosen.name}'; see 'remitscope jobs'")
    job_kwargs = {}
    if chosen.output_dir:
        job_kwargs["output_dir"] = chosen.output_dir
    if chosen.config:
        job_kwargs["settings"] = settings
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ConfigError(
            f"{chosen.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    _save_or_show(
        job(_get_spark_session(chosen, settings), chosen.data_dir, **job_kwargs), chosen
    )


def _list_obsolete(chosen: argparse.Namespace, settings: Settings) -> None:
    for path in obsolete_folders(_get_spark_session(chosen, settings), chosen.folder):
        print(path)


def _save_or_show(df: DataFrame, chosen: argparse.Namespace) -> None:
    if chosen.save:
        df.write.parquet(chosen.save)
    else:
        df.show()


def _get_spark_session(chosen: argparse.Namespace, settings: Settings) -> SparkSession:
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"remitscope {chosen.command}")
        .config("spark.ui.enabled", chosen.ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .config(map=settings.session_options())
        .getOrCreate()
    )


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
