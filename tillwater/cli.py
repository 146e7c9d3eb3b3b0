"""Run a sales or water job. Exit status: 0 on success, 1 if the job failed, 2 on a usage error."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwater.catalog import get_named_queries
from tillwater.functions.risk import DEFAULT_RISK_RULE, RiskRule
from tillwater.plans.sales.history import (
    TARGET_FILE_BYTES,
    DailyTotals,
    PurchaseHistory,
)
from tillwater.plans.sales.totals import run_sales_report, run_strict_totals
from tillwater.plans.water.editions import run_edition_changes
from tillwater.plans.water.report import run_readback, run_water_report
from tillwater.plans.water.revisions import RevisedPanel
from tillwater.reporting import show_preview, print_metric
from tillwater.session import build_session
from tillwater.sources.archive import archive_files
from tillwater.sources.delimited import read_new_files, stream_lines
from tillwater.sources.filesystem import Folder
from tillwater.sources.sinks import (
    require_disjoint_paths,
    require_output_available,
    materialize_parquet,
)
from tillwater.sources.tables import (
    read_parquet_with_schema,
    stream_parquet_with_schema,
)
from tillwater.streaming.distinct_purchases import run_distinct_purchases
from tillwater.streaming.hourly_sales import run_hourly_sales
from tillwater.streaming.risk_alerts import run_risk_alerts
from tillwater.streaming.sales_totals import run_sales_totals
from tillwater.streaming.trading_sessions import run_trading_sessions
from tillwater.streaming.yearly_figures import run_yearly_figures

Command = Callable[[SparkSession, Namespace], None]


def _batch_number(text: str) -> int:
    if not text.isdecimal():
        raise ArgumentTypeError("must be a whole number from 0")
    return int(text)


def _build_risk_rule(args: Namespace) -> RiskRule:
    return RiskRule(args.depletion_above, args.agri_above, args.rainfall_below)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_parquet_with_schema(
        spark, args.input, table_name, args.files_per_batch
    )


def sales_total(spark: SparkSession, args: Namespace) -> None:
    """Sum raw purchases by category, dropping malformed lines; write key-value text."""
    ranked_df = run_strict_totals(spark, args.input, args.output, args.replace)
    show_preview(f"Stored in {args.output}", ranked_df.orderBy("sales_rank"), args.rows)


def sales_report(spark: SparkSession, args: Namespace) -> None:
    """Sum raw purchases by category, tolerating malformed lines; write ranked CSV."""
    run_sales_report(spark, args.input, args.output)


def water_report(spark: SparkSession, args: Namespace) -> None:
    """Report top consumers, yearly trends and at-risk records from water-use CSV files."""
    run_water_report(spark, args.input, args.output, _build_risk_rule(args))


def water_readback(spark: SparkSession, args: Namespace) -> None:
    """Show a stored water report and count its risk records by country and by year."""
    run_readback(spark, args.input)


def edition_changes(spark: SparkSession, args: Namespace) -> None:
    """Write the country-years added, removed or updated by new water-use CSV files."""
    changes_df = run_edition_changes(spark, args.input, args.panel, args.output)
    change_counts_df = changes_df.groupBy("change_kind").count().orderBy("change_kind")
    show_preview(f"Stored in {args.output}", change_counts_df, 3)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive raw text files as a table of numbered lines, which the named queries read."""
    archived_df = archive_files(spark, args.input, args.output, args.replace)
    print_metric("Lines archived", archived_df.count())


def append_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new raw purchase files into a stored purchase history."""
    history = PurchaseHistory(spark, args.output)
    if args.start_from:
        history.start_from(
            read_parquet_with_schema(spark, args.start_from, "purchases")
        )
    for lines_df in read_new_files(spark, args.input, history.loaded_files()):
        history.load(lines_df)
    print_metric("Files loaded so far", history.loaded_files().count())


def compact_history(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a stored purchase history and list the superseded folders."""
    if not Folder(spark, args.history).exists("purchases"):
        raise FileNotFoundError(f"There is no purchase history in {args.history}")
    history = PurchaseHistory(spark, args.history)
    print_metric("Months compacted", history.compact(args.target_bytes))
    for path in history.superseded_paths():
        print_metric("Superseded", path)


def daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge one numbered batch of purchases into the stored totals per day and category."""
    DailyTotals(spark, args.output).add(
        args.batch, read_parquet_with_schema(spark, args.input, "purchases")
    )


def revise_panel(spark: SparkSession, args: Namespace) -> None:
    """Merge one numbered batch of revisions into a stored copy of the water panel."""
    panel = RevisedPanel(spark, args.output)
    panel.start_from(read_parquet_with_schema(spark, args.panel, "water_panel"))
    panel.take_delivery(
        args.batch, read_parquet_with_schema(spark, args.input, "water_revisions")
    )


def stream_sales_totals(spark: SparkSession, args: Namespace) -> None:
    """Update the published category totals from new raw purchase files."""
    run_sales_totals(stream_lines(spark, args.input, args.files_per_batch), args.output)


def stream_hourly_sales(spark: SparkSession, args: Namespace) -> None:
    """Update hourly sales from new purchases, quarantining those with out-of-range event times."""
    run_hourly_sales(_read_input_stream(spark, args, "purchases"), args.output)


def stream_distinct_purchases(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate incoming purchases and write those not seen before."""
    run_distinct_purchases(_read_input_stream(spark, args, "purchases"), args.output)


def stream_trading_sessions(spark: SparkSession, args: Namespace) -> None:
    """Update each city's trading sessions from new purchases."""
    run_trading_sessions(_read_input_stream(spark, args, "purchases"), args.output)


def stream_risk_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert for each new revision that meets the risk criteria."""
    panel_df = read_parquet_with_schema(spark, args.panel, "water_panel")
    run_risk_alerts(
        _read_input_stream(spark, args, "water_revisions"),
        panel_df,
        args.output,
        _build_risk_rule(args),
    )


def stream_yearly_figures(spark: SparkSession, args: Namespace) -> None:
    """Apply new revisions and publish the yearly water metrics."""
    panel_df = read_parquet_with_schema(spark, args.panel, "water_panel")
    run_yearly_figures(
        _read_input_stream(spark, args, "water_revisions"), panel_df, args.output
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    if args.output and args.replace:
        require_disjoint_paths(spark, args.tables, args.output)
    elif args.output:
        require_output_available(spark, args.output)
    result_df = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result_df = materialize_parquet(result_df, args.output, args.replace)
    show_preview(args.name, result_df, args.rows)


_THRESHOLDS = {
    f"--{name.replace('_', '-')}": {
        "type": float,
        "default": value,
        "help": "default %(default)s",
    }
    for name, value in asdict(DEFAULT_RISK_RULE).items()
}

_ARGUMENTS = {
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "input": {"help": "file or folder to read"},
    "tables": {"help": "folder that holds each table as <name>.parquet"},
    "panel": {"help": "the water panel before any revision, as Parquet"},
    "history": {"help": "folder of a stored purchase history"},
    "output": {"help": "folder to write"},
    "--output": {"help": "store the result here as Parquet"},
    "--replace": {"action": "store_true", "help": "replace an existing output"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--batch": {
        "type": _batch_number,
        "required": True,
        "help": "rising; a known one is skipped",
    },
    "--start-from": {
        "help": "Parquet table of the purchases that precede the first load"
    },
    "--files-per-batch": {"type": int, "default": 1000, "help": "default %(default)s"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "default %(default)s",
    },
    **_THRESHOLDS,
}

_COMMANDS: dict[Command, Sequence[str]] = {
    sales_total: ["input", "output", "--replace", "--rows"],
    sales_report: ["input", "output"],
    water_report: ["input", "output", *_THRESHOLDS],
    water_readback: ["input"],
    edition_changes: ["input", "panel", "output"],
    archive: ["input", "output", "--replace"],
    append_files: ["input", "output", "--start-from"],
    compact_history: ["history", "--target-bytes"],
    daily_totals: ["input", "output", "--batch"],
    revise_panel: ["input", "panel", "output", "--batch"],
    stream_sales_totals: ["input", "output", "--files-per-batch"],
    stream_hourly_sales: ["input", "output", "--files-per-batch"],
    stream_distinct_purchases: ["input", "output", "--files-per-batch"],
    stream_trading_sessions: ["input", "output", "--files-per-batch"],
    stream_risk_alerts: ["input", "panel", "output", "--files-per-batch", *_THRESHOLDS],
    stream_yearly_figures: ["input", "panel", "output", "--files-per-batch"],
    query: ["name", "tables", "--output", "--replace", "--rows"],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwater", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in get_named_queries().items():
            print_metric(name, query_fn.__doc__)
        return 0
    spark = build_session(f"tillwater {args.command}")
    try:
        if "input" in args and "output" in args:
            require_disjoint_paths(spark, args.input, args.output)
        args.run(spark, args)
    except (
        PySparkException,
        Py4JJavaError,
        OSError,
        RuntimeError,
        ValueError,
    ) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0
