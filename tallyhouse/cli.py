"""Command-line interface. Exits with 0 on success, 1 if a job fails and 2 for invalid arguments."""

import logging
import sys
from argparse import ArgumentParser, FileType, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES, parse_query_arguments
from tallyhouse.errors import TallyhouseError
from tallyhouse.learning import screening
from tallyhouse.model import DEFAULT_WINDOW, INCOMPLETE_MONTHS, DateWindow
from tallyhouse.operators.cleaning import parse_feeds
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import (
    building,
    correcting,
    deduplicating,
    loading,
    merging,
    publishing,
    sharing,
    storing,
)
from tallyhouse.plans.history import CategoryHistory
from tallyhouse.reports.explorer import run_sql
from tallyhouse.reports.own_charts import household_chart
from tallyhouse.session import create_cluster_session, create_local_session
from tallyhouse.sources.feeds import FEEDS, Feed
from tallyhouse.sources.outputs import Outputs, data_set_folder
from tallyhouse.sources.rule_files import read_rules
from tallyhouse.sources.statements import read_statements
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_with_schema
from tallyhouse.sources.uploads import read_upload_files
from tallyhouse.streaming import jobs

_FEED_OPTIONS = {f"--{feed.name.replace('_', '-')}": feed for feed in FEEDS}

_OPTIONS = {
    **{
        flag: {
            "metavar": "PATH",
            "help": f"file, glob or folder of {feed.source} statements",
        }
        for flag, feed in _FEED_OPTIONS.items()
    },
    "--consolidated": {
        "action": "store_true",
        "help": "files begin with a household_id column",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": DEFAULT_WINDOW.start,
        "help": "first day",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": DEFAULT_WINDOW.end,
        "help": "last day",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid value, before any write",
    },
    "--staged": {
        "action": "store_true",
        "help": "save every step and skip those up to date",
    },
    "--output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "folder of all data sets",
    },
    "--data-set": {
        "default": "main",
        "help": "name that keeps these outputs apart from others",
    },
    "--rules": {
        "required": True,
        "metavar": "FILE",
        "help": "CSV file of pattern,category",
    },
    "--reviews": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet table of hand reviews",
    },
    "--layouts": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet table of bank layouts",
    },
    "--uploads": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet table of whole files",
    },
    "--source": {
        "metavar": "BANK",
        "help": "read --uploads as CSV files of this bank instead",
    },
    "--ledger": {
        "required": True,
        "metavar": "PATH",
        "help": "stored or plain Parquet ledger",
    },
    "--unfinished": {
        "nargs": "*",
        "default": INCOMPLETE_MONTHS,
        "help": "months not to chart",
    },
    "--categories": {
        "nargs": "+",
        "help": "categories to chart, by default the 20 largest",
    },
    "--own-charts": {
        "action": "store_true",
        "help": "also chart each household's own labels",
    },
    "--accounts": {
        "required": True,
        "metavar": "PATH",
        "help": "Parquet table of accounts",
    },
    "--secret-file": {
        "required": True,
        "type": FileType(),
        "help": "holds the aliases' secret",
    },
    "--models": {
        "required": True,
        "metavar": "FOLDER",
        "help": "folder of what was learned",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "use the categories of this UTC time",
    },
    "--data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "input tables, or a data set",
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write all rows to this new folder, as Parquet",
    },
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "give a parameter, such as month, category, n or output",
    },
    "--inbox": {
        "required": True,
        "metavar": "FOLDER",
        "help": "holds a folder per input table",
    },
    "--ingest-rules": {"metavar": "FILE", "help": "rule file for ledger_ingest"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "statement": {
        "help": "Spark SQL over the table transactions, with :NAME parameters"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "household": {"type": int, "help": "a household's id"},
    "table": {"help": "folder of a stored table"},
    "job": {"choices": list(jobs.INPUTS)},
}
_OUTPUT_FLAGS = ("--output", "--data-set")
_WINDOW_FLAGS = ("--start", "--end")
_STATEMENT_FLAGS = (*_FEED_OPTIONS, "--consolidated", *_WINDOW_FLAGS)

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = create_local_session(args.local) if args.local else create_cluster_session()
    try:
        args.run(spark, args)
    except (TallyhouseError, PySparkException) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    except ValueError as error:
        parser.error(str(error))
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Bank statement analytics on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command(
    "build", *_STATEMENT_FLAGS, "--rules", *_OUTPUT_FLAGS, "--strict", "--staged"
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the ledger from statement files: load, combine, categorize and store."""
    settings = building.BuildSettings(
        _get_statement_paths(args),
        args.rules,
        args.output,
        args.data_set,
        _get_date_window(args),
        strict=args.strict,
        consolidated=args.consolidated,
    )
    if args.staged:
        building.StagedBuild(spark, settings).run()
    else:
        building.build_ledger(spark, settings)
    _print_ledger_summary(_outputs(spark, args))


@_register_command("load", *_STATEMENT_FLAGS, *_OUTPUT_FLAGS, "--strict")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load and clean the statement files of each specified feed."""
    for feed, lines in _read_statement_lines(spark, args).items():
        loading.load_feed(
            lines,
            feed,
            _outputs(spark, args),
            _get_date_window(args),
            strict=args.strict,
        )


@_register_command(
    "load-uploads",
    "--uploads",
    "--source",
    "--layouts",
    *_WINDOW_FLAGS,
    *_OUTPUT_FLAGS,
    "--strict",
)
def _load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load and clean uploaded statement files from any bank with a configured layout."""
    if args.source:
        uploads = read_upload_files(spark, args.uploads, args.source)
    else:
        uploads = read_with_schema(spark, args.uploads, "uploads")
    layouts = read_with_schema(spark, args.layouts, "feed_layouts")
    loading.load_uploads(
        uploads,
        layouts,
        _outputs(spark, args),
        _get_date_window(args),
        strict=args.strict,
    )


@_register_command("land", *_FEED_OPTIONS, "--rules", *_OUTPUT_FLAGS)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw statement files and rules into tables so that audits can run on the data set."""
    paths = _get_statement_paths(args)
    outputs = _outputs(spark, args)
    files = union_all(
        read_upload_files(spark, path, feed.source) for feed, path in paths.items()
    )
    loading.land_statements(files, outputs)
    outputs.table("category_rules").replace(read_rules(spark, args.rules))


@_register_command("combine", *_OUTPUT_FLAGS)
def _combine(spark: SparkSession, args: Namespace) -> None:
    """Combine all loaded feeds into one set of transactions."""
    loading.combine_feeds(_outputs(spark, args))


@_register_command("categorize", "--rules", *_OUTPUT_FLAGS)
def _categorize(spark: SparkSession, args: Namespace) -> None:
    """Apply category rules to the combined transactions."""
    loading.categorize_combined(_outputs(spark, args), args.rules)


@_register_command("store", *_OUTPUT_FLAGS)
def _store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the ledger with the categorized transactions."""
    outputs = _outputs(spark, args)
    storing.store_ledger(outputs.categorized().read(), outputs)
    _print_ledger_summary(outputs)


@_register_command("import", "--ledger", *_OUTPUT_FLAGS)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the ledger with a copy of another ledger, preserving the imported ids."""
    storing.import_ledger(
        read_with_schema(spark, args.ledger, "ledger"), _outputs(spark, args)
    )


@_register_command("merge", *_STATEMENT_FLAGS, "--rules", *_OUTPUT_FLAGS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new statements into the ledger, inserting only transactions not already present."""
    parsed_lines = parse_feeds(_read_statement_lines(spark, args))
    rules = read_rules(spark, args.rules)
    merging.merge_statements(
        parsed_lines, rules, _outputs(spark, args), _get_date_window(args)
    )


@_register_command("restate", *_STATEMENT_FLAGS, "--rules", *_OUTPUT_FLAGS)
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the ledger periods covered by new statements."""
    parsed_lines = parse_feeds(_read_statement_lines(spark, args))
    rules = read_rules(spark, args.rules)
    merging.restate_periods(
        parsed_lines, rules, _outputs(spark, args), _get_date_window(args)
    ).show()


@_register_command("apply-reviews", "--reviews", *_OUTPUT_FLAGS)
def _apply_reviews(spark: SparkSession, args: Namespace) -> None:
    """Apply category corrections from manual reviews to the ledger."""
    reviews = read_with_schema(spark, args.reviews, "category_reviews")
    correcting.apply_reviews(reviews, _outputs(spark, args)).show()


@_register_command("recategorize", "--rules", "--reviews", *_OUTPUT_FLAGS)
def _recategorize(spark: SparkSession, args: Namespace) -> None:
    """Apply updated rules to unreviewed ledger rows."""
    reviews = read_with_schema(spark, args.reviews, "category_reviews")
    correcting.recategorize(
        read_rules(spark, args.rules), reviews, _outputs(spark, args)
    ).show()


@_register_command("history", "--reviews", *_OUTPUT_FLAGS)
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Add new transactions and reviews to the history of categories; run before apply-reviews."""
    outputs = _outputs(spark, args)
    history = CategoryHistory(outputs)
    history.add_transactions(outputs.ledger().read())
    history.add_reviews(read_with_schema(spark, args.reviews, "category_reviews"))


@_register_command("remove-duplicates", "--reviews", *_OUTPUT_FLAGS)
def _remove_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the ledger and reassign reviews from duplicates to the original transactions."""
    outputs = _outputs(spark, args)
    deduplicating.save_new_reviews(
        read_with_schema(spark, args.reviews, "category_reviews"), outputs
    )
    deduplicating.remove_duplicates(outputs)


@_register_command("learn", "--reviews", "--models", *_OUTPUT_FLAGS)
def _train_models(spark: SparkSession, args: Namespace) -> None:
    """Train screening models for categories and typical purchase amounts on the full ledger."""
    ledger = _outputs(spark, args).ledger().read()
    reviews = read_with_schema(spark, args.reviews, "category_reviews")
    screening.save_models(ledger, reviews, ledger, Outputs(spark, args.models))


@_register_command(
    "screen", *_STATEMENT_FLAGS, "--rules", "--models", *_OUTPUT_FLAGS, "--rows"
)
def _screen(spark: SparkSession, args: Namespace) -> None:
    """Queue uncategorised and unusually large transactions from new statements for review."""
    parsed_lines = parse_feeds(_read_statement_lines(spark, args))
    rules = read_rules(spark, args.rules)
    models = Outputs(spark, args.models)
    outputs = _outputs(spark, args)
    screening.screen_statements(
        parsed_lines, rules, models, outputs, _get_date_window(args)
    ).show(args.rows)


@_register_command("analyze", *_OUTPUT_FLAGS, "--rows")
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Save the ledger analysis report and print its first rows."""
    outputs = _outputs(spark, args)
    report = publishing.publish_analysis(outputs.ledger().path, outputs)
    report.orderBy("household_id", "section", "position").show(args.rows, truncate=40)


@_register_command(
    "dashboard", *_OUTPUT_FLAGS, "--unfinished", "--categories", "--own-charts"
)
def _publish_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables."""
    outputs = _outputs(spark, args)
    publishing.refresh_dashboard(
        outputs.ledger().path,
        outputs,
        args.unfinished,
        args.categories,
        args.own_charts,
    )


@_register_command("chart", "household", *_OUTPUT_FLAGS, "--rows")
def _chart(spark: SparkSession, args: Namespace) -> None:
    """Print a household's published spending table, with a column for each of its labels."""
    cells = publishing.read_custom_charts(_outputs(spark, args))
    household_chart(cells, args.household).show(args.rows, truncate=False)


@_register_command("share", "--accounts", "--secret-file", *_OUTPUT_FLAGS)
def _share(spark: SparkSession, args: Namespace) -> None:
    """Publish a pseudonymised copy of the ledger with masked numbers and print its folder."""
    outputs = _outputs(spark, args)
    accounts = read_with_schema(spark, args.accounts, "accounts")
    with args.secret_file as file:
        sharing.share_ledger(
            outputs.ledger().path, accounts, file.read().strip(), outputs
        )
    print(*outputs.table(sharing.SHARED_LEDGER).folders())


@_register_command("export", *_OUTPUT_FLAGS)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the ledger as CSV and print the output folder."""
    outputs = _outputs(spark, args)
    print(
        *storing.export_ledger(
            outputs.ledger().read(), outputs.path("export")
        ).folders()
    )


@_register_command(
    "sql", "statement", "--set", "--as-of", *_OUTPUT_FLAGS, "--rows", "--save"
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only SQL statement on the ledger."""
    outputs = _outputs(spark, args)
    ledger = outputs.ledger().read()
    if args.as_of:
        ledger = CategoryHistory(outputs).ledger_as_of(ledger, args.as_of)
    _save_or_show(run_sql(ledger, args.statement, dict(args.set)), args)


@_register_command("query", "name", "--data", "--set", "--rows", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, audit or trial job on a folder of input tables."""
    _save_or_show(
        QUERIES[args.name](
            spark, args.data, **parse_query_arguments(args.name, args.set)
        ),
        args,
    )


@_register_command(
    "stream",
    "job",
    "--inbox",
    "--ingest-rules",
    "--interval",
    *_WINDOW_FLAGS,
    *_OUTPUT_FLAGS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived since the job last ran."""
    rules = read_rules(spark, args.ingest_rules) if args.ingest_rules else None
    options = {
        "rules": rules,
        "window": _get_date_window(args),
        "interval": args.interval,
    }
    jobs.start_job(
        args.job, args.inbox, _outputs(spark, args), **options
    ).awaitTermination()


@_register_command("compact", "table")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table's monthly partitions that have appended data, to speed up reads."""
    StoredTable(spark, args.table).require().compact(max_folders=1)


@_register_command("unused", "table")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List a stored table's unreferenced folders; run only when no writes are in progress."""
    for folder in StoredTable(spark, args.table).require().unused_folders():
        print(folder)


def _outputs(spark: SparkSession, args: Namespace) -> Outputs:
    return Outputs(spark, data_set_folder(args.output, args.data_set))


def _get_date_window(args: Namespace) -> DateWindow:
    return DateWindow(args.start, args.end)


def _get_statement_paths(args: Namespace) -> dict[Feed, str]:
    paths = {
        feed: getattr(args, feed.name) for feed in FEEDS if getattr(args, feed.name)
    }
    if not paths:
        raise ValueError(f"give at least one of {', '.join(_FEED_OPTIONS)}")
    return paths


def _read_statement_lines(
    spark: SparkSession, args: Namespace
) -> dict[Feed, DataFrame]:
    return {
        feed: read_statements(spark, feed, path, consolidated=args.consolidated)
        for feed, path in _get_statement_paths(args).items()
    }


def _print_ledger_summary(outputs: Outputs) -> None:
    outputs.table(storing.LEDGER_SUMMARY).read().orderBy("net_total").show(
        100, truncate=False
    )


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)
