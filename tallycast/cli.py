"""Command-line interface: ``python -m tallycast <job> --input <path> --output <folder>``."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycast.functions.coercion import DATE_FORMATS
from tallycast.models.tabular import TabularClassifier
from tallycast.models.trees import TreeLimits
from tallycast.operators import splits
from tallycast.operators.cleaning import DATE_HEADER, clean
from tallycast.operators.customers import CHURN_WINDOW_DAYS
from tallycast.operators.forecasting import HORIZON_MONTHS
from tallycast.plans import prices, students
from tallycast.plans.classification import run_tree_classification
from tallycast.plans.comparison import run_classifier_comparison
from tallycast.plans.customers import N_SEGMENTS
from tallycast.plans.employees import run_attrition_model
from tallycast.plans.export_files import run_file_ingest
from tallycast.plans.invoice_analytics import read_exports, run_invoice_analytics
from tallycast.plans.invoice_value import FOREST_TREES, run_value_scoring
from tallycast.plans.regression import run_boosted_regression
from tallycast.plans.spam import run_spam_filter
from tallycast.session import get_session
from tallycast.sources.delimited import read_csv, with_row_id
from tallycast.sources.folders import Folder
from tallycast.streaming.invoices import (
    AnomalyScoring,
    CustomerChurn,
    FileIngest,
    InvoiceJob,
    MonthlyRevenue,
)
from tallycast.streaming.job import StreamJob
from tallycast.streaming.messages import SpamScoring
from tallycast.streaming.prices import PriceWindows

Job = Callable[[SparkSession, Namespace], DataFrame]

STREAMS = {
    "files": FileIngest,
    "revenue": MonthlyRevenue,
    "churn": CustomerChurn,
    "prices": PriceWindows,
    "spam": SpamScoring,
}
_PREVIEW_ROWS = 10


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)
    try:
        result_df = options.job(get_session(), options)
    except ValueError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    result_df.show(_PREVIEW_ROWS)


def _run_invoices(spark: SparkSession, options: Namespace) -> DataFrame:
    """Revenue forecast, segments, churn, anomalies and value models from invoice exports."""
    return run_invoice_analytics(
        spark,
        options.input,
        options.output,
        date_header=options.date_column,
        forecast_months=options.forecast_months,
        n_segments=options.segments,
        churn_days=options.churn_days,
        forest_trees=options.forest_trees,
        mixed_headers=options.mixed_headers,
        date_layouts=options.date_layouts,
        limits=TreeLimits(options.bins, options.tree_depth, options.forest_depth),
    )


def _run_value(spark: SparkSession, options: Namespace) -> DataFrame:
    """Value new invoice exports with the models that an earlier invoices job saved."""
    invoices_df = clean(
        read_exports(spark, options.input, options.date_column), options.date_layouts
    )
    return run_value_scoring(options.model, invoices_df, options.output)


def _run_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a folder of CSV and workbook exports into one clean invoice table."""
    return run_file_ingest(
        spark, options.input, options.output, options.date_column, options.date_layouts
    )


def _run_classify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune, test and save a decision tree for one column of any table."""
    df = _read_parquet(spark, options.input, options.id_column)
    return run_tree_classification(
        df, tune=not options.no_tuning, **_study_settings(options)
    )


def _run_compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Test a tuned tree against a boosted classifier for a 0/1 column, and save the better."""
    return run_classifier_comparison(
        _read_parquet(spark, options.input, options.id_column),
        **_study_settings(options),
    )


def _study_settings(options: Namespace) -> dict:
    settings = {
        name: getattr(options, name)
        for name in ("target", "id_column", "test_share", "seed")
    }
    return settings | {
        "output_dir": options.output,
        "limits": TreeLimits(options.bins, options.tree_depth),
    }


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict the rows of a table with a model that classify saved."""
    model = TabularClassifier.load(Folder.at(spark, options.model))
    predictions_df = model.with_prediction(_read_parquet(spark, options.input))
    return Folder.at(spark, options.output).write_table("predictions", predictions_df)


def _run_regress(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile a numeric table, and fit and explain a boosted regression of one column."""
    df = _read_parquet(spark, options.input, options.id_column)
    return run_boosted_regression(df, options.target, options.id_column, options.output)


def _run_prices(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast each share's next ten days from downloaded prices."""
    raw_prices_df = _read_parquet(spark, options.input)
    forecast_args = (
        options.symbols,
        options.start,
        options.end,
        options.forest_depth,
        options.bins,
    )
    return prices.run_price_forecast(raw_prices_df, options.output, *forecast_args)


def _run_spam(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a spam filter from headerless tab-separated messages."""
    return run_spam_filter(
        spark, options.input, options.output, options.columns, not options.unquoted
    )


def _run_attrition(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict from a staff CSV which employees leave."""
    return run_attrition_model(spark, options.input, options.output)


def _run_students(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit the chance of passing an exam from a student CSV."""
    return students.run_pass_model(spark, options.input, options.output, options.label)


def _run_watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep a stored table current from files that arrive in a folder."""
    job_cls = STREAMS[options.stream]
    settings = (
        {"date_layouts": options.date_layouts}
        if issubclass(job_cls, InvoiceJob)
        else {}
    )
    return _run_streaming_job(
        job_cls(Folder.at(spark, options.output), **settings), options
    )


def _run_screen(spark: SparkSession, options: Namespace) -> DataFrame:
    """Flag unusual invoices as they arrive, with a detector fitted on earlier ones."""
    job = AnomalyScoring(
        Folder.at(spark, options.output), options.history_end, options.date_layouts
    )
    if options.fit_on and not job.fit(_read_parquet(spark, options.fit_on)):
        raise ValueError(
            f"There are no invoices before {options.history_end} in {options.fit_on}."
        )
    return _run_streaming_job(job, options)


def _run_streaming_job(job: StreamJob, options: Namespace) -> DataFrame:
    job.start(options.input, options.interval).awaitTermination()
    return job.result()


def _read_parquet(
    spark: SparkSession, path: str, id_column: str | None = None
) -> DataFrame:
    if not path.rstrip("/").lower().endswith(".parquet"):
        return read_csv(spark, path, row_id=id_column)
    return (
        with_row_id(spark.read.parquet(path), id_column)
        if id_column
        else spark.read.parquet(path)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallycast", description="Predictive analytics on business tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)

    def add_command(name: str, job: Job) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="file or folder to read")
        subparser.add_argument(
            "--output", required=True, help="folder for results and models"
        )
        return subparser.add_argument

    add_arg = add_invoices_arg = add_command("invoices", _run_invoices)
    add_arg(
        "--forecast-months", type=int, default=HORIZON_MONTHS, help="months to forecast"
    )
    add_arg(
        "--segments", type=int, default=N_SEGMENTS, help="number of customer segments"
    )
    add_arg(
        "--churn-days",
        type=int,
        default=CHURN_WINDOW_DAYS,
        help="idle days that mean churn",
    )
    add_arg(
        "--forest-trees",
        type=int,
        default=FOREST_TREES,
        help="trees in the value forest",
    )
    add_arg(
        "--mixed-headers",
        action="store_true",
        help="the CSV files differ in their headers",
    )
    add_arg(
        "--forest-depth",
        type=int,
        default=TreeLimits.forest_depth,
        help="cap on the forest's depth",
    )

    add_ingest_arg = add_command("ingest", _run_ingest)
    add_value_arg = add_command("value", _run_value)
    add_value_arg("--model", required=True, help="the output folder of an invoices job")
    for add_arg in (add_invoices_arg, add_ingest_arg, add_value_arg):
        add_arg("--date-column", default=DATE_HEADER, help="header of the invoice date")

    add_classify_arg = add_command("classify", _run_classify)
    add_compare_arg = add_command("compare", _run_compare)
    for add_arg in (
        add_classify_arg,
        add_compare_arg,
        add_command("regress", _run_regress),
    ):
        add_arg("--target", required=True, help="column to predict")
        add_arg(
            "--id-column",
            default="row_id",
            help="unique id; rows are numbered if it is absent",
        )
    for add_arg in (add_classify_arg, add_compare_arg):
        add_arg(
            "--test-share",
            type=float,
            default=splits.TEST_FRACTION,
            help="share of rows held out",
        )
        add_arg(
            "--seed",
            type=int,
            default=splits.SEED,
            help="decides which rows are held out",
        )
    for add_arg in (add_classify_arg, add_compare_arg, add_invoices_arg):
        add_arg(
            "--tree-depth",
            type=int,
            default=TreeLimits.tree_depth,
            help="cap on an unlimited tree's depth",
        )
    add_classify_arg(
        "--no-tuning", action="store_true", help="fit the default settings only"
    )

    add_arg = add_command("score", _score)
    add_arg(
        "--model", required=True, help="the folder 'model' in the output of classify"
    )

    add_arg = add_prices_arg = add_command("prices", _run_prices)
    add_arg("--symbols", nargs="+", help="shares to forecast instead of all")
    add_arg("--start", type=date.fromisoformat, default=prices.START, help="first day")
    add_arg(
        "--end",
        type=date.fromisoformat,
        default=date.today(),
        help="day after the last",
    )
    add_arg(
        "--forest-depth",
        type=int,
        default=prices.FOREST_DEPTH,
        help="depth of the forest's trees",
    )
    for add_arg in (
        add_invoices_arg,
        add_classify_arg,
        add_compare_arg,
        add_prices_arg,
    ):
        add_arg(
            "--bins",
            type=int,
            default=TreeLimits.n_bins,
            help="quantiles that thresholds are chosen from",
        )

    add_arg = add_command("spam", _run_spam)
    add_arg(
        "--columns",
        default="spam_label string, message string",
        help="the files' columns",
    )
    add_arg(
        "--unquoted",
        action="store_true",
        help="every line is a message and quotes mean nothing",
    )

    add_command("attrition", _run_attrition)

    add_arg = add_command("students", _run_students)
    add_arg(
        "--label", default=students.PASSED, help="the 0/1 column that tells who passed"
    )

    add_watch_arg = add_command("watch", _run_watch)
    add_screen_arg = add_command("screen", _run_screen)
    add_watch_arg("stream", choices=STREAMS, help="which table to keep")
    add_screen_arg(
        "--history-end",
        type=date.fromisoformat,
        required=True,
        help="first day that is new",
    )
    add_screen_arg(
        "--fit-on",
        help="raw invoice table to fit the detector on, in place of the saved one",
    )
    for add_arg in (add_watch_arg, add_screen_arg):
        add_arg(
            "--interval",
            help="keep looking, such as every '5 minutes'; else stop when done",
        )
    for add_arg in (
        add_invoices_arg,
        add_ingest_arg,
        add_value_arg,
        add_watch_arg,
        add_screen_arg,
    ):
        add_arg(
            "--date-layouts",
            nargs="+",
            default=DATE_FORMATS,
            help="how invoice dates are written",
        )
    return parser
