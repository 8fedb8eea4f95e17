import re
from datetime import datetime

import pytest

from tallycast.operators import cleaning, columns, customers
from tallycast.plans import ledger
from tallycast.workspace import create_small_df
from tests.support import (
    open_tables,
    get_executed_plan,
    sql_to_pandas,
    collect_sorted_rows,
    write_table,
)

INVOICE_SCHEMA = "customer string, invoice_ts timestamp_ntz, amount double"


def create_export_df(spark, headers: list[str], *rows: tuple):
    schema = ", ".join(
        ["row_id bigint", *(f"c{i} string" for i in range(len(headers)))]
    )
    rows_with_ids = [(10 * i, *row) for i, row in enumerate(rows)]
    return create_small_df(spark, rows_with_ids, schema).toDF("row_id", *headers)


def test_export_requires_only_date_and_fuzzy_matched_total_columns(spark):
    headers = [" Posted ", "document total (net.)", "Document total gross"]
    rows = [
        ("2024-01-05", "10", "12"),
        ("soon", "20", "24"),
        ("01/07/2024", "abc", "36"),
    ]
    cleaned_df = cleaning.clean(
        cleaning.standardise_export(create_export_df(spark, headers, *rows), "Posted")
    )
    assert collect_sorted_rows(
        cleaned_df.select("invoice_no", "customer", "amount", "day")
    ) == [
        ("1", "UNKNOWN", 10.0, 5),
        ("3", "UNKNOWN", 0.0, 7),
    ]


def test_exact_total_header_takes_precedence_over_fuzzy_match(spark):
    df = create_export_df(
        spark, ["Date", "Total Document", "Document Total"], ("2024-01-05", "1", "2")
    )
    assert cleaning.standardise_export(df).first().document_total == "2"


def test_export_headers_are_case_sensitive(spark):
    headers = [
        "DATE",
        "Date",
        "document total",
        "Document Total",
        "customer name",
        "Date ",
    ]
    df = create_export_df(spark, headers, ("x", "2024-01-05", "1", "2", "Ada", "y"))
    assert collect_sorted_rows(cleaning.standardise_export(df)) == [
        (0, "1", "2024-01-05", "UNKNOWN", "2")
    ]


@pytest.mark.parametrize(
    ("header", "missing"), [("Date", "Document Total"), ("Document Total", "Date")]
)
def test_missing_column_error_includes_column_name(spark, header, missing):
    with pytest.raises(ValueError, match=rf"Missing required columns \['{missing}'\]"):
        cleaning.standardise_export(create_export_df(spark, [header]))


def test_fills_missing_values_and_classifies_columns_by_type(spark):
    schema = "n bigint, x double, s string, flag boolean, day date"
    df = create_small_df(spark, [(None, float("nan"), "", True, None)], schema)
    assert collect_sorted_rows(columns.fill_missing(df)) == [(0, 0.0, "0", True, None)]
    assert columns.numeric_columns(df) == ["n", "x"]
    assert columns.categorical_columns(df) == ["s", "flag"]


def test_undated_rows_are_quarantined_with_their_raw_values(spark, odd_dir, folder):
    audit = ledger.invoice_cleaning_audit(spark, odd_dir, folder.path).collect()
    quarantine_df = folder.read_table("quarantine")
    assert quarantine_df.count() == sum(branch.n_undated for branch in audit) > 0
    assert quarantine_df.exceptAll(
        spark.read.parquet(f"{odd_dir}/invoices.parquet")
    ).isEmpty()


def test_csv_export_is_idempotent(spark, odd_dir, folder):
    ledger.invoice_csv_export(spark, odd_dir, folder.path)
    rerun_df = ledger.invoice_csv_export(spark, odd_dir, folder.path)
    assert rerun_df.count() == ledger.clean_invoices(spark, odd_dir).count()


def test_ledger_without_valid_dates_has_empty_summary(spark, odd_dir, tmp_path):
    undated = sql_to_pandas(
        open_tables(odd_dir), "SELECT * REPLACE ('soon' AS inv_date) FROM invoices"
    )
    summary_df = ledger.invoice_summary(
        spark, write_table(tmp_path, "invoices", undated)
    )
    assert collect_sorted_rows(summary_df) == [(0, None, None, 0.0)]


def test_last_invoice_exactly_at_cutoff_counts_as_churn(spark):
    rows = [
        ("newest", datetime(2024, 3, 31, 12), 1.0),
        ("at cutoff", datetime(2024, 1, 1, 12), 1.0),
        ("just after", datetime(2024, 1, 1, 12, 0, 1), 0.0),
    ]
    invoices_df = create_small_df(spark, rows, INVOICE_SCHEMA)
    labels_df = customers.rfm_with_churn(
        customers.aggregate_customer_activity(invoices_df)
    )
    assert collect_sorted_rows(labels_df.select("customer", "recency", "churn")) == [
        ("at cutoff", 91, 1),
        ("just after", 90, 0),
        ("newest", 1, 0),
    ]
    assert customers.filter_recent_invoices(invoices_df).count() == 2


def test_recency_can_be_measured_from_a_given_snapshot(spark):
    invoices_df = create_small_df(
        spark, [("a", datetime(2024, 1, 1, 23), 1.0)], INVOICE_SCHEMA
    )
    activity_df = customers.aggregate_customer_activity(invoices_df)
    assert (
        customers.rfm_with_churn(activity_df, snapshot=datetime(2024, 2, 1))
        .first()
        .recency
        == 30
    )


@pytest.mark.parametrize(
    "query", [ledger.clean_invoices, ledger.invoice_cleaning_audit]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_dir, setting, capsys, query
):
    setting("spark.sql.adaptive.enabled", "false")
    query(spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_stable_split_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = get_executed_plan(ledger.invoice_stable_split(spark, small_dir))
    assert "ReadSchema: struct<row_id:bigint,inv_date:string>" in plan
    assert "Exchange" not in plan
