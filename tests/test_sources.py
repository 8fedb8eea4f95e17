import csv
import io
import random
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallycast.plans import export_files
from tallycast.plans.ledger_sql import CLEAN_INVOICES
from tallycast.sources import delimited
from tallycast.sources.stored import BatchTable, KeyedTable
from tallycast.sources.tables import read_table
from tallycast.workspace import create_small_df
from tests.drop_folder import (
    FILES,
    HIDDEN_FILES,
    EXPECTED_HIDDEN_LOADED_ROWS,
    EXPECTED_HIDDEN_REJECTED_FILES,
    EXPECTED_LOADED_ROWS,
    EXPECTED_REJECTED_FILES,
    write_files,
)
from tests.support import collect_sorted_rows, write_table


@pytest.fixture
def files_table(tmp_path) -> str:
    columns = {"file_name": list(FILES), "file_bytes": list(FILES.values())}
    return write_table(tmp_path, "invoice_files", columns)


def test_validates_header_of_each_file_independently(spark, files_table):
    unreadable = ("unreadable", None, None, None, None)
    assert collect_sorted_rows(
        export_files.invoice_files_check(spark, files_table)
    ) == [
        ("bare.txt", "csv", "ok", "Total of Document", 2, False, False),
        ("book.XLSX", "xlsx", "ok", "Document Total", 3, True, True),
        ("cut short.xlsx", "xlsx", *unreadable),
        ("header only.csv", "csv", "empty", "Document Total", 0, False, False),
        ("latin.csv", "csv", *unreadable),
        ("no date.csv", "csv", "no_date", "Document Total", 1, False, False),
        ("no total.csv", "csv", "no_total", None, 1, False, False),
        ("nothing.csv", "csv", *unreadable),
        ("quoted 100%.csv", "csv", "ok", "Document Total", 2, True, True),
    ]


def test_infers_column_types_from_all_rows_in_file(spark, files_table):
    rows = collect_sorted_rows(
        export_files.invoice_csv_column_types(spark, files_table)
    )
    types = {
        (file_name, header): type_info for file_name, _, header, *type_info in rows
    }
    assert types["bare.txt", "Total of Document"] == ["bigint", 2, 2]
    assert types["bare.txt", "Date"] == ["string", 2, 2]
    assert types["bare.txt", "Paid"] == ["boolean", 2, 2]
    assert types["bare.txt", "Note"] == ["double", 2, 0]
    assert types["quoted 100%.csv", "INV No"] == ["double", 2, 1]
    assert types["header only.csv", "Date"] == ["string", 0, 0]
    assert len(types) == 4 + 5 + 3 * 2


def test_ingest_reports_rejected_files_and_is_idempotent(spark, tmp_path, folder):
    path = write_files(tmp_path / "drop", FILES)
    export_files.run_file_ingest(spark, path, folder.path)
    assert (
        collect_sorted_rows(export_files.run_file_ingest(spark, path, folder.path))
        == EXPECTED_LOADED_ROWS
    )
    assert (
        collect_sorted_rows(folder.read_table("rejected_files"))
        == EXPECTED_REJECTED_FILES
    )


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "first\r\nline",
        "tab\tbed",
        '"open',
        'back\\slash\\"',
        "a\rb\nc",
        " padded ",
        "",
        None,
    ]
    schema = "id int, text string"
    path = str(tmp_path / "texts")
    df = create_small_df(
        spark, enumerate(texts + ["#no comment", "nul\0"]), schema
    ).coalesce(1)
    delimited.csv_writer(df, sep="\t", header=False).save(path)
    assert collect_sorted_rows(
        delimited.read_tsv(spark, path, schema)
    ) == collect_sorted_rows(df)


def test_csv_schema_is_inferred_or_matched_by_normalized_column_name(spark, tmp_path):
    content = b"\xef\xbb\xbfEmployeeID,Note,YearsAtCompany\r\n7,a,1.5\r\n8,b,2\r\n"
    path = write_files(tmp_path / "staff", {"staff.csv": content})
    assert [dtype for _, dtype in delimited.read_csv(spark, path).dtypes] == [
        "int",
        "string",
        "double",
    ]
    typed_df = delimited.read_csv_columns(
        spark, path, "years_at_company double, employee_id bigint"
    )
    assert collect_sorted_rows(typed_df) == [(1.5, 7), (2, 8)]
    with pytest.raises(ValueError, match="'years_at_company': '1.5'"):
        delimited.read_csv_columns(spark, path, "years_at_company bigint")
    ages_path = write_files(
        tmp_path / "ages", {"ages.csv": b"id,age\n1,34.0\n2,\n3,100\n"}
    )
    assert collect_sorted_rows(
        delimited.read_csv_columns(spark, ages_path, "age bigint")
    ) == [(None,), (34,), (100,)]
    with pytest.raises(ValueError, match="salary"):
        delimited.read_csv_columns(spark, path, "salary bigint")


def test_rejects_path_traversal_in_result_name(folder):
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="cannot name a result"):
            folder.path_of(name)


def test_write_does_not_overwrite_user_files(spark, folder):
    user_file = Path(folder.path, "invoices", "mine.txt")
    user_file.parent.mkdir(parents=True)
    user_file.write_text("keep me")
    with pytest.raises(ValueError, match="will not be replaced"):
        folder.write_csv("invoices", spark.range(1))
    assert user_file.read_text() == "keep me"


@pytest.mark.parametrize("block_bytes", [173, 10**6])
def test_read_csv_returns_same_rows_regardless_of_partition_size(
    spark, tmp_path, setting, block_bytes
):
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    cells = [
        '5" pipe',
        '"one\ntwo"',
        '"a ""b"", c"',
        '"\r\n\n,""\n"',
        "plain",
        '"' + "long\n" * 80 + '"',
    ]
    rng, files, expected = random.Random(0), {}, []
    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n\r\n")):
        lines = [
            ",".join(rng.choices(cells, [9, 9, 9, 9, 9, 1], k=3)) for _ in range(40)
        ]
        files[name] = line_ending.join(["x,y,z", *lines]).encode()
        expected += csv.reader(lines)
    df = delimited.read_csv(
        spark, write_files(tmp_path / "csv", files), infer_types=False, row_id="no"
    )
    assert collect_sorted_rows(df.select("no", *"xyz")) == [
        (row_id, *row) for row_id, row in enumerate(expected)
    ]


def test_unclosed_quote_raises_unless_quoting_is_disabled(spark, tmp_path):
    path = write_files(
        tmp_path / "raw",
        {"messages.tsv": b'ham\t"so it begins\nspam\twin\r\nham\tbye\n'},
    )
    with pytest.raises(ValueError, match="Record 1 of .* never closed"):
        delimited.read_tsv(spark, path, "label string, text string")
    df = delimited.read_tsv(
        spark, path, "label string, text string", quoted=False, row_id="no"
    )
    assert collect_sorted_rows(df.select("no", "text")) == list(
        enumerate(['"so it begins', "win", "bye"])
    )


def test_hidden_files_are_loaded_or_rejected(spark, tmp_path, folder):
    path = write_files(tmp_path / "drop me", HIDDEN_FILES)
    assert (
        collect_sorted_rows(export_files.run_file_ingest(spark, path, folder.path))
        == EXPECTED_HIDDEN_LOADED_ROWS
    )
    assert (
        collect_sorted_rows(folder.read_table("rejected_files"))
        == EXPECTED_HIDDEN_REJECTED_FILES
    )


def test_ingest_parses_day_first_dates_and_counts_dropped_rows(spark, tmp_path, folder):
    path = write_files(
        tmp_path / "drop",
        {"a.csv": b"Date,Document Total\n31/12/2023,1\n02/01/2024,2\nsoon,3"},
    )
    loaded_df = export_files.run_file_ingest(
        spark, path, folder.path, date_layouts=["dd/MM/yyyy"]
    )
    assert collect_sorted_rows(loaded_df.select("invoice_ts")) == [
        (datetime(2023, 12, 31),),
        (datetime(2024, 1, 2),),
    ]
    assert collect_sorted_rows(
        folder.read_table("cleaning_audit").select("n_kept", "n_undated")
    ) == [(2, 1)]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table", "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(1), 0)
    table.append(spark.range(1), 0)
    spark.range(50, 60).write.parquet(str(Path(table.path, "batch=1/attempt=stopped")))
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(1, 2), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(
        spark, tmp_path / "table", schema, ["key"], F.lit(0), compact_every=2
    )
    for batch_no, keys in enumerate(["ab", "b", "c", "bd"]):
        table.upsert(
            create_small_df(spark, [(key, batch_no) for key in keys], schema), batch_no
        )
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 3), ("c", 2), ("d", 3)]
    assert not any("batch=0" in file for file in table.read().inputFiles())


def test_single_key_batch_reads_and_rewrites_one_partition(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path / "table", "id bigint, value int", ["id"], F.col("id") % 5, 2
    )
    for batch_no, ids_df in enumerate(
        [spark.range(50), spark.range(7, 8), spark.range(7, 8)]
    ):
        table.upsert(ids_df.withColumn("value", F.lit(batch_no)), batch_no)
    assert collect_sorted_rows(table.read()) == [
        (key, 2 * (key == 7)) for key in range(50)
    ]
    row_counts_df = (
        spark.read.parquet(table.path)
        .where("batch > 0")
        .groupBy("batch", "part")
        .count()
    )
    assert collect_sorted_rows(row_counts_df) == [(1, 2, 1), (2, 2, 10)]
    assert all(
        "/part=2/" in file for file in table.read_keys(spark.range(7, 8)).inputFiles()
    )


def test_active_writer_does_not_list_commit_history(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    with patch.object(
        table, "_commits", side_effect=AssertionError("All commits were listed.")
    ):
        table.upsert(spark.range(1, 2), table.next_batch_no())
        assert collect_sorted_rows(table.read_keys(spark.range(5))) == [(0,), (1,)]


def test_alternating_writers_see_each_others_commits(spark, tmp_path):
    writers = [
        KeyedTable(spark, tmp_path / "table", "id bigint", ["id"]) for _ in range(2)
    ]
    for batch_no, writer in enumerate(writers * 2):
        assert writer.next_batch_no() == batch_no
        writer.upsert(spark.range(batch_no, batch_no + 1), batch_no)
    writers[0].upsert(spark.range(50, 60), 3)
    assert collect_sorted_rows(writers[0].read()) == [(0,), (1,), (2,), (3,)]


def test_crash_before_commit_causes_no_data_loss(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table", "id bigint")
    table.append(spark.range(1), 0)
    (attempt_dir,) = Path(table.path).glob("batch=0/attempt=*")
    (attempt_dir / "_followed").touch()
    table.append(spark.range(1, 2), table.next_batch_no())
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
