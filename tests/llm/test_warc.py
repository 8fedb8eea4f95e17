import gzip
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallycast.llm import queries, queries_sql, warc
from tallycast.operators.lookup import BROADCAST_SETTING
from tallycast.workspace import materialize, create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, open_tables, write_table

# Synthetic pages. One payload mimics WARC record framing, and one URL attempts header injection.
PAYLOAD_WITH_WARC_HEADERS = (
    "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\r\n\0" * 5 + "\r"
)
PAGES = [
    (7, "http://example.com/b", PAYLOAD_WITH_WARC_HEADERS),
    (3, "http://example.com/a b\r\nWARC-Type: revisit", PAYLOAD_WITH_WARC_HEADERS),
    (9, None, PAYLOAD_WITH_WARC_HEADERS),
    (10, "", None),
    (11, "http://example.com/ü", ""),
    *((page_id, "http://example.com/short", "x" * 99) for page_id in (12, 13)),
    *((page_id, "http://example.com/just", "é" * 50) for page_id in (15, -14)),
    *(
        (
            page_id,
            f"http://example.com/{page_id}",
            generate_text(max(page_id % 30, 10), 99),
        )
        for page_id in range(20, 200)
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def read_gzip_members(file: Path) -> list[bytes]:
    members, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return members


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_archived_pages_query_matches_sql(spark, tmp_path, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    columns = dict(
        zip(("page_id", "url", "html"), zip(*PAGES, strict=True), strict=True)
    )
    input_dir = write_table(tmp_path, "pages", columns)
    assert_matches_sql(
        queries.archived_pages(spark, input_dir),
        open_tables(input_dir),
        queries_sql.ARCHIVED_PAGES,
    )


def test_archives_are_valid_warc_and_payloads_round_trip(spark, tmp_path):
    rows = [
        *PAGES,
        *PAGES[:2],
        (None, "http://example.com/c", PAYLOAD_WITH_WARC_HEADERS),
        (None, None, None),
    ]
    warc.write_archives(
        pages(spark, rows), str(tmp_path / "warc"), archive_bytes=10_000
    )

    files = list((tmp_path / "warc").glob("*.warc.gz"))
    members = [member for file in files for member in read_gzip_members(file)]
    assert len(members) == len(rows) and all(
        file.stat().st_size <= 10_000 for file in files
    )
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        assert (
            block[int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) :]
            == b"\r\n\r\n"
        )

    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, str(tmp_path / "warc")))
    ).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    responses = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    assert all(responses.get(row.refers_to_record) == row.refers_to for row in records)
    duplicate_refs = Counter(
        (row.page_id, row.refers_to)
        for row in records
        if row.payload_digest == sha256(PAYLOAD_WITH_WARC_HEADERS)
    )
    assert duplicate_refs == {(3, None): 2, (7, 3): 2, (9, 3): 1, (None, 3): 1}


def test_handles_large_payload_and_empty_input(spark, tmp_path):
    large_pages_df = (
        pages(spark, PAGES[:2])
        .withColumn("html", F.repeat(F.lit("abcdefgh"), 2**21 + 1))
        .coalesce(1)
    )
    warc.write_archives(large_pages_df, str(tmp_path / "long"))
    records = warc.read_archives(spark, str(tmp_path / "long"), with_payloads=False)
    assert collect_row_counts(records, "page_id", "payload_bytes") == Counter(
        [(3, 2**24 + 8), (7, None)]
    )

    warc.write_archives(pages(spark, []), str(tmp_path / "none"))
    assert (
        warc.resolve_revisits(
            warc.read_archives(spark, str(tmp_path / "none"))
        ).collect()
        == []
    )


@pytest.mark.parametrize(("old", "new"), [(b"<p>", b"<b>"), (b"<p>", b"")])
def test_corrupt_record_raises(spark, tmp_path, old, new):
    warc.write_archives(pages(spark, PAGES[:1]), str(tmp_path / "warc"))
    (record,) = (
        member
        for file in (tmp_path / "warc").glob("*.warc.gz")
        for member in read_gzip_members(file)
    )
    # Deliberately corrupt the payload.
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(record.replace(old, new)))
    with pytest.raises(PythonException, match="does not"):
        warc.read_archives(spark, str(tmp_path / "damaged.warc.gz")).collect()
