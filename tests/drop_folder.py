"""Synthetic export files for drop folder tests, some deliberately malformed."""

from datetime import datetime
from pathlib import Path

from tests.workbooks import (
    BUILT_IN_DATE,
    CUSTOM_TIME,
    MONEY,
    number_cell,
    shared_cell,
    text_cell,
    workbook,
)

WORKBOOK_BYTES = workbook(
    [
        [],
        [
            shared_cell("A2", 0),
            text_cell("B2", " Date "),
            text_cell("C2", "Customer Name"),
        ]
        + [text_cell("AB2", "Document Total")],
        [
            number_cell("A3", 1001.0),
            number_cell("B3", 45351, BUILT_IN_DATE),
            shared_cell("C3", 1),
        ]
        + [number_cell("AB3", 12.5, MONEY)],
        [text_cell("A4", "")],
        [number_cell("B5", 45351), text_cell("D5", "stray")],
        [number_cell("B7", 45351.749999, CUSTOM_TIME), text_cell("AB7", "1e2")],
    ],
    shared=("<t>INV No</t>", "<r><t>Ada </t></r><r><t>Ltd </t></r>"),
)

FILES = {
    "book.XLSX": WORKBOOK_BYTES,
    "cut short.xlsx": WORKBOOK_BYTES[:300],
    "quoted 100%.csv": (
        "\ufeffCustomer Name,Date,INV No,document total (net),Document Total\r\n,,\r\n\r\n"
        '"Two\nlines, ""Inc""",03/04/2024,7,1,2\r\nTotal\r\n'
    ).encode(),
    "bare.txt": b"Total of Document,Date,Paid,Note\n5,soon,true,\n-6,2024-01-05,FALSE,,extra\n",
    "header only.csv": b"Date,Document Total\n",
    "no date.csv": b"date,Document Total\n2024-01-05,1\n",
    "no total.csv": b"Date,Amount\n2024-01-05,1\n",
    "latin.csv": "Date,Document Total,Customer Name\n2024-01-05,1,Zoë\n".encode(
        "latin-1"
    ),
    "nothing.csv": b"",
}

EXPECTED_LOADED_ROWS = [
    ("bare.txt", 2, "2", datetime(2024, 1, 5), "UNKNOWN", -6.0),
    ("book.XLSX", 1, "1001", datetime(2024, 2, 29), "Ada Ltd", 12.5),
    ("book.XLSX", 3, None, datetime(2024, 2, 29, 18), "UNKNOWN", 100.0),
    ("quoted 100%.csv", 1, "7", datetime(2024, 3, 4), 'Two\nlines, "Inc"', 2.0),
]

EXPECTED_REJECTED_FILES = [
    ("cut short.xlsx", "unreadable"),
    ("header only.csv", "empty"),
    ("latin.csv", "unreadable"),
    ("no date.csv", "no_date"),
    ("no total.csv", "no_total"),
    ("nothing.csv", "unreadable"),
]

# Hidden and empty files that Spark's file listing skips.
HIDDEN_FILES = {
    "_a.csv": FILES["bare.txt"],
    ".b.xlsx": WORKBOOK_BYTES,
    "_c.csv": b"",
    "_d=1.csv": FILES["no total.csv"],
}
EXPECTED_HIDDEN_LOADED_ROWS = [
    *((".b.xlsx", *row[1:]) for row in EXPECTED_LOADED_ROWS[1:3]),
    ("_a.csv", *EXPECTED_LOADED_ROWS[0][1:]),
]
EXPECTED_HIDDEN_REJECTED_FILES = [("_c.csv", "unreadable"), ("_d=1.csv", "no_total")]


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)
