"""Small synthetic test corpora, including deliberate edge cases."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.workspace import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_salt",
    "_spans",
    "_candidates",
    "_edited",
    "_digest",
    "bucket",
    "count",
    "kept",
    "node",
    "key",
    "text_hash",
    "n_tokens",
    "ids",
    "start",
    "content",
    "model",
    "quality",
    "payload",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "It's O'Neil's!!!'s  3.14 　 wide spaces \x01 and\x1c controls\x00",
    "ΣΟΦΟΣ İstanbul é ́ J̌ ǅ 😀👍🏽 終わり。",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3_000,
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate deterministic text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)
    stop_words = ("the", "of", "and", "to", "in", "a", "is", "was")

    def generate_word(position: int) -> str:
        if position % 3 == 0:
            return rng.choice(stop_words)
        return "".join(
            "bcdfgklmnr"[int(digit)] + "aeiou"[int(digit) % 5]
            for digit in str(rng.randrange(vocab_size))
        )

    return " ".join(map(generate_word, range(n_words)))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, null and duplicate IDs, and duplicate rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)]))
    duplicates = (
        [(50, generate_text(2, 30))] * 2
        + [(50, generate_text(3, 30))]
        + [(None, generate_text(4, 30))] * 2
    )
    return [
        *rows,
        *duplicates,
        (None, None),
        (-(2**62), generate_text(5, 30)),
        (2**62, generate_text(6, 30)),
    ]


def documents(spark, rows, lang: str | None = "en") -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, adding conflicting columns."""
    full_rows = (
        (
            row[0],
            row[1],
            row[2] if len(row) > 2 else lang,
            None,
            row[1] and len(row[1]) or None,
        )
        for row in rows
    )
    return with_conflicting_columns(create_small_df(spark, full_rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, converting lists to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(reference_tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
