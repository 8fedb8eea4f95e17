"""Predefined queries over the ``documents``, ``labels`` and ``pages`` tables, taking ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    token_shards,
    warc,
)
from tallycast.llm.pii.candidates import BASE_KINDS
from tallycast.llm.pii.detection import fit_default_detector, with_pii_spans
from tallycast.llm.tokenizer import BroadcastTokenizer
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize, new_scratch_path, spread

END_OF_DOCUMENT = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a hash of its base spans and a list of all its spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return with_pii_spans(
        read_table(spark, data_dir, "documents"), fit_default_detector(spark)
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as compressed shards, then read back each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(
        docs, BroadcastTokenizer(spark), path, END_OF_DOCUMENT
    )
    return token_shards.checksum_token_shards(spark, path)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, then read back each page's record."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(
        materialize(warc.read_archives(spark, path, with_payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash its token ids and decoded text."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), BroadcastTokenizer(spark), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each training sequence."""
    return packing.pack_documents(
        read_documents(spark, data_dir), BroadcastTokenizer(spark)
    )


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    docs = read_documents(spark, data_dir)
    trusted = quality.select_trusted_documents(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.classify(docs, trusted).drop("text_hash")
