"""Pipeline from raw documents to training batches: filter, deduplicate, redact and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Null ids, languages and other values pass through, extra columns are left unchanged regardless of
their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm import exact_dedup, near_dedup, packing, quality
from tallycast.llm.documents import scratch_scope_with_shuffle_cleanup
from tallycast.llm.pii import detection
from tallycast.llm.tokenizer import BroadcastTokenizer
from tallycast.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are far less predictable than those labelled high quality."""
    return quality.drop_low_quality_documents(
        docs,
        quality.select_trusted_documents(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are preserved, and null text stays null."""
    return detection.redact(docs, detection.fit_default_detector(spark))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch and slot. Long documents are split into multiple sequences."""
    return packing.pack_documents(docs, BroadcastTokenizer(spark))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_pii),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope_with_shuffle_cleanup(spark) as materialize_result:
        for _, stage in STAGES:
            with scratch_scope_with_shuffle_cleanup(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(docs)
