"""Bag-of-words counts. The vocabulary is a DataFrame, so it scales with the corpus without a size cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.text import words
from tallycast.operators.lookup import Lookup
from tallycast.operators.ordering import with_row_index


def build_vocabulary(documents_df: DataFrame, text_column: str) -> DataFrame:
    """Return each distinct term, indexed in code point order, with its total count and document frequency."""
    tokenized_df = documents_df.select(words(F.col(text_column)).alias("words"))
    # Append each document's distinct tokens to its token array so that one aggregation yields both counts.
    exploded_df = tokenized_df.select(
        F.size("words").alias("n_words"),
        F.concat("words", F.array_distinct("words")).alias("words"),
    ).select("n_words", F.posexplode_outer("words").alias("place", "term"))
    is_occurrence = F.col("place") < F.col("n_words")
    terms_df = (
        exploded_df.dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_documents"),
        )
    )
    indexed_df = with_row_index(terms_df, ["term"], "term_index")
    return indexed_df.select("term", "term_index", "n_occurrences", "n_documents")


def term_counts(
    documents_df: DataFrame, id_column: str, text_column: str, vocabulary_df: DataFrame
) -> DataFrame:
    """Return the sparse document-term matrix, dropping out-of-vocabulary terms.

    ``vocabulary_df`` is the stored output of ``build_vocabulary``.
    """
    # Sort each document's tokens and run-length encode them to count terms without a shuffle.
    tokenized_df = documents_df.select(
        id_column, F.sort_array(words(F.col(text_column))).alias("words")
    )
    run_boundaries = F.filter(
        F.sequence(F.lit(0), F.size("words")),
        lambda pos: ~F.get("words", pos).eqNullSafe(F.get("words", pos - 1)),
    )
    runs = F.transform(
        F.slice("edges", 2, F.size("edges")),
        lambda end, run_index: F.struct(
            F.get("words", end - 1).alias("term"),
            (end - F.get("edges", run_index)).cast("bigint").alias("term_count"),
        ),
    )
    counts_df = tokenized_df.withColumn("edges", run_boundaries).select(
        id_column, F.inline(runs)
    )
    matched_df = Lookup(vocabulary_df.select("term", "term_index"), ["term"]).attach(
        counts_df, "inner"
    )
    return matched_df.select(id_column, "term", "term_index", "term_count")
