"""Document fingerprinting using I-Match with randomised lexicons.

The lexicon contains the terms whose inverse document frequency is within a range that excludes stop words
and typos. A signature is the hash of a text's sorted distinct terms from one lexicon, and a fingerprint
combines the signatures for the full lexicon and for random subsets of it. Editing a text does not affect
signatures whose subsets exclude the changed terms (Chowdhury et al. 2002, Kolcz et al. 2004).

A term is a lower-cased word with leading and trailing punctuation removed, stored as a 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import arrays
from tallycast.llm.documents import (
    map_texts,
    sliced,
    sanitize_text,
    scratch_scope_with_shuffle_cleanup,
)
from tallycast.llm.words import Words
from tallycast.operators.columns import unique_column_name
from tallycast.operators.lookup import salted_join
from tallycast.workspace import materialize

# Subset k includes each term with probability SUBSET_FRACTION ** k. Large subsets distinguish near-duplicates from
# other texts, and small ones still match after heavy editing if they contain only a few of a text's terms.
# The last fraction is below 2 ** -31, so such subsets exist even for the longest string Spark supports.
N_SIGNATURES = 110
SUBSET_FRACTION = 0.82

# A text with fewer lexicon terms falls back to all its terms; otherwise unrelated short texts would match.
MIN_TERMS = 5

# A lexicon of up to 32 MB is broadcast, and a larger one is joined.
MAX_BROADCAST_TERMS = 4_000_000

_TRIM_CHARS = punctuation + "¡¿«»‘’“”„…–—"
_COUNT_CHUNK_TERMS = 2_000_000


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of ``term`` and ``n_documents``, with its row count."""

    terms: DataFrame
    n_terms: int


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    min_documents: int = 2,
) -> Lexicon:
    """Build a lexicon of terms with ``min_idf <= ln(N / df) <= max_idf`` that occur in at least ``min_documents`` rows.

    Every row counts towards N and df, including duplicates and null or empty texts. Empty input gives an
    empty lexicon. Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times as many terms as
    the average document.
    """
    with scratch_scope_with_shuffle_cleanup(docs.sparkSession) as materialize_result:
        partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            _count_terms, "term bigint, n bigint"
        )
        doc_frequencies = partial_counts.groupBy("term").agg(
            F.sum("n").alias("n_documents")
        )
        idf = F.log(docs.count() / F.col("n_documents"))
        in_lexicon = idf.between(min_idf, max_idf) & (
            F.col("n_documents") >= min_documents
        )
        terms = materialize_result(doc_frequencies.filter(in_lexicon))
    return Lexicon(terms, terms.count())


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add the fingerprint of each full text as ``output_col``, replacing any existing column of that name.

    A fingerprint is ``N_SIGNATURES`` hexadecimal signatures joined by dashes; a signature is empty if
    the text has no term in its subset. It depends only on the text and the lexicon, so identical texts
    get identical fingerprints. Null and empty texts have only empty signatures. All rows and other columns
    are preserved.
    """
    if lexicon.n_terms > max_broadcast_terms:
        return _with_joined_fingerprint(docs, lexicon, text_col, output_col)
    terms = lexicon.terms.select("term").toArrow()["term"].to_numpy()
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(np.sort(terms))
    return docs.withColumn(
        output_col,
        map_texts(
            text_col,
            lambda texts: _compute_fingerprints(texts, broadcast_terms.value),
            "string",
        ),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides, or 1 if all are empty."""
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    n_matches = F.size(F.filter(matches, lambda is_match: is_match))
    return F.coalesce(
        F.try_divide(n_matches, F.size(F.array_compact(matches))), F.lit(1.0)
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, each text's distinct term indices in ascending order, and per-text offsets."""
    words = Words.of(texts)
    words = words.respelled(pc.utf8_lower(pc.utf8_trim(words.spellings, _TRIM_CHARS)))
    terms, term_indices = np.unique(words.hashes(), return_inverse=True)
    pairs = arrays.distinct(
        arrays.offsets_to_parent_indices(words.offsets) << 32
        | term_indices[words.codes]
    )
    return (
        terms,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.Table:
        terms, term_indices, _ = _distinct_terms(batch["text"])
        counts = np.bincount(term_indices, minlength=len(terms))
        return pa.table({"term": terms, "n": counts}).filter(pa.array(counts > 0))

    for tables in arrays.chunk_by_size(
        map(count_doc_frequencies, sliced(batches)), len, _COUNT_CHUNK_TERMS
    ):
        partial_counts = (
            pa.concat_tables(tables)
            .group_by("term", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from partial_counts.rename_columns({"n_sum": "n"}).to_batches()


def _compute_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    terms, term_indices, offsets = _distinct_terms(texts)
    in_lexicon = arrays.lookup_sorted(lexicon, terms)[0][term_indices]
    use_all_terms = np.diff(arrays.lengths_to_offsets(in_lexicon)[offsets]) < MIN_TERMS
    term_indices, offsets = arrays.select(
        term_indices, offsets, in_lexicon | np.repeat(use_all_terms, np.diff(offsets))
    )
    return _fingerprint_terms(terms[term_indices], offsets)


def _fingerprint_terms(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the fingerprint of each list of sorted terms."""
    signatures = []
    for subset in range(N_SIGNATURES):
        in_subset = arrays.random_bits(terms, subset) <= np.uint64(
            int(SUBSET_FRACTION**subset * 2**64) - 1
        )
        subset_terms, subset_offsets = arrays.select(terms, offsets, in_subset)
        term_bytes, spans = subset_terms.astype("<i8").tobytes(), pairwise(
            (subset_offsets * 8).tolist()
        )
        signatures.append(
            [
                xxhash.xxh3_64_hexdigest(term_bytes[a:b], subset) if a < b else ""
                for a, b in spans
            ]
        )
    return pa.array(map("-".join, zip(*signatures, strict=True)), pa.string())


def _with_joined_fingerprint(
    docs: DataFrame, lexicon: Lexicon, text_col: str, output_col: str
) -> DataFrame:
    """Add the same fingerprints without a broadcast by joining each distinct text's terms to the lexicon."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, term_indices, offsets = _distinct_terms(texts)
        return arrays.list_array(terms[term_indices], offsets)

    @F.arrow_udf("string")
    def fingerprint_udf(term_lists: pa.Array) -> pa.Array:
        return _fingerprint_terms(*arrays.flatten_lists(term_lists))

    key_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "fingerprint")
    keyed_docs = docs.withColumn(key_col, F.unhex(F.sha2(sanitize_text(text_col), 256)))
    with scratch_scope_with_shuffle_cleanup(docs.sparkSession) as materialize_result:
        texts = keyed_docs.select(key_col, text_col).dropDuplicates([key_col])
        text_terms = materialize(
            texts.select(
                key_col,
                map_texts(text_col, extract_terms, "array<bigint>").alias("terms"),
            )
        )
        joined_terms = salted_join(
            text_terms.select(key_col, F.explode_outer("terms").alias("term")),
            lexicon.terms,
            ["term"],
        )
        lexicon_terms = F.collect_list(
            F.when(F.col("n_documents").isNotNull(), F.col("term"))
        )
        selected_terms = F.when(
            F.size(lexicon_terms) >= MIN_TERMS, lexicon_terms
        ).otherwise(F.collect_list("term"))
        grouped_terms = joined_terms.groupBy(key_col).agg(
            F.sort_array(selected_terms).alias("terms")
        )
        fingerprints = materialize_result(
            grouped_terms.select(key_col, fingerprint_udf("terms").alias(result_col))
        )
    return (
        salted_join(keyed_docs, fingerprints, [key_col])
        .withColumn(output_col, F.col(result_col))
        .drop(key_col, result_col)
    )
