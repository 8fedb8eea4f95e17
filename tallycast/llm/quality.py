"""Quality filter that compares each document's perplexity with that of trusted text in its language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import kneser_ney
from tallycast.llm.documents import (
    document_id,
    filter_documents,
    text_hash,
    scratch_scope_with_shuffle_cleanup,
)
from tallycast.operators.lookup import Lookup
from tallycast.operators.quantiles import exact_quantiles

TRUSTED_QUANTILE = 0.95
TOLERANCE = 2.0

# Upper bounds of the head and middle tiers, as per-language perplexity quantiles.
TIER_QUANTILES = {"head_end": 1 / 3, "middle_end": 2 / 3}

# Short texts give noisy scores, so perplexity is smoothed with a prior of this many typical trusted words.
PRIOR_WORDS = 10


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with a ``quality`` label of 1 and no label of 0. Null ids and labels are ignored."""
    min_labels = labels.groupBy(document_id()).agg(F.min("quality").alias("quality"))
    trusted_ids = Lookup.of(
        min_labels.filter(F.col("quality") == 1).select("doc_id"), ["doc_id"]
    )
    return trusted_ids.attach(docs.select(document_id(), "text", "lang"), "inner")


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = TRUSTED_QUANTILE,
    tolerance: float = TOLERANCE,
    sharding: kneser_ney.ShardingConfig = kneser_ney.ShardingConfig(),
) -> DataFrame:
    """Score ``docs`` with a Kneser-Ney model trained on its ``trusted`` rows and apply per-language thresholds.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``tier``, ``threshold``, ``kept`` and
    ``text_hash``. The ``head``, ``middle`` and ``tail`` tiers are the perplexity tertiles of all documents
    in a language. Each language's threshold is ``tolerance`` times the ``quantile`` of the held-out
    perplexities of all its trusted documents. Other documents do not affect it, so a large volume of
    low-quality text cannot raise it. Quantiles are exact.

    A document is kept if its perplexity, either raw or smoothed towards the trusted median by
    ``PRIOR_WORDS``, is at or below the threshold. Texts without words are rejected. Documents with no
    trusted text to score against have a null perplexity and are kept. A null language is reported as
    ``und``, and ids may be null. Duplicate rows are each counted and get the same result. Texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    with scratch_scope_with_shuffle_cleanup(docs.sparkSession) as materialize_result:
        scores = kneser_ney.compute_perplexities(
            docs, kneser_ney.train(trusted, sharding=sharding), sharding
        )
        join_key = F.struct("doc_id", "text_hash", "lang").alias("identity")
        trusted_keys = (
            trusted.select(document_id(), text_hash(), kneser_ney.language())
            .select(join_key)
            .distinct()
        )
        held_out_scores = scores.select("lang", "perplexity", join_key).join(
            trusted_keys, "identity", "left_semi"
        )

        thresholds = _compute_quantiles(
            scores, held_out_scores, {"typical": 0.5, "high": quantile}
        )
        thresholds = thresholds.withColumn("threshold", tolerance * F.col("high"))
        return materialize_result(
            _apply_thresholds(Lookup.of(thresholds, ["lang"]).attach(scores))
        )


def drop_low_quality_documents(
    docs: DataFrame, trusted: DataFrame, **kwargs
) -> DataFrame:
    """Return the rows that ``classify`` keeps, preserving all columns."""
    return filter_documents(docs, classify(docs, trusted, **kwargs))


def _compute_quantiles(
    scores: DataFrame, held_out_scores: DataFrame, trusted_quantiles: dict[str, float]
) -> DataFrame:
    """Compute per-language tier bounds of all scores and ``trusted_quantiles`` of trusted scores in one sort."""

    def tag_scores(df: DataFrame, is_trusted: bool) -> DataFrame:
        return df.select("lang", "perplexity", F.lit(is_trusted).alias("is_trusted"))

    def select_quantile(name: str) -> Column:
        return F.max(
            F.when(F.col("is_trusted") == (name in trusted_quantiles), F.col(name))
        ).alias(name)

    tagged_scores = tag_scores(scores, False).union(tag_scores(held_out_scores, True))
    quantile_levels = TIER_QUANTILES | trusted_quantiles
    quantiles = exact_quantiles(
        tagged_scores, "perplexity", quantile_levels, ["lang", "is_trusted"]
    )
    return quantiles.groupBy("lang").agg(*map(select_quantile, quantile_levels))


def _apply_thresholds(scores: DataFrame) -> DataFrame:
    perplexity = F.col("perplexity")
    n_words = F.col("n_words")
    tier = (
        F.when(perplexity <= F.col("head_end"), "head")
        .when(perplexity <= F.col("middle_end"), "middle")
        .when(perplexity.isNotNull(), "tail")
    )
    smoothed_perplexity = perplexity * F.pow(
        F.col("typical") / perplexity, PRIOR_WORDS / (n_words + PRIOR_WORDS)
    )
    exceeds_threshold = F.least(perplexity, smoothed_perplexity) > F.col("threshold")
    passes_filter = (n_words > 0) & ~F.coalesce(exceeds_threshold, F.lit(False))
    score_cols = "doc_id", "lang", "n_words", "perplexity"
    return scores.select(
        *score_cols,
        tier.alias("tier"),
        "threshold",
        passes_filter.alias("kept"),
        "text_hash"
    )
