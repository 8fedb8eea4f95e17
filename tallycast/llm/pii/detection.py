"""Detection and redaction of personally identifiable information (PII)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.documents import sanitize_text
from tallycast.llm.pii.candidates import GENERATORS, generate_candidates
from tallycast.llm.pii.examples import generate_annotated_examples
from tallycast.llm.pii.expressions import let, prefix_scan
from tallycast.llm.pii.model import Detector, fit_detector
from tallycast.operators.columns import unique_column_name

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def fit_default_detector(spark: SparkSession) -> Detector:
    """Fit a detector on the built-in synthetic examples. Training on real annotations gives better results."""
    return fit_detector(generate_annotated_examples(spark))


def with_pii_spans(
    docs: DataFrame, detector: Detector, output_col: str = "spans"
) -> DataFrame:
    """Add an array of the PII spans in each row's full ``text``, replacing any existing ``output_col``.

    A span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive), ``is_base`` and
    the model's ``probability``. Valid email addresses, IPv4 addresses, card numbers and international phone
    numbers are base spans and are always included. Any other candidate is included if its probability meets
    its generator's threshold and no other span contains it. Spans may overlap and are sorted by start,
    then by generator.

    Null or empty text has no spans. Rows are processed independently, so ids and duplicates do not affect
    the result. All rows and other columns are preserved.
    """
    candidates_col = unique_column_name(docs, "candidates")
    probability_sql = detector.probability_sql("candidate.features")
    scored_candidates = F.expr(
        f"transform({candidates_col}, candidate -> struct(candidate, {probability_sql} AS probability))"
    )
    return (
        docs.withColumn(candidates_col, generate_candidates(sanitize_text()))
        .withColumn(output_col, _select_spans(scored_candidates, detector))
        .drop(candidates_col)
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span found by ``with_pii_spans`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, using the first span's kind. Rows without spans,
    including those with null text, are unchanged. Redacted rows have ``n_chars`` updated if it is present.
    """
    spans_col = unique_column_name(docs, "spans")
    has_spans = F.size(spans_col) > 0
    text = F.when(
        has_spans, _redact_spans(sanitize_text(), F.col(spans_col))
    ).otherwise(F.col("text"))
    redacted = with_pii_spans(docs, detector, spans_col).withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn(
            "n_chars", F.when(has_spans, n_chars).otherwise(F.col("n_chars"))
        )
    return redacted.drop(spans_col)


def _select_spans(scored_candidates: Column, detector: Detector) -> Column:
    def is_accepted(scored: Column) -> Column:
        threshold = F.get(F.lit(detector.thresholds), scored["candidate"]["generator"])
        return scored["candidate"]["certain"] | (scored["probability"] >= threshold)

    def to_sortable_span(scored: Column) -> Column:
        candidate = scored["candidate"]
        sort_keys = candidate["start"].alias("start"), (-candidate["end"]).alias(
            "shortness"
        )
        other_fields = (
            candidate[field].alias(field) for field in ("generator", "end", "certain")
        )
        return F.struct(
            *sort_keys, *other_fields, scored["probability"].alias("probability")
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _max_preceding_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            ),
        )

    def to_sortable_output(span: Column) -> Column:
        kind = F.get(
            F.lit([generator.kind for generator in GENERATORS]), span["generator"]
        )
        fields = {
            "start": "start",
            "end": "end",
            "is_base": "certain",
            "probability": "probability",
        }
        result = F.struct(
            kind.alias("kind"),
            *(span[field].alias(name) for name, field in fields.items()),
        )
        return F.struct(span["start"], span["generator"], result.alias("span"))

    selected_spans = let(
        F.sort_array(
            F.transform(F.filter(scored_candidates, is_accepted), to_sortable_span)
        ),
        drop_nested_spans,
    )
    return F.sort_array(F.transform(selected_spans, to_sortable_output))["span"]


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the given spans in ``text`` with placeholders.

    Slices are taken from UTF-32 bytes for constant-time indexing; each string slice would need a scan.
    """

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32"
            )

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        trailing_text = slice_text(
            F.array_max(max_ends), (F.length(utf32_bytes) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""), trailing_text
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            _max_preceding_ends(spans),
            lambda max_ends: build_redacted_text(utf32_bytes, max_ends),
        ),
    )
