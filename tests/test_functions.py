import itertools
import math
import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallycast.functions import coercion, dates, numeric, scoring, text
from tallycast.functions.coercion import parse_integer, parse_number, parse_timestamp
from tallycast.workspace import create_small_df
from tests.support import evaluate_expression


def assert_maps(spark, expression, expected: dict, input_type: str = "string") -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, list(expected), input_type),
            )
        )
        == expected
    )


def test_numbers_are_parsed_strictly(spark):
    valid = {"12.50": 12.5, "+5": 5.0, "-.5": -0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [
        "nan",
        "inf",
        "1d",
        "1,234",
        "1e999",
        "0x10",
        "１２",
        ".",
        "7\n",
        "",
        None,
    ]
    assert_maps(spark, parse_number, valid | dict.fromkeys(invalid))


def test_integers_must_fit_64_bits(spark):
    expected = {
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        " 1": None,
    }
    assert_maps(spark, parse_integer, expected)


def test_timestamps_are_parsed_strictly_without_time_zone(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "03/04/2024": datetime(2024, 3, 4),
        "2024-03-04T05:06:07": datetime(2024, 3, 4, 5, 6, 7),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "12/31/2261": datetime(2261, 12, 31),
    }
    out_of_range = [
        "2023-02-29",
        "13/01/2024",
        "2024-01-01 24:00:00",
        "1677-12-31",
        "01/01/2262",
    ]
    malformed = [
        "2024-1-5",
        "2024-01-05 10:00",
        "2024-01-05T10:00:00Z",
        "today",
        "",
        None,
    ]
    assert_maps(spark, parse_timestamp, valid | dict.fromkeys(out_of_range + malformed))


def generate_corrupted_variants(text: str, replacements: str) -> set[str]:
    """Return all variants of the text in which two characters are each replaced or deleted."""
    variants = set()
    for i, j in itertools.combinations(range(len(text)), 2):
        for first_char, second_char in itertools.product([*replacements, ""], repeat=2):
            variants.add(
                text[:i] + first_char + text[i + 1 : j] + second_char + text[j + 1 :]
            )
    return variants


def test_corrupted_numbers_parse_only_when_matching_decimal_pattern(spark):
    def reference_parse(text: str) -> float | None:
        match = re.fullmatch(coercion.DECIMAL_PATTERN, text)
        return float(text) if match and math.isfinite(float(text)) else None

    texts = set().union(
        *(
            generate_corrupted_variants(text, "09+-./eEdfxp, \t\0_٣")
            for text in ["-1.5e3", "0x1p3", "1e308"]
        )
    )
    assert_maps(spark, parse_number, {text: reference_parse(text) for text in texts})


def test_corrupted_dates_parse_only_when_matching_supported_format(spark):
    formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%m/%d/%Y"]

    def reference_parse(text: str) -> datetime | None:
        for fmt in formats:
            with suppress(ValueError):
                timestamp = datetime.strptime(text, fmt)
                if timestamp.strftime(fmt) == text and 1678 <= timestamp.year <= 2261:
                    return timestamp
        return None

    originals = [
        datetime(2021, 11, 11, 11, 11, 11).strftime(fmt) for fmt in formats[1:]
    ]
    texts = set().union(
        *(generate_corrupted_variants(text, "0136-+:./ TZ\x01") for text in originals)
    )
    assert_maps(spark, parse_timestamp, {text: reference_parse(text) for text in texts})


def test_parse_timestamp_supports_custom_formats(spark):
    expected = {"03.04.2024 17:05": datetime(2024, 4, 3, 17, 5), "2024-04-03": None}
    assert_maps(
        spark, lambda value: parse_timestamp(value, ["dd.MM.yyyy HH:mm"]), expected
    )
    with pytest.raises(ValueError, match="must contain"):
        parse_timestamp(F.lit("2024-04"), ["yyyy-MM"])


def test_trim_strips_only_leading_and_trailing_whitespace(spark):
    expected = {
        "\t a  b\u00a0\u3000": "a  b",
        "é\n": "é",
        "~x ": "~x",
        "\u200bx": "\u200bx",
    }
    assert_maps(spark, text.trim, expected | {text.WHITE_SPACE: "", None: None})


def test_tokens_preserve_accents_and_require_two_code_points(spark):
    expected = {
        "Win a CAFÉ, x_1 win!": ["win", "café", "x_1", "win"],
        "\U0001d504 \U0001d504\U0001d505 🙂🙂": ["\U0001d504\U0001d505"],
        None: [],
    }
    assert_maps(spark, text.words, expected)


def test_calendar_features(spark):
    def concat_features(timestamp):
        features = dates.calendar_parts(timestamp) | dates.calendar_flags(timestamp)
        return F.concat_ws(" ", *features.values())

    expected = {
        datetime(2024, 2, 29, 23, 59): "2024 2 29 2024-02 3 0 1",
        datetime(2024, 1, 1): "2024 1 1 2024-01 0 1 0",
    }
    assert_maps(spark, concat_features, expected, "timestamp_ntz")


def test_elapsed_days_counts_full_24_hour_periods(spark):
    start = F.lit("2024-01-01 23:00:00").cast("timestamp_ntz")
    expected = {
        datetime(2024, 1, 3, 1): 1,
        datetime(2024, 1, 3, 23): 2,
        datetime(2024, 1, 1): -1,
    }
    assert_maps(
        spark, lambda end: dates.elapsed_days(start, end), expected, "timestamp_ntz"
    )


def test_month_end_handles_leap_years(spark):
    expected = {
        date(2024, 1, 31): date(2024, 2, 29),
        date(2023, 2, 28): date(2023, 3, 31),
    }
    assert_maps(spark, lambda day: dates.month_end(day, 1), expected, "date")


def test_log_scale_and_ratio_return_finite_values(spark):
    assert_maps(
        spark, numeric.log_scale, {math.e - 1: 1.0, -1.0: 0.0, -7.0: 0.0}, "double"
    )
    expected_ratios = {-1e-6: 0.0, 0.0: 2e6}
    assert_maps(
        spark,
        lambda mean: numeric.ratio_to_mean(F.lit(2.0), mean),
        expected_ratios,
        "double",
    )


def test_money_sum_of_offsetting_amounts_is_exactly_zero(spark):
    rng = random.Random(0)
    amounts = [round(rng.uniform(0, 1e6), 2) for _ in range(500)]
    df = create_small_df(
        spark, zip(amounts + [-amount for amount in amounts]), "amount double"
    )
    assert df.repartition(3).agg(numeric.money_sum(F.col("amount"))).first()[0] == 0


def test_logistic_score_and_threshold_label(spark):
    probability = scoring.sigmoid(scoring.linear_score(-1.5, {"value": 0.6}))
    hours = [5.0, 2.5, 1e9, -1e9]
    assert evaluate_expression(
        spark, lambda _: probability, hours, "double"
    ) == pytest.approx([0.817574, 0.5, 1, 0])
    assert evaluate_expression(
        spark, lambda _: scoring.threshold_label(probability), hours, "double"
    ) == [1, 0, 1, 0]


def test_null_scores_zero_and_unmapped_labels_become_null(spark):
    assert_maps(
        spark,
        lambda v: scoring.rule_score([v > 1, v < 9]),
        {5: 2, 9: 1, None: 0},
        "int",
    )
    codes = {"ham": 0, "spam": 1}
    assert_maps(
        spark,
        lambda v: scoring.map_values(v, codes),
        codes | {"Spam": None, None: None},
    )


def test_one_hot(spark):
    expected = {
        "a": [1, 0, 0],
        "b": [0, 1, 0],
        "c": [0, 0, 1],
        "new": [0, 0, 0],
        None: [0, 0, 0],
    }
    assert_maps(spark, lambda value: scoring.one_hot(value, "abc"), expected)
    assert_maps(spark, lambda value: scoring.one_hot(value, "a"), {"a": [1], "b": [0]})
