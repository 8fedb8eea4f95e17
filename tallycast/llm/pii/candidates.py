"""PII candidate span generators and the features used to score the candidates.

Each generator takes the leftmost non-overlapping matches of its own pattern, so candidates from
different generators can overlap. Lookbehinds and possessive quantifiers keep matching linear and avoid
recursion on very long runs of letters or digits.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.llm.pii.expressions import extract_digits, let, passes_luhn, prefix_scan

CONTEXT_CHARS = 32

_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_ALONE_BEFORE = "(?<![A-Za-z0-9])"
_ALONE_AFTER = "(?![A-Za-z0-9])"


@dataclass(frozen=True)
class CandidateGenerator:
    """A candidate regex, run only on texts that match the cheaper prefilter regex ``needs``.

    Base generators define an ``is_valid`` check. Valid matches are marked ``certain``; the rest are dropped.
    """

    kind: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: passes_luhn(extract_digits(value)),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
    # An obfuscated email address, such as "name [at] example [dot] com".
    CandidateGenerator(
        "mailbox",
        r"(?i)[\[( ]at[\]) ]|@",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,8}}",
    ),
    # An IPv6 or MAC address.
    CandidateGenerator(
        "host",
        ":",
        rf"{_ALONE_BEFORE}\p{{XDigit}}{{1,4}}(?:::?\p{{XDigit}}{{1,4}}){{2,7}}{_ALONE_AFTER}",
    ),
    # An international bank account number (IBAN).
    CandidateGenerator(
        "account",
        _DIGIT,
        rf"{_ALONE_BEFORE}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_ALONE_AFTER}",
    ),
    # A ten-digit phone number, even when it appears next to other numbers.
    CandidateGenerator(
        "telephone",
        _DIGIT,
        rf"{_ALONE_BEFORE}(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}{_ALONE_AFTER}",
    ),
    # Any other numeric PII: a full run of digits and separators, or one contiguous digit group within it.
    CandidateGenerator(
        "number",
        _DIGIT,
        rf"{_ALONE_BEFORE}\+?(?:\((?=[0-9]{{1,5}}\)))?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,}}+",
    ),
    CandidateGenerator(
        "number", _DIGIT, rf"{_ALONE_BEFORE}[0-9]{{9,19}}{_ALONE_AFTER}"
    ),
)
BASE_KINDS = tuple(generator.kind for generator in GENERATORS if generator.is_valid)

# Context keywords that precede PII, keywords that precede non-PII numbers, and units.
PII_KEYWORDS = (
    "account",
    "call",
    "card",
    "carte",
    "cell",
    "contact",
    "e-mail",
    "email",
    "fax",
    "iban",
    "karte",
    "konto",
    "mobile",
    "móvil",
    "passport",
    "phone",
    "social security",
    "ssn",
    "tarjeta",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
    "visa",
)
NON_PII_KEYWORDS = (
    "build",
    "date",
    "doi",
    "invoice",
    "isbn",
    "item",
    "order",
    "page",
    "patent",
    "population",
    "price",
    "ref",
    "serial",
    "sku",
    "time",
    "total",
    "tracking",
    "version",
)
UNITS = ("bytes", "dollars", "eur", "kg", "km", "ms", "people", "usd", "views")


def generate_candidates(text: Column) -> Column:
    """Return all candidates as structs of ``start``, ``end``, ``generator``, ``certain`` and ``features``.

    Positions are zero-based code point offsets, and ``end`` is exclusive.
    """
    matches_by_prefilter: dict[str, list[Column]] = {}
    for generator_id, generator in enumerate(GENERATORS):
        matches_by_prefilter.setdefault(generator.needs, []).append(
            _find_matches(text, generator_id, generator)
        )
    match_arrays = [
        F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())
        for prefilter, matches in matches_by_prefilter.items()
    ]

    def to_candidate(match: Column) -> Column:
        fields = (
            match[name].alias(name) for name in ("start", "end", "generator", "certain")
        )
        return F.struct(*fields, _extract_features(match).alias("features"))

    return F.transform(F.concat(*match_arrays), to_candidate)


def _find_matches(
    text: Column, generator_id: int, generator: CandidateGenerator
) -> Column:
    """Return a generator's matches with their offsets and surrounding context.

    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(generator_id).alias("generator"),
                F.lit(generator.is_valid is not None).alias("certain"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_matches(values: Column) -> Column:
        matches = let(
            F.split(text, generator.pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    matches = let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches
    )
    if generator.is_valid is None:
        return matches
    return F.filter(matches, lambda match: generator.is_valid(match["value"]))


def _extract_features(match: Column) -> Column:
    """Return a struct of small integer features describing a match's format and context."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def follows_keyword(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b[^0-9\n]{{0,16}}\z")

    features = {
        "generator": match["generator"],
        "length": F.length(value),
        "n_digits": count("[0-9]"),
        "n_letters": count("[A-Za-z]"),
        "n_groups": count("[0-9]+"),
        "n_short_groups": count("(?<![0-9])[0-9]{1,2}(?![0-9])"),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "first_character": F.ascii(value),
        "n_spaces": count(" "),
        "n_dashes": count("-"),
        "n_dots": count(r"\."),
        "n_slashes": count("/"),
        "n_colons": count(":"),
        "n_brackets": count(r"[\[(@]"),
        "spells_dot": value.rlike(r"(?i)\bdot\b"),
        "passes_luhn": passes_luhn(extract_digits(value)),
        "has_year": value.rlike(
            r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"
        ),
        "personal_cue": follows_keyword(PII_KEYWORDS),
        "impersonal_cue": follows_keyword(NON_PII_KEYWORDS),
        "follows_symbol": before.rlike(r"(?:[$€£#=/_-]|[0-9][.,])\z"),
        "precedes_unit": after.rlike(rf"(?i)^ ?(?:{'|'.join(UNITS)})\b"),
        "precedes_letter": after.rlike("^[A-Za-z]"),
    }
    return F.struct(
        *(feature.cast("int").alias(name) for name, feature in features.items())
    )
