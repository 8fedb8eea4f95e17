"""Synthetic annotated sentences for training a detector when no annotated documents are available.

Each sentence embeds one random value in surrounding text. The value's format determines whether it is
PII. For ambiguous formats, the preceding keyword determines the label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.pii.candidates import NON_PII_KEYWORDS, PII_KEYWORDS, UNITS
from tallycast.llm.pii.expressions import extract_digits, passes_luhn

N_EXAMPLES = 6_000

# In a format, # is a digit, % a hexadecimal digit, ~ a letter and a trailing ! a Luhn check digit.
# Anything after ^ is an adjacent number that is not part of the value.
_WILDCARDS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}
PII_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "+#-###-###-####",
    "1-###-###-####",
    "+## ## #### ####",
    "+## ###/#######",
    "0# ## ## ## ##",
    "0## #### ####",
    "0###/#######",
    "(0##) #######",
    "###-##-####",
    "4##############!",
    "5##############!",
    "37############!",
    "6011###########!",
    "4###.####.####.###!",
    "5### #### #### ###!",
    "DE## #### #### #### #### ##",
    "ES######################",
    "FR## #### #### #### #### #### ###",
    "GB## BANK #### #### #### ##",
    "NL##BANK##########",
    "2001:%%%:%%%%::%%%%:%%",
    "2%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%",
    "%%:%%:%%:%%:%%:%%",
    "~~~~~ [at] ~~~~~~ [dot] ~~~",
    "~~~.~~~~(at)~~~~~.~~",
    "~~~~ at ~~~~~~~ dot ~~~",
    "~~~~~## @ ~~~~~.~~~",
    "+# (###) ###-####^ ################",
    "+# (###) ###-####^ ##.1##.##.##",
    "4##############!^ 1##.##.##.#",
)
NON_PII_FORMATS = (
    "20##-0#-1#",
    "19##-1#-2# 1#",
    "1#.0#.20##",
    "0#/2#/19##",
    "19##-20##",
    "20## 20## 20##",
    "1#:##:##",
    "##:##:##:##",
    "#.##.####",
    "##.#.#####.###",
    "3##.###.###.###",
    "978-#-###-#####-#",
    "#.#########",
    "#####.##",
    "##.###### ##.######",
    "# ### ###",
    "## ### ### ###",
    "# # # # # # # #",
    "1# ## ## ## ## ##",
    "#####-####",
    "########e%%%%%%%%%%%%%%%%%%%%%%%",
    "###########c%%%%%%",
    "AB## CDEF GHIJ",
    "~~~~ at ~~~~~~.~~~",
    "################ ##.###.##.###",
    "##.##.###.## ################",
)
AMBIGUOUS_FORMATS = (
    "#######",
    "#########",
    "##########",
    "############",
    "################",
    "###-####",
    "### ### ####",
    "### ### ###",
    "#### #### #### ####",
    "####-####-####-####",
)

_PREFIXES = (
    "",
    "and then ",
    "We moved last year. ",
    "siehe auch ",
    "voir aussi\n",
    "por favor, ",
    "(see ",
)
_CONNECTORS = (" ", ": ", " no. ", " number ", " is ", " me on ")
_SUFFIXES = (
    "",
    ".",
    " and so on",
    ", thanks",
    "\nNext line",
    " oder später",
    ") as before",
)


def generate_annotated_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``, each span a struct of ``start`` and ``end``."""

    def random_int(salt: str, n: int, *extra_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "id", *extra_cols), F.lit(n)
        ).cast("int")

    def random_choice(salt: str, choices: Sequence[str]) -> Column:
        return F.get(
            F.split(F.lit("|".join(choices)), r"\|"), random_int(salt, len(choices))
        )

    def fill_wildcard(character: Column, i: Column) -> Column:
        replacements = (
            F.when(
                character == wildcard,
                F.substring(
                    F.lit(alphabet), random_int("fill", len(alphabet), i) + 1, 1
                ),
            )
            for wildcard, alphabet in _WILDCARDS.items()
        )
        return F.coalesce(*replacements, character)

    format_group = random_int("family", 3)
    keyword_group = random_int("cue", 4)
    formats = PII_FORMATS, NON_PII_FORMATS, AMBIGUOUS_FORMATS
    template = F.get(
        F.array(*(random_choice("format", choices) for choices in formats)),
        format_group,
    )
    keywords = F.array(
        random_choice("word", PII_KEYWORDS), random_choice("word", NON_PII_KEYWORDS)
    )
    keyword_phrase = F.concat(
        F.get(keywords, keyword_group), random_choice("link", _CONNECTORS)
    )
    rendered_parts = F.split(
        F.array_join(F.transform(F.split(template, ""), fill_wildcard), ""), r"\^"
    )
    examples = spark.range(n_examples).select(
        "id",
        rendered_parts[0].alias("value"),
        F.get(rendered_parts, 1).alias("neighbour"),
        F.concat_ws("", random_choice("opening", _PREFIXES), keyword_phrase).alias(
            "before"
        ),
        ((format_group == 0) | ((format_group == 2) & (keyword_group == 0))).alias(
            "is_personal"
        ),
    )

    luhn_candidates = F.transform(
        F.lit(list("0123456789")), lambda digit: F.replace("value", F.lit("!"), digit)
    )
    luhn_valid_value = F.get(
        F.filter(luhn_candidates, lambda number: passes_luhn(extract_digits(number))), 0
    )
    examples = examples.withColumn(
        "value",
        F.when(F.col("value").endswith("!"), luhn_valid_value).otherwise(
            F.col("value")
        ),
    )

    unit = F.when(
        ~F.col("is_personal") & (random_int("unit", 6) == 0),
        F.concat(F.lit(" "), random_choice("word", UNITS)),
    )
    start = F.length("before")
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    return examples.select(
        F.concat(
            "before",
            "value",
            F.coalesce("neighbour", unit, random_choice("ending", _SUFFIXES)),
        ).alias("text"),
        F.when(F.col("is_personal"), F.array(span)).otherwise(F.array()).alias("spans"),
    )
