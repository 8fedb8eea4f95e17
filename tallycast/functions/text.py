"""String trimming and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A word is two or more letters, numbers or underscores, in any script.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def byte_at(text: Column, position: int) -> Column:
    """Return the UTF-8 byte at a 1-based position. Negative positions count from the end."""
    return F.substring(text.cast("binary"), position, 1)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in ``trim`` strips only spaces."""
    # Fast path: most strings start and end with visible ASCII, and checking is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & byte_at(text, -1).between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
