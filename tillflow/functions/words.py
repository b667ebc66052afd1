"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SEPARATOR = "."

_TOKEN_START = r"(?<![^ .])"
_TOKEN_END = r"(?![^ .])"
_LINE_ENDING = r"(?:\r\n|[\n\r\u0085\u2028\u2029])"


def extract_words(text: Column | str, strict: bool = False) -> Column:
    """Tokenize text into an array of lowercase words.

    A word is a token delimited by spaces or full stops that contains only the letters a to z.
    Unless ``strict`` is set, one trailing line ending is allowed and kept as part of the word.
    Tokens containing any other character are dropped entirely.
    """
    line_ending = "" if strict else f"{_LINE_ENDING}?"
    pattern = f"{_TOKEN_START}[a-z]++{line_ending}{_TOKEN_END}"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
