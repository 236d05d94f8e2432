"""Token and trigram extraction for text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse.functions.patterns import TOKEN_CHAR

_TRIGRAM_FIELDS = (("first", 1), ("second", 2), ("third", 3))


def tokenize(lower_text: Column) -> Column:
    """Split lowercased text into tokens of letters, numbers and underscores.

    Evaluates the input column more than once, so that ASCII text can use a regex twice as fast.
    """
    is_ascii = F.octet_length(lower_text) == F.length(lower_text)
    return F.when(
        is_ascii, F.regexp_extract_all(lower_text, F.lit(r"\w+"), 0)
    ).otherwise(F.regexp_extract_all(lower_text, F.lit(f"{TOKEN_CHAR}+"), 0))


def trigrams(tokens: Column) -> Column:
    """Return all trigrams of an array column, as structs accepted by `phrase_of`."""
    count = F.greatest(F.size(tokens) - 2, F.lit(0))
    return F.arrays_zip(
        *(F.slice(tokens, start, count).alias(name) for name, start in _TRIGRAM_FIELDS)
    )


def phrase_of(trigram: Column) -> Column:
    """Join the tokens of a struct from `trigrams` with single spaces."""
    return F.concat_ws(" ", *(trigram[name] for name, _ in _TRIGRAM_FIELDS))
