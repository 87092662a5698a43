"""Tokenization on single spaces, with no trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    lit,
    octet_length,
    replace,
    split,
    zip_with,
)


def split_tokens(text: Column | str = "text") -> Column:
    """Split text into tokens. Empty tokens are kept, so empty text has one token; null text returns null."""
    return split(text, " ", -1)


def distinct_tokens(text: Column | str = "text") -> Column:
    """Return the distinct tokens of the text."""
    return array_distinct(split_tokens(text))


def token_bigrams(text: Column | str = "text") -> Column:
    """Return each pair of consecutive tokens joined by a space. Single-token text returns an empty array."""
    tokens = split_tokens(text)
    left_tokens, right_tokens = (
        F.slice(tokens, start, array_size(tokens) - 1) for start in (1, 2)
    )
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat(left, lit(" "), right)
    )


def token_count(text: Column | str = "text") -> Column:
    """Return the number of tokens, or 0 for null text."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return coalesce(n_spaces + 1, lit(0)).cast("long")
