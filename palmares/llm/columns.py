"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# Matches one or more characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(
    text: Column | str, pattern: str = WHITESPACE_TOKEN_PATTERN
) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A to Z, using ``lower`` as a fast path for all-ASCII text."""
    all_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(all_ascii, lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    An expression referenced inside a lambda is otherwise re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` through ``last``, or an empty array if ``last < first``."""
    first = lit(first)
    return when(last >= first, sequence(first, last)).otherwise(array())


def hash_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact key for joining per-document results back to their source rows.

    The text hash distinguishes rows with duplicate or null ids, and the struct is null-safe in joins.
    """
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
