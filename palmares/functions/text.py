"""Locale-independent text normalisation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

_LATIN_LETTERS = [chr(code) for code in range(0xC0, 0x250) if chr(code).islower()]
_ACCENTED = "".join(
    letter for letter in _LATIN_LETTERS if normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in _ACCENTED)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " {2,}", " ")


def fold_accents(text: Column | str) -> Column:
    """Lowercase the text and strip both precomposed and combining accents from Latin letters."""
    lower = F.lower(text)
    unaccented = regexp_replace(translate(lower, _ACCENTED, _UNACCENTED), r"\p{Mn}", "")
    return when(length(text) == octet_length(text), lower).otherwise(unaccented)
