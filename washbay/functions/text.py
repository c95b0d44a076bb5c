"""Text expressions: which characters count as letters, and stripping the rest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by stripping: ASCII letters and the space, or letters of any script and the space.
ASCII_KEEP = "[^a-zA-Z ]"
UNICODE_KEEP = "[^\\p{L} ]"
ASCII_LETTER = "[a-zA-Z]"
UNICODE_LETTER = "\\p{L}"


def non_letter_pattern(unicode_letters: bool = False) -> str:
    return UNICODE_KEEP if unicode_letters else ASCII_KEEP


def letter_pattern(unicode_letters: bool = False) -> str:
    return UNICODE_LETTER if unicode_letters else ASCII_LETTER


def strip_non_letters(c: Column, unicode_letters: bool = False) -> Column:
    """Delete every character other than a letter or the space; NULL stays NULL, no trimming."""
    return F.regexp_replace(c, non_letter_pattern(unicode_letters), "")


def has_non_letter(c: Column, unicode_letters: bool = False) -> Column:
    return c.rlike(non_letter_pattern(unicode_letters))


def has_letter(c: Column, unicode_letters: bool = False) -> Column:
    return c.rlike(letter_pattern(unicode_letters))
