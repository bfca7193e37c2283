"""Text cleaning and tokenization with Spark's built-in string functions.

Only ASCII characters count as digits, punctuation or whitespace. All other characters, including accents and
non-breaking spaces, are treated as part of a word.
"""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_MARKS = "?!."
WHITESPACE = " \t\n\x0b\f\r"

_PUNCTUATION = re.escape(
    "".join(char for char in string.punctuation if char not in SENTENCE_MARKS)
)
# Match everything up to and including the next tag. Matching only the tag would rescan to the end of the line
# from every unclosed ``<``, which takes quadratic time.
_NEXT_TAG_PATTERN = r"\G((?:[^<]++|<[^>\n]*+(?!>))*+)<[^>\n]*+>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text, such as that of an unreadable file, with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_html_tags(text: Column | str) -> Column:
    """Replace each span from ``<`` to the next ``>`` on the same line with a space."""
    return F.regexp_replace(text, _NEXT_TAG_PATTERN, "$1 ")


def count_html_tags(text: Column | str) -> Column:
    """Count the spans that :func:`strip_html_tags` replaces."""
    return F.regexp_count(text, F.lit(_NEXT_TAG_PATTERN))


def strip_digits(text: Column | str) -> Column:
    """Replace each run of digits with a space."""
    return F.regexp_replace(text, "[0-9]+", " ")


def strip_punctuation(text: Column | str) -> Column:
    """Replace each punctuation character other than ``?``, ``!`` and ``.`` with a space."""
    return F.regexp_replace(text, f"[{_PUNCTUATION}]", " ")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(text, f"[{WHITESPACE}]+", " ")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_non_words(text: Column | str) -> Column:
    """Replace tags with spaces, then digits and punctuation in a single pass. Whitespace is not collapsed."""
    return F.regexp_replace(strip_html_tags(text), f"[0123456789{_PUNCTUATION}]+", " ")


def clean_text(text: Column | str) -> Column:
    """Keep only words and sentence terminators, and collapse whitespace. Case is preserved; null becomes empty."""
    return collapse_whitespace(strip_non_words(null_to_empty(text)))


def split_into_sentences(cleaned_text: Column | str) -> Column:
    """Split cleaned text at every space that follows a sentence terminator, including after abbreviations."""
    return F.array_remove(
        F.split(F.trim(cleaned_text), f" (?<=[{SENTENCE_MARKS}] )"), ""
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and remove sentence terminators, so that ``Good.Bad`` becomes ``goodbad``."""
    return F.regexp_replace(F.lower(text), f"[{SENTENCE_MARKS}]", "")


def tokens(text: Column | str) -> Column:
    """Normalize the text and split it into words, in document order."""
    return F.array_remove(F.split(normalize_text(text), f"[{WHITESPACE}]+"), "")


def remove_stop_words(words: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove exact matches of the stop words from an array of words."""
    return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))


def file_stem(file_name: Column | str) -> Column:
    """Return the file name up to the first dot, which is used as the document name."""
    return F.substring_index(file_name, ".", 1)
