"""String matching and labelling for Windows management data. Most comparisons are case-insensitive."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName


def trim_or_empty(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, treating null as an empty string."""
    return F.trim(F.coalesce(text, F.lit("")))


def name_key(text: ColumnOrName) -> Column:
    """Normalize a manually entered name or address to a trimmed, lowercase, non-null comparison key."""
    return F.lower(trim_or_empty(text))


def unpadded(text: ColumnOrName) -> Column:
    """Lowercase the text and strip trailing spaces to match the site database's comparison rules."""
    return F.lower(F.rtrim(text))


def equals_unpadded(text: ColumnOrName, value: str) -> Column:
    """Check whether the text equals ``value``, ignoring case and trailing spaces."""
    return unpadded(text) == value.rstrip(" ").lower()


def is_one_of(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case."""
    return F.lower(text).isin([value.lower() for value in values])


def mentions(text: ColumnOrName, *phrases: str) -> Column:
    """Check whether the text contains any of the phrases as a literal substring, ignoring case."""
    lowered = F.lower(text)
    return reduce(
        operator.or_,
        (lowered.contains(phrase.lower()) for phrase in phrases),
        F.lit(False),
    )


def find_phrases(text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Return the distinct phrases found in the text, with their casing as given in ``phrases``."""
    return F.array_compact(
        F.array(
            *[
                F.when(mentions(text, phrase), phrase)
                for phrase in dict.fromkeys(phrases)
            ]
        )
    )


def classify_by_substring(
    text: ColumnOrName, rules: Iterable[tuple[str, str]], default: Column
) -> Column:
    """Return the label of the first matching (substring, label) rule, ignoring case, or ``default``."""
    lowered = F.lower(text)
    return F.coalesce(
        *[
            F.when(lowered.contains(substring.lower()), name)
            for substring, name in rules
        ],
        default,
    )


def label(code: Column, labels: Mapping[int, str] | Mapping[str, str]) -> Column:
    """Look up the label for a code stored as a number or decimal string. Unknown codes return null."""
    lookup = F.from_json(F.lit(json.dumps(labels)), "map<string,string>")
    return F.try_element_at(lookup, code.cast("string"))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse a string of one to ``max_digits`` (at most nine) digits as an integer; otherwise return null."""
    return F.when(matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("int"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_true(flag: ColumnOrName) -> Column:
    """Return the boolean flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))
