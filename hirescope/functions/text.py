"""Column expressions for cleaning and normalising text.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that start a new word for title case: space, underscore, slash and hyphen.
TITLE_CASE_DELIMITERS = " _/-"

# A postal code the loads keep: 3 to 10 ASCII letters, digits, spaces or hyphens, whole value.
POSTAL_CODE_PATTERN = r"\A[0-9A-Za-z -]{3,10}\z"

# A two-letter state code at the end of a location.
STATE_CODE_PATTERN = r"\A[A-Za-z]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; a blank value becomes '' (not NULL).

    Spark's ``trim`` removes the space character alone, so tabs, newlines and non-breaking
    spaces are kept as data.
    """
    return F.trim(_col(c))


def title_case(c: Column | str, delimiters: str = TITLE_CASE_DELIMITERS) -> Column:
    """Upper-case the first character of every run between delimiters and lower-case the rest.

    'FULL_TIME' gives 'Full_Time' and 'MID-SENIOR level' gives 'Mid-Senior Level'. The text is
    split just after each delimiter (the delimiter stays with its word), each piece is cased and
    the pieces are joined back, so the length never changes.
    """
    splitter = "(?<=[" + re.escape(delimiters) + "])"
    pieces = F.split(_col(c), splitter, -1)
    cased = F.transform(
        pieces,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(w.substr(F.lit(2), F.length(w)))),
    )
    return F.array_join(cased, "")


def null_unless_matches(c: Column | str, pattern: str = POSTAL_CODE_PATTERN) -> Column:
    """The trimmed value if the whole of it matches ``pattern``, else NULL. NULL stays NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(pattern), t)


def null_unless_prefix(c: Column | str, prefix: str = "http") -> Column:
    """The value unchanged if it starts with ``prefix`` in any case, else NULL; no trimming."""
    v = _col(c)
    return F.when(v.ilike(prefix.replace("%", r"\%").replace("_", r"\_") + "%"), v)


def fold_key(c: Column | str) -> Column:
    """Trimmed, lower-cased text: the comparison key of case-insensitive names and tokens."""
    return F.lower(trim_spaces(c))


def letter_words(c: Column | str, min_letters: int = 1) -> Column:
    """Lower-cased maximal runs of Unicode letters of at least ``min_letters`` letters."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"\p{L}{%d,}" % min_letters), 0)


def alnum_words(c: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)


def state_code(location: Column | str) -> Column:
    """Upper-cased two-letter code after the last comma of the trimmed location, else NULL."""
    tail = trim_spaces(F.substring_index(trim_spaces(location), ",", -1))
    has_comma = F.instr(_col(location), ",") > 0
    return F.when(has_comma & tail.rlike(STATE_CODE_PATTERN), F.upper(tail))


def whole_number(text: Column) -> Column:
    """A number written as text as BIGINT: '12' and '12.0' read as 12, any other fraction or text
    that is no number fails the job."""
    number = text.cast("decimal(38,15)")
    broken = F.raise_error(F.concat(F.lit("not a whole number: "), text)).cast("bigint")
    return F.when(text.isNotNull(), F.when(number == F.floor(number), number.cast("bigint")).otherwise(broken))
