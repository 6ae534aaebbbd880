"""Column-level functions: text cleaning and epoch conversion."""

from hirescope.functions.text import (
    alnum_words,
    fold_key,
    letter_words,
    null_unless_matches,
    null_unless_prefix,
    state_code,
    title_case,
    trim_spaces,
    whole_number,
)
from hirescope.functions.time import epoch_to_timestamp, epoch_unit, seconds_between

__all__ = [
    "alnum_words",
    "epoch_to_timestamp",
    "epoch_unit",
    "fold_key",
    "letter_words",
    "null_unless_matches",
    "null_unless_prefix",
    "seconds_between",
    "state_code",
    "title_case",
    "trim_spaces",
    "whole_number",
]
