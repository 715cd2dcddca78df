"""Column-level functions: exact rounding, dimension labels and text helpers."""

from bookmart.functions.labels import (
    century_label,
    century_label_short,
    decade_label,
    language_name_short,
)
from bookmart.functions.numeric import (
    mean_rounded,
    round_ratio,
    stddev_rounded,
    to_units,
    units_to_value,
    whole_year,
)
from bookmart.functions.text import author_names, preview, tokens

__all__ = [
    "author_names",
    "century_label",
    "century_label_short",
    "decade_label",
    "language_name_short",
    "mean_rounded",
    "preview",
    "round_ratio",
    "stddev_rounded",
    "to_units",
    "tokens",
    "units_to_value",
    "whole_year",
]
