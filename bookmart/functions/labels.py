"""Label rules of the language and publication-year dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names used by the incremental language step: only these three codes
# are named there, every other new code is named by itself.
SHORT_LANGUAGE_NAMES = {"eng": "English", "spa": "Spanish", "jpn": "Japanese"}


def decade_label(year: Column) -> Column:
    """floor(year / 10) * 10 followed by 's': -725 -> '-730s', 5 -> '0s'."""
    return F.concat((year - F.pmod(year, F.lit(10))).cast("string"), F.lit("s"))


def century_label(year: Column) -> Column:
    """BC below 0, '1st Millennium' to 999, '11th'..'20th' per hundred years, '21st' from 2000."""
    hundreds = (F.call_function("div", year, F.lit(100)) + F.lit(1)).cast("string")
    return (
        F.when(year.isNull(), F.lit(None).cast("string"))
        .when(year < 0, F.lit("BC"))
        .when(year <= 999, F.lit("1st Millennium"))
        .when(year <= 1999, F.concat(hundreds, F.lit("th")))
        .otherwise(F.lit("21st"))
    )


def century_label_short(year: Column) -> Column:
    """The incremental step's two-value rule: '20th' below 2000, else '21st'."""
    return F.when(year.isNull(), F.lit(None).cast("string")).when(year < 2000, F.lit("20th")).otherwise(F.lit("21st"))


def language_name_short(code: Column) -> Column:
    """The incremental step's naming: eng, spa and jpn named, any other code is its own name."""
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for k, v in SHORT_LANGUAGE_NAMES.items():
        expr = expr.when(code == F.lit(k), F.lit(v))
    return expr.otherwise(code)
