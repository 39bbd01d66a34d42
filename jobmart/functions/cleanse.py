"""Column-level cleansing: fills, sentinels, lenient casts, bands and time helpers.

Everything here returns a Spark ``Column`` or applies one ``select``/``withColumns``
so that the expressions stay inside whole-stage code generation.  Casts are
written to give NULL on bad input under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Token that stands for "unknown" in text columns.
NA = "N/A"

# Number text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding spaces are trimmed before matching.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_text(df: DataFrame, token: str = NA, cols: Iterable[str] | None = None) -> DataFrame:
    """NULL becomes ``token`` in every string column (or in ``cols``)."""
    if cols is None:
        return df.na.fill(token)
    return df.na.fill(token, subset=list(cols))


def replace_sentinels(df: DataFrame, sentinels: Mapping[str, Iterable[str]],
                      token: str = NA) -> DataFrame:
    """Exact placeholder values become ``token``; no trimming or case folding."""
    return df.withColumns({
        c: F.when(F.col(c).isin(list(vs)), F.lit(token)).otherwise(F.col(c))
        for c, vs in sentinels.items()})


def number_value(c: str | Column) -> Column:
    """Number text (spaces trimmed, decimals or exponent allowed) as a double, else NULL."""
    t = F.trim(col_of(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def truncated(c: str | Column, to: str | T.DataType = "int") -> Column:
    """Number text truncated toward zero into an integer type; other text and overflow NULL."""
    return number_value(c).try_cast(to)


def as_float(c: str | Column) -> Column:
    """Number text as a 32-bit float; other text NULL."""
    return number_value(c).cast("float")


def epoch_seconds(c: str | Column) -> Column:
    """Number text read as whole epoch seconds (bigint), NULL if not a number."""
    return truncated(c, "bigint")


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Whole epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(col_of(seconds))


def utc_date_of_seconds(seconds: str | Column) -> Column:
    """Calendar date in UTC of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(seconds) / F.lit(86400)).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of a timestamp, independent of the session time zone."""
    return utc_date_of_seconds(F.unix_seconds(col_of(ts)))


def utc_month_of_epoch_millis(c: str | Column) -> Column:
    """'yyyy-MM' in UTC of epoch-millisecond number text; NULL when not a number."""
    ms = number_value(c)
    day = F.date_from_unix_date(F.floor(ms / F.lit(86400000.0)).try_cast("int"))
    return F.date_format(day, "yyyy-MM")


def size_band(size: str | Column) -> Column:
    """Company size code to a band: 0-2 small, 3-5 medium, 6 and up large, else N/A."""
    s = col_of(size)
    return (F.when(s.between(0, 2), "small")
            .when(s.between(3, 5), "medium")
            .when(s >= 6, "large")
            .otherwise(NA))


def fits_int(c: str | Column) -> Column:
    """True when a bigint value lies in the 32-bit integer range; overflow is false."""
    return col_of(c).between(INT_MIN, INT_MAX)


def midpoint(hi: str | Column, lo: str | Column) -> Column:
    """(hi + lo) / 2 in double from number text, NULL if either bound is not a number."""
    return (number_value(hi) + number_value(lo)) / F.lit(2.0)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep exactly the schema's columns, in its order, cast to its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for {schema.simpleString()}: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def desc_nulls_low(c: str | Column) -> list[Column]:
    """Ascending sort key that orders a numeric column from greatest to least, NULL last."""
    x = col_of(c)
    return [x.isNull().cast("int"), -x.cast("double")]
