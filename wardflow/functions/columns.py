"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: Column | str) -> Column:
    """Text where the empty string stands for a missing value, as in the source database."""
    c = col_or_name(c)
    return F.when(c != F.lit(""), c)


def is_missing(c: Column | str, text: bool) -> Column:
    """True when a value is null or, for text, exactly ``''``."""
    c = col_or_name(c)
    return c.isNull() | (c == F.lit("")) if text else c.isNull()


def byte_length(c: Column | str) -> Column:
    """Length of text in bytes of UTF-8; declared widths count bytes, not characters."""
    return F.octet_length(col_or_name(c))


def strip_padding(c: Column | str) -> Column:
    """Drop the trailing spaces of fixed-width text (only spaces, not other blanks)."""
    return F.rtrim(col_or_name(c))


def violates(predicate: Column) -> Column:
    """True only when the predicate is false: a null predicate passes, as in a CHECK constraint."""
    return F.coalesce(~predicate, F.lit(False))


def add_calendar_months(ts: Column | str, months: int) -> Column:
    """Shift a timestamp by whole calendar months, keeping the time of day.

    The result drops fractions of a second. When the start is the last day of its
    month, or its day does not exist in the target month, the result falls on the
    target month's last day: 2020-02-29 10:30 plus two months is 2020-04-30 10:30 and
    2020-12-30 plus two months is 2021-02-28. Spark's ``add_months`` alone would give
    2020-04-29 for the first case, hence the explicit last-day rule.
    """
    ts = col_or_name(ts)
    day = F.to_date(ts)
    target = F.add_months(day, months)
    target = F.when(day == F.last_day(day), F.last_day(target)).otherwise(target)
    return F.make_timestamp_ntz(
        F.year(target),
        F.month(target),
        F.dayofmonth(target),
        F.hour(ts),
        F.minute(ts),
        F.second(ts),
    )


def joined_text(*parts: Column | str, sep: str) -> Column:
    """Concatenate parts with a separator; a null part counts as empty and its separator stays."""
    return F.concat_ws(sep, *[F.coalesce(col_or_name(p), F.lit("")) for p in parts])


def postal_address(street: Column | str, town: Column | str, zip_code: Column | str) -> Column:
    """``street, town, zip`` with missing parts left empty, for example ``'Elm St, , 01234'``."""
    return joined_text(street, town, zip_code, sep=", ")


def person_name(first: Column | str, last: Column | str) -> Column:
    """``first last`` with a missing part left empty."""
    return joined_text(first, last, sep=" ")


def row_struct(columns: list[str]) -> Column:
    """All columns as one struct, which orders rows by the columns in turn, nulls first."""
    return F.struct(*[F.col(c) for c in columns])


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, independent of any time zone setting."""
    ts = col_or_name(ts)
    minutes = F.unix_date(F.to_date(ts)) * F.lit(1440).cast("bigint") + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
