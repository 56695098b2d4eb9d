"""Column-level cleaning functions.

All of them build Catalyst expressions from built-in functions, so they stay
inside whole-stage code generation.  They use the ``try_`` forms of casts and
parsers: bad input becomes NULL instead of failing the job, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType, StructType, TimestampType

from paddock.plans.entities import MARKER

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "HH:mm:ss"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, dtype: DataType | str) -> Column:
    """Cast that yields NULL for values that do not convert or overflow."""
    return _col(c).try_cast(dtype)


def number_text(c: str | Column) -> Column:
    """Text that is a decimal number; anything else, such as ``12d`` or
    ``NaN``, becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c)


def marker_to_null(c: str | Column, marker: str = MARKER) -> Column:
    """A cell exactly equal to the marker becomes NULL; every other value,
    NULL included, is kept."""
    c = _col(c)
    return F.when(c.isNotNull() & ~c.cast("string").eqNullSafe(F.lit(marker)), c)


def marker_to_default(c: str | Column, dtype: DataType | str, default: str = "0",
                      marker: str = MARKER) -> Column:
    """A marker cell becomes the number ``default``; the result is converted to ``dtype``
    and text that does not convert gives NULL.  NULL stays NULL."""
    text = _col(c).cast("string")
    return number_text(F.when(text == F.lit(marker), F.lit(default)).otherwise(text)).try_cast(dtype)


def replace_text(c: str | Column, old: str, new: str) -> Column:
    """Replaces every occurrence of a literal substring."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to DATE; the marker, NULL and impossible dates give NULL."""
    return F.try_to_date(_col(c).cast("string"), fmt)


def combine_date_time(date: str | Column, time: str | Column, marker: str = MARKER) -> Column:
    """The UTC timestamp of a parsed DATE and a time-of-day text, whatever the
    session's time zone.

    The marker time gives midnight of the date; a NULL date, a NULL time or a
    time that does not parse gives NULL.
    """
    t = _col(time)
    tod = F.when(t == F.lit(marker), F.lit("00:00:00")).otherwise(t)
    text = F.concat(F.date_format(_col(date), DATE_FORMAT), F.lit(" "), tod, F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(f"{DATE_FORMAT} {TIME_FORMAT}X"))


def join_date_time(date: str | Column, time: str | Column, marker: str = MARKER) -> Column:
    """As :func:`combine_date_time`, but as text, ``yyyy-MM-dd HH:mm:ss``."""
    t = _col(time)
    tod = F.when(t == F.lit(marker), F.lit("00:00:00")).otherwise(t)
    return F.when(combine_date_time(date, time, marker).isNotNull(),
                  F.concat(F.date_format(_col(date), DATE_FORMAT), F.lit(" "), tod))


def to_declared(c: str | Column, source: DataType, target: DataType) -> Column:
    """Converts a raw column to its declared type without failing.

    Text becomes a date by the ``yyyy-MM-dd`` pattern; everything else goes
    through ``try_cast``.
    """
    if source == target:
        return _col(c)
    if isinstance(target, DateType) and isinstance(source, StringType):
        return parse_date(c)
    if isinstance(target, TimestampType) and isinstance(source, StringType):
        return F.try_to_timestamp(_col(c), F.lit(f"{DATE_FORMAT} {TIME_FORMAT}"))
    if isinstance(target, NumericType) and isinstance(source, StringType):
        number = try_cast(number_text(c), target)
        if isinstance(target, IntegralType):
            # most cells are written as Spark writes the number, and need no pattern
            plain = try_cast(c, target)
            return F.when(plain.cast("string") == _col(c), plain).otherwise(number)
        return number
    return try_cast(c, target)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Casts the named columns (``try_cast``) in one projection, keeping order."""
    return df.select(*[
        try_cast(f.name, types[f.name]).alias(f.name) if f.name in types else F.col(f.name)
        for f in df.schema.fields
    ])


def narrow_long_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Casts every BIGINT column to INT except the exempted ones, by name.
    Values outside the INT range become NULL."""
    keep = set(keep)
    return df.select(*[
        try_cast(f.name, "int").alias(f.name)
        if f.dataType.simpleString() == "bigint" and f.name not in keep else F.col(f.name)
        for f in df.schema.fields
    ])


def conform(df: DataFrame, schema: StructType, exprs: Mapping[str, Column] | None = None) -> DataFrame:
    """Selects ``schema``'s columns by name, in declared order and types.

    ``exprs`` overrides the expression of some columns (already cleaned);
    every other column is converted from its raw type with ``to_declared``.
    Matching is by name, so a raw file's column order does not matter.
    """
    exprs = dict(exprs or {})
    raw = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        if f.name in exprs:
            e = exprs[f.name]
        else:
            if f.name not in raw:
                raise ValueError(f"column {f.name!r} is missing from the input {sorted(raw)}")
            e = to_declared(f.name, raw[f.name], f.dataType)
        out.append(_align(e, f.dataType).alias(f.name))
    return df.select(*out)


def _align(e: Column, dtype: DataType) -> Column:
    # A final try_cast pins the declared type; it is a no-op when the
    # expression already has that type.
    return e.try_cast(dtype)
