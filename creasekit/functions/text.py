"""Text and document-field expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strings that the source uses for "no value".
NULL_TOKENS = ("", "null")


def null_if_token(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when ``c`` is one of ``tokens``, else ``c``."""
    return F.when(~c.isin(*tokens), c)


def null_tokens_deep(c: Column, dtype: T.DataType,
                     tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Apply :func:`null_if_token` to every string leaf of a nested value.

    Struct fields, array elements and map values are rewritten; map keys are
    kept because a map key cannot be NULL.
    """
    if isinstance(dtype, T.StringType):
        return null_if_token(c, tokens)
    if isinstance(dtype, T.StructType):
        fields = [null_tokens_deep(c.getField(f.name), f.dataType, tokens).alias(f.name)
                  for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        if not _has_string(dtype.elementType):
            return c
        return F.transform(c, lambda e: null_tokens_deep(e, dtype.elementType, tokens))
    if isinstance(dtype, T.MapType):
        if not _has_string(dtype.valueType):
            return c
        return F.transform_values(c, lambda k, v: null_tokens_deep(v, dtype.valueType, tokens))
    return c


def _has_string(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_string(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_string(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_string(dtype.valueType)
    return False


def season_year(season: Column) -> Column:
    """Integer of the season label's first four characters (``2009/10`` gives 2009)."""
    return F.substring(season, 1, 4).try_cast("int")


def capitalize_first(c: Column) -> Column:
    """First letter upper case, the rest lower case (``FIELD`` gives ``Field``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def match_result(winner: Column, result: Column) -> Column:
    """``Result Declared`` with a winner; else ``Tie``, ``No Result`` or the result text."""
    return (F.when(winner.isNotNull(), F.lit("Result Declared"))
             .when(result == "tie", F.lit("Tie"))
             .when(result == "no result", F.lit("No Result"))
             .otherwise(result))


def first_date(dates: Column) -> Column:
    """The match day: the first element of ``info.dates`` as a date."""
    return F.try_to_date(F.get(dates, 0))


def has_key(m: Column, key: str) -> Column:
    """True when map ``m`` holds ``key``; false for a NULL map."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def key_value(m: Column, key: str) -> Column:
    """Value of ``key`` in map ``m``, 0 when absent."""
    return F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(0))
