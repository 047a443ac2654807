"""Text identifiers as bytes, for the way between tasks.

Most identifiers are hexadecimal digests, which take half the space as bytes; the fast compression of
moving data doesn't find that half. Any other text keeps its own bytes. A last byte tells the two apart,
so two identifiers are equal as bytes exactly if their texts are, and each text comes back as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIGITS, _TEXT = bytearray(b"\x00"), bytearray(b"\x01")


def _once(value: Column, convert: Callable[[Column], Column]) -> Column:
    """``convert(value)`` with ``value`` named once, so that nested conversions don't multiply in a query plan."""
    return F.get(F.transform(F.array(value), convert), F.lit(0))


def to_bytes(text: Column) -> Column:
    def convert(t: Column) -> Column:
        digits = F.unhex(t)
        return F.when(F.lower(F.hex(digits)) == t, F.concat(digits, F.lit(_DIGITS))).otherwise(
            F.concat(t.cast("binary"), F.lit(_TEXT))
        )

    return _once(text, convert)


def to_text(packed: Column) -> Column:
    def convert(p: Column) -> Column:
        value = p.substr(F.lit(1), F.length(p) - 1)
        return F.when(F.substring(p, -1, 1) == F.lit(_DIGITS), F.lower(F.hex(value))).otherwise(value.cast("string"))

    return _once(packed, convert)


def _convert(df: DataFrame, kind: type[T.DataType], convert: Callable[[Column], Column], but: Sequence[str] = ()) -> DataFrame:
    ids = [f.name for f in df.schema.fields if f.name.endswith("_id") and isinstance(f.dataType, kind) and f.name not in but]
    return df.withColumns({c: convert(F.col(c)) for c in ids}) if ids else df


def pack_ids(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """``df`` with its text columns named ``*_id`` as bytes, apart from those in ``but``."""
    return _convert(df, T.StringType, to_bytes, but)


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` with the columns that ``pack_ids`` turned into bytes as text again."""
    return _convert(df, T.BinaryType, to_text)
