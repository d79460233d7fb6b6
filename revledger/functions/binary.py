"""Reading fixed-width binary layouts with built-in column expressions.

All offsets are 0-based byte offsets, as in file-format descriptions; Spark's
``substr`` is 1-based, which these helpers hide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pos(offset) -> Column:
    return (offset if isinstance(offset, Column) else F.lit(offset)) + F.lit(1)


def byte_slice(data: Column, offset, width) -> Column:
    """``width`` bytes of a binary column starting at 0-based ``offset``."""
    w = width if isinstance(width, Column) else F.lit(width)
    return data.substr(_pos(offset), w)


def held(build: Callable[[Column], Column], **values: Column) -> Column:
    """``build(s)``, where the struct ``s`` has the values, each worked out once.

    A lambda that names a binary column of the row copies its bytes for every element, which
    takes time that grows with the square of a file's size. A variable of an outer lambda doesn't.
    """
    return F.transform(F.array(F.struct(*[v.alias(k) for k, v in values.items()])), build)[0]


def byte_at(data: Column, offset) -> Column:
    """The unsigned value of one byte, null beyond the end."""
    one = byte_slice(data, offset, 1)
    return F.when(F.length(one) == 1, F.conv(F.hex(one), 16, 10).cast("int"))


def le_uint(data: Column, offset: int, width: int) -> Column:
    """Unsigned little-endian integer of ``width`` bytes at ``offset``.

    The caller guarantees that the bytes exist (check the content length).
    """
    digits = [F.hex(byte_slice(data, offset + i, 1)) for i in reversed(range(width))]
    return F.conv(F.concat(*digits), 16, 10).cast("bigint")


def latin1(data: Column) -> Column:
    """Decode bytes one-to-one as ISO-8859-1, which never fails.

    ASCII fields decode exactly; stray legacy bytes become single characters
    instead of aborting the job.
    """
    return F.decode(data, "ISO-8859-1")


def field_text(data: Column, offset, width) -> Column:
    """A fixed-width text field, untrimmed."""
    return latin1(byte_slice(data, offset, width))


SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def parse_signed(text: Column) -> Column:
    """Space-trimmed signed integer, or null when the text is not one."""
    t = F.trim(text)
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))
