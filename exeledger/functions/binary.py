"""Column expressions that read little-endian integers out of a binary column.

Everything here is a built-in Spark expression, so header reading stays in the
JVM and never ships file bodies to a Python worker. Offsets are 0-based byte
positions given as long Columns; a read that would run past the end of the
content yields null instead of failing, because malformed files are expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_bounds(content: Column, off: Column, width) -> Column:
    """True when `width` bytes starting at `off` lie inside `content`."""
    return off.isNotNull() & (off >= 0) & (off + width <= F.octet_length(content))


def _pos(off: Column) -> Column:
    # substr wants a 1-based int position; only evaluated behind in_bounds.
    return (off + 1).cast("int")


def uint_le(content: Column, off: Column, width: int) -> Column:
    """Unsigned little-endian integer of `width` (1-7) bytes at `off`, as a long."""
    pos = _pos(off)
    digits = [F.hex(F.substr(content, pos + k, F.lit(1))) for k in reversed(range(width))]
    value = F.conv(F.concat(*digits), 16, 10).cast("long")
    return F.when(in_bounds(content, off, width), value)


def u16(content: Column, off: Column) -> Column:
    return uint_le(content, off, 2)


def u32(content: Column, off: Column) -> Column:
    return uint_le(content, off, 4)


def bytes_equal(content: Column, off: Column, expected: bytes) -> Column:
    """True when the bytes at `off` equal `expected`; false when out of range."""
    width = len(expected)
    same = F.substr(content, _pos(off), F.lit(width)) == F.lit(bytearray(expected))
    return F.when(in_bounds(content, off, width), same).otherwise(F.lit(False))


def hex_slice(content: Column, off: Column, length: Column) -> Column:
    """Upper-case hex text of `length` bytes from `off`, clipped to the content."""
    avail = F.least(length, F.octet_length(content) - off)
    ok = off.isNotNull() & (off >= 0) & (off < F.octet_length(content)) & (avail > 0)
    return F.when(ok, F.hex(F.substr(content, _pos(off), avail.cast("int")))).otherwise(F.lit(""))


def hex_chunks(hex_text: Column, chars: int) -> Column:
    """Split hex text into consecutive aligned chunks of `chars` characters.

    A trailing partial chunk is dropped, so a chunk is always a whole record.
    """
    return F.regexp_extract_all(hex_text, F.lit("[0-9A-F]{%d}" % chars), 0)


def hex_le_to_long(chunk: Column) -> Column:
    """Value of a little-endian hex chunk (2, 4 or 8 hex digits) as a long."""
    # Reverse byte order: pairs of digits read back to front.
    n = 8  # at most four bytes are decoded this way
    pairs = [F.substr(chunk, F.lit(i + 1), F.lit(2)) for i in range(n - 2, -2, -2)]
    return F.conv(F.concat(*pairs), 16, 10).cast("long")
