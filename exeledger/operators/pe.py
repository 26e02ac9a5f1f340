"""Read the four catalog facts from PE images without running them.

`inspect_pe` adds machine code, SizeOfImage and the import and export counts to
a DataFrame that carries file bodies. By default it reads them in Arrow
batches (:mod:`exeledger.operators.pe_arrow`). `inspect_pe_sql` is the same
reader as a chain of projections built only from Spark SQL functions (binary slices, hex text, higher-order functions over
small arrays), so it runs inside the JVM next to the scan, with no Python worker
and no shuffle. Intermediate values are materialised in successive projections
so that an offset read once is reused instead of being re-derived in every
expression that depends on it.

Layout follows the public PE/COFF specification; all values are little-endian:

* DOS header: ``MZ`` at 0, 4-byte offset ``e`` of the PE header at 60.
* ``PE\\0\\0`` at ``e``; file header of 20 bytes from ``e + 4`` (machine at
  ``e + 4``, section count at ``e + 6``, optional header size at ``e + 20``).
* Optional header at ``o = e + 24``: magic 0x10B (PE32) or 0x20B (PE32+),
  SizeOfImage at ``o + 56``, data directories at ``o + 96`` or ``o + 112``
  with their count in the 4 bytes before; directory 0 exports, 1 imports.
* Section table (40-byte entries) right after the optional header.

A body is valid when it has at least 64 bytes, starts with ``MZ``, ``e`` points
inside it to ``PE\\0\\0``, and the file header and optional header lie inside
it with a known magic. Directories that are absent, empty or outside every
section count 0; nothing about an invalid body ever fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binary import bytes_equal, hex_chunks, hex_le_to_long, hex_slice, u16, u32

PE_FACT_COLUMNS = ("valid", "machine", "size_of_image", "n_imports", "n_exports")

_MAGIC_PE32 = 0x10B
_MAGIC_PE32_PLUS = 0x20B
_SECTION_BYTES = 40
_IMPORT_DESCRIPTOR_BYTES = 20
# Import descriptors examined before falling back to the whole remaining body;
# the fallback keeps the count exact for unusually long tables.
_IMPORT_WINDOW = 256


def _rva_to_offset(sections: Column, rva: Column) -> Column:
    """File offset of a relative virtual address, or null if no section holds it."""
    hit = F.get(
        F.filter(
            sections,
            lambda s: (s["va"] <= rva) & (rva < s["va"] + F.greatest(s["vsize"], s["rsize"])),
        ),
        0,
    )
    return F.when(rva > 0, rva - hit["va"] + hit["raw"])


def _count_import_descriptors(content: Column, off: Column, n: Column, window: Column) -> Column:
    """Descriptors before the first all-zero one, looking at `window` bytes."""
    chunks = hex_chunks(hex_slice(content, off, window), 2 * _IMPORT_DESCRIPTOR_BYTES)
    zero_at = F.array_position(chunks, "0" * (2 * _IMPORT_DESCRIPTOR_BYTES))
    return zero_at, F.size(chunks)


def inspect_pe(df: DataFrame, content: str = "content", engine: str = "arrow") -> DataFrame:
    """Add `valid`, `machine`, `size_of_image`, `n_imports`, `n_exports`.

    All but `valid` are null for bodies that are not valid PE images.
    ``engine="arrow"`` (the default, and the faster one measured) reads the
    headers in Arrow batches on Python workers; ``engine="sql"`` reads them
    with Spark SQL expressions only, for deployments without Python workers.
    """
    if engine == "arrow":
        from .pe_arrow import inspect_pe_arrow

        return inspect_pe_arrow(df, content)
    return inspect_pe_sql(df, content)


def inspect_pe_sql(df: DataFrame, content: str = "content") -> DataFrame:
    """Spark-SQL-only form of :func:`inspect_pe`."""
    c = F.col(content)
    tmp = "__pe_"

    def t(name: str) -> Column:
        return F.col(tmp + name)

    df = df.withColumns(
        {
            tmp + "n": F.coalesce(F.octet_length(c), F.lit(0)).cast("long"),
            tmp + "e": F.when(
                (F.octet_length(c) >= 64) & bytes_equal(c, F.lit(0).cast("long"), b"MZ"),
                u32(c, F.lit(60).cast("long")),
            ),
        }
    )
    df = df.withColumns(
        {
            tmp + "sig": bytes_equal(c, t("e"), b"PE\x00\x00"),
            tmp + "o": t("e") + 24,
            tmp + "opt_size": u16(c, t("e") + 20),
        }
    )
    df = df.withColumn(
        tmp + "magic",
        F.when(t("sig") & (t("o") <= t("n")), u16(c, t("o"))),
    )
    valid = (
        t("sig")
        & (t("o") <= t("n"))
        & (t("o") + t("opt_size") <= t("n"))
        & t("magic").isin(_MAGIC_PE32, _MAGIC_PE32_PLUS)
    )
    df = df.withColumn(tmp + "valid", F.coalesce(valid, F.lit(False)))
    dd_off = t("o") + F.when(t("magic") == _MAGIC_PE32, 96).otherwise(112)
    df = df.withColumns(
        {
            tmp + "machine": F.when(t("valid"), u16(c, t("e") + 4).cast("int")),
            tmp + "size_of_image": F.when(t("valid"), u32(c, t("o") + 56)),
            tmp + "nsec": F.when(t("valid"), u16(c, t("e") + 6)),
            tmp + "sec_off": t("o") + t("opt_size"),
            tmp + "dd_off": dd_off,
            tmp + "dd_count": F.when(t("valid"), u32(c, dd_off - 4)),
        }
    )

    # Section table: only entries that lie wholly inside the body are read.
    readable = F.least(t("nsec"), F.floor((t("n") - t("sec_off")) / _SECTION_BYTES))

    def section(i: Column) -> Column:
        base = t("sec_off") + i * _SECTION_BYTES
        return F.struct(
            u32(c, base + 8).alias("vsize"),
            u32(c, base + 12).alias("va"),
            u32(c, base + 16).alias("rsize"),
            u32(c, base + 20).alias("raw"),
        )

    def directory(k: int, part: int) -> Column:
        return F.when(t("dd_count") > k, u32(c, t("dd_off") + 8 * k + 4 * part))

    df = df.withColumns(
        {
            tmp + "sections": F.when(
                t("valid") & (readable > 0),
                F.transform(F.sequence(F.lit(0).cast("long"), readable - 1), section),
            ),
            tmp + "exp_rva": directory(0, 0),
            tmp + "exp_size": directory(0, 1),
            tmp + "imp_rva": directory(1, 0),
            tmp + "imp_size": directory(1, 1),
        }
    )
    df = df.withColumns(
        {
            tmp + "imp_off": F.when(
                t("imp_size") > 0, _rva_to_offset(t("sections"), t("imp_rva"))
            ),
            tmp + "exp_off": F.when(
                t("exp_size") > 0, _rva_to_offset(t("sections"), t("exp_rva"))
            ),
        }
    )

    # Imports: a short window settles almost every image; the full remainder of
    # the body is scanned only when the window holds no terminating descriptor.
    win_zero, win_size = _count_import_descriptors(
        c, t("imp_off"), t("n"), F.lit(_IMPORT_WINDOW * _IMPORT_DESCRIPTOR_BYTES).cast("long")
    )
    full_zero, full_size = _count_import_descriptors(c, t("imp_off"), t("n"), t("n"))
    n_imports = (
        F.when(t("imp_off").isNull(), 0)
        .when(win_zero > 0, win_zero - 1)
        .when(full_zero > 0, full_zero - 1)
        .otherwise(full_size)
    )

    # Export directory fields.
    eo = t("exp_off")
    df = df.withColumns(
        {
            tmp + "n_imports": F.when(t("valid"), n_imports.cast("int")),
            tmp + "nf": u32(c, eo + 20),
            tmp + "nn": u32(c, eo + 24),
            tmp + "at_off": _rva_to_offset(t("sections"), u32(c, eo + 28)),
            tmp + "ot_off": _rva_to_offset(t("sections"), u32(c, eo + 36)),
        }
    )
    # Address table entries (4 bytes) and name ordinals (2 bytes), clipped to the body.
    addr_chunks = hex_chunks(hex_slice(c, t("at_off"), t("nf") * 4), 8)
    ord_chunks = hex_chunks(hex_slice(c, t("ot_off"), t("nn") * 2), 4)
    df = df.withColumns(
        {
            tmp + "nonzero": F.array_compact(
                F.transform(addr_chunks, lambda x, i: F.when(x != "00000000", i.cast("long")))
            ),
            tmp + "ordinals": F.transform(ord_chunks, hex_le_to_long),
        }
    )
    # One export per name, plus one per non-zero address no name refers to.
    n_exports = F.when(
        eo.isNull() | t("nf").isNull(), F.lit(0)
    ).otherwise(
        F.least(t("nn"), F.size(t("ordinals")).cast("long"))
        + F.size(F.array_except(t("nonzero"), t("ordinals")))
    )
    df = df.withColumns(
        {
            "valid": t("valid"),
            "machine": t("machine"),
            "size_of_image": t("size_of_image"),
            "n_imports": t("n_imports"),
            "n_exports": F.when(t("valid"), n_exports.cast("int")),
        }
    )
    return df.drop(*[name for name in df.columns if name.startswith(tmp)])


def architecture(machine: Column) -> Column:
    """Catalog architecture of a machine code: x32, x64 or null."""
    return F.when(machine == 0x014C, "x32").when(machine == 0x8664, "x64")
