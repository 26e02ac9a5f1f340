"""Plain-Python PE reader used only as an independent check of inspect_pe,
plus a builder of small synthetic PE images for edge-case tests."""

from __future__ import annotations

import struct


def read_pe(data: bytes | None):
    """Return (valid, machine, size_of_image, n_imports, n_exports)."""
    if data is None:
        return (False, None, None, None, None)
    n = len(data)

    def u(off, w):
        if off is None or off < 0 or off + w > n:
            return None
        return int.from_bytes(data[off : off + w], "little")

    if n < 64 or data[:2] != b"MZ":
        return (False, None, None, None, None)
    e = u(60, 4)
    if e + 4 > n or data[e : e + 4] != b"PE\0\0":
        return (False, None, None, None, None)
    o = e + 24
    opt = u(e + 20, 2)
    magic = u(o, 2)
    if o > n or opt is None or o + opt > n or magic not in (0x10B, 0x20B):
        return (False, None, None, None, None)
    machine = u(e + 4, 2)
    size = u(o + 56, 4)
    nsec = u(e + 6, 2)
    sec_off = o + opt
    sections = []
    for i in range(nsec):
        b = sec_off + 40 * i
        if b + 40 > n:
            break
        sections.append((u(b + 8, 4), u(b + 12, 4), u(b + 16, 4), u(b + 20, 4)))

    def rva_off(rva):
        if rva is None or rva <= 0:
            return None
        for vs, va, rs, raw in sections:
            if va <= rva < va + max(vs, rs):
                return rva - va + raw
        return None

    dd = o + (96 if magic == 0x10B else 112)
    count = u(dd - 4, 4)

    def directory(k):
        if count is None or count <= k:
            return None, None
        return u(dd + 8 * k, 4), u(dd + 8 * k + 4, 4)

    imp_rva, imp_size = directory(1)
    imports = 0
    if imp_size:
        off = rva_off(imp_rva)
        if off is not None:
            while off + 20 <= n and data[off : off + 20] != b"\0" * 20:
                imports += 1
                off += 20
    exp_rva, exp_size = directory(0)
    exports = 0
    if exp_size:
        eo = rva_off(exp_rva)
        if eo is not None and u(eo + 20, 4) is not None and u(eo + 24, 4) is not None:
            nf, nn = u(eo + 20, 4), u(eo + 24, 4)
            at, ot = rva_off(u(eo + 28, 4)), rva_off(u(eo + 36, 4))
            ords = set()
            names = 0
            if ot is not None:
                for j in range(nn):
                    v = u(ot + 2 * j, 2)
                    if v is None:
                        break
                    ords.add(v)
                    names += 1
            unnamed = 0
            if at is not None:
                for i in range(nf):
                    v = u(at + 4 * i, 4)
                    if v is None:
                        break
                    if v != 0 and i not in ords:
                        unnamed += 1
            exports = names + unnamed
    return (True, machine, size, imports, exports)


def build_pe(
    machine=0x14C,
    size_of_image=0x3000,
    dlls=("KERNEL32.dll",),
    exports=0,
    unnamed_every=3,
    plus=False,
    with_dirs=True,
) -> bytes:
    """Build a minimal PE image: one section holding an import and export table.

    Made-up bytes for tests only; nothing here is a real program.
    """
    e = 64
    opt_size = 240 if plus else 224
    nsec = 1
    sec_off = e + 24 + opt_size
    raw = 0x200
    va = 0x1000
    body = bytearray()
    # Import descriptors, then the zero terminator.
    imp_rva = va + len(body)
    for k, _ in enumerate(dlls):
        body += struct.pack("<5I", 0, 0, 0, va + 0x800 + 16 * k, 0)
    body += b"\0" * 20
    # Export directory with address, name and ordinal tables.
    exp_rva = va + len(body)
    named = [i for i in range(exports) if unnamed_every == 0 or i % unnamed_every != unnamed_every - 1]
    ed = bytearray(40)
    at_rva = exp_rva + 40
    nt_rva = at_rva + 4 * exports
    ot_rva = nt_rva + 4 * len(named)
    struct.pack_into("<III", ed, 20, exports, len(named), at_rva)
    struct.pack_into("<II", ed, 32, nt_rva, ot_rva)
    body += ed
    body += b"".join(struct.pack("<I", 0x1100 + i) for i in range(exports))
    body += b"".join(struct.pack("<I", 0x1900) for _ in named)
    body += b"".join(struct.pack("<H", i) for i in named)
    body += b"\0" * (0x900 - len(body))
    img = bytearray(raw)
    img[0:2] = b"MZ"
    struct.pack_into("<I", img, 60, e)
    img[e : e + 4] = b"PE\0\0"
    struct.pack_into("<HH", img, e + 4, machine, nsec)
    struct.pack_into("<H", img, e + 20, opt_size)
    o = e + 24
    struct.pack_into("<H", img, o, 0x20B if plus else 0x10B)
    struct.pack_into("<I", img, o + 56, size_of_image)
    dd = o + (112 if plus else 96)
    struct.pack_into("<I", img, dd - 4, 16 if with_dirs else 0)
    if with_dirs:
        struct.pack_into("<II", img, dd, exp_rva, 40 if exports else 0)
        struct.pack_into("<II", img, dd + 8, imp_rva, 20 * (len(dlls) + 1))
    struct.pack_into("<IIII", img, sec_off + 8, len(body), va, len(body), raw)
    return bytes(img + body)
