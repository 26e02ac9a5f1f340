"""What tells files apart beyond the catalog's facts: the randomness of their sections and the functions they import.

Both are read from the headers that :mod:`exeledger.operators.pe_arrow` finds. Bodies may be damaged
on purpose, so every address is checked, and overlapping sections cost no more than separate ones.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np

from .pe_arrow import PeImage, read_image

SECTIONS = "array<struct<section: int, executable: boolean, n_bytes: long, entropy: double>>"
_EXECUTABLE = 0x20000000
_LIBRARY_ENDINGS = (".dll", ".ocx", ".sys")
_COUNTED_AT_ONCE = 1 << 20


def section_entropies(data: bytes | None) -> list[tuple[int, bool, int, float]] | None:
    """(section, executable, n_bytes, entropy in bits) of each section in the table; None if `data` is not a PE image.

    Sections are cut off at the end of the body; one without bytes has entropy 0.
    """
    image = read_image(data)
    if image is None:
        return None
    spans = [(min(raw, image.size), min(raw + length, image.size)) for _, _, length, raw in image.sections]
    edges = sorted({edge for span in spans for edge in span})
    # How often each byte value occurs before each edge, so that no byte is counted twice.
    before = np.zeros((len(edges), 256), np.int32)
    for n in range(1, len(edges)):
        before[n] = before[n - 1] + _byte_counts(image.data, edges[n - 1], edges[n])
    place = {edge: n for n, edge in enumerate(edges)}
    return [
        (n, bool(image.section_flags(n) & _EXECUTABLE), end - start, _entropy(before[place[end]] - before[place[start]]))
        for n, (start, end) in enumerate(spans)
    ]


def _byte_counts(data: bytes, start: int, end: int) -> np.ndarray:
    counts = np.zeros(256, np.int64)
    for at in range(start, end, _COUNTED_AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(_COUNTED_AT_ONCE, end - at), at)
        counts += np.bincount(part, minlength=256)
    return counts


def _entropy(counts: np.ndarray) -> float:
    counts = counts[counts > 0]
    if len(counts) < 2:
        return 0.0
    shares = counts / counts.sum()
    return float(-(shares * np.log2(shares)).sum())


def import_hash(data: bytes | None) -> str | None:
    """The MD5 of all imported functions in file order, as lower-case ``library.function`` joined by commas.

    None if `data` is not a PE image or imports no function that has a readable name.
    """
    image = read_image(data)
    digest = hashlib.md5(usedforsecurity=False)
    separator = b""
    for name in imported_functions(image) if image else ():
        digest.update(separator + name.encode("ascii"))
        separator = b","
    return digest.hexdigest() if separator else None


def imported_functions(image: PeImage) -> Iterator[str]:
    """Every imported function as ``library.function`` in lower case; one without a name is ``ord`` and its number."""
    width, kind, by_number = (4, "<I", 1 << 31) if image.magic == 0x10B else (8, "<Q", 1 << 63)
    for descriptor in image.import_descriptors():
        library = image.name(image.to_offset(image.u32(descriptor + 12)))
        at = image.to_offset(image.u32(descriptor) or image.u32(descriptor + 16))
        if library is None or at is None:
            continue
        if library.endswith(_LIBRARY_ENDINGS):
            library = library[:-4]
        while at + width <= image.size and (entry := struct.unpack_from(kind, image.data, at)[0]):
            at += width
            if entry & by_number:
                yield f"{library}.ord{entry & 0xFFFF}"
                continue
            # Two bytes that hint at the function's place in the library come before its name.
            hint = image.to_offset(entry & 0x7FFFFFFF)
            function = None if hint is None else image.name(hint + 2)
            if function is not None:
                yield f"{library}.{function}"
