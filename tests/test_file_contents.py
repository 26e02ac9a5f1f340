"""File histories, sections, import families and followed index pages equal a plain-Python computation."""

import hashlib
import math
import struct
import uuid
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from compare import as_multiset
from pe_bytes import build_pe, read_pe

from exeledger.operators import ingest, listing, versions
from exeledger.operators.pe_details import import_hash, section_entropies
from exeledger.plans import jobs
from exeledger.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def latest_images(spark, folder):
    log = sorted(read_table(spark, folder, "fetch_log").collect(), key=lambda r: (r.fetched_at, r.fetch_id))
    latest = {r.url: r for r in log}
    for url, r in latest.items():
        if r.http_status == 200 and read_pe(bytes(r.content or b""))[0]:
            yield url, "malicious" if r.rel_path[1:2] == "1" else "clean", bytes(r.content)


def u(data, at, width=4):
    return int.from_bytes(data[at : at + width], "little")


def section_rows(data):
    table = u(data, 60) + 24 + u(data, u(data, 60) + 20, 2)
    rows = [data[table + 40 * n : table + 40 * n + 40] for n in range(u(data, u(data, 60) + 6, 2))]
    return [r for r in rows if len(r) == 40]


def plain_sections(data):
    for n, row in enumerate(section_rows(data)):
        part = data[u(row, 20) :][: u(row, 16)]
        shares = [k / len(part) for k in Counter(part).values()]
        yield n, bool(u(row, 36) & 0x20000000), len(part), -sum(p * math.log2(p) for p in shares) + 0.0


def plain_functions(data):
    e = u(data, 60)
    wide = u(data, e + 24, 2) == 0x20B

    def place(rva):
        for row in section_rows(data):
            if rva and u(row, 12) <= rva < u(row, 12) + max(u(row, 8), u(row, 16)):
                return rva - u(row, 12) + u(row, 20)

    def name(at):
        text, end, _ = data[at:].partition(b"\0") if at is not None else (b"", b"", b"")
        return text.decode().lower() if end and text and text.isascii() else None

    directories = e + 24 + (112 if wide else 96)
    at = place(u(data, directories + 8)) if u(data, directories - 4) > 1 and u(data, directories + 12) else None
    while at is not None and len(data[at : at + 20]) == 20 and any(data[at : at + 20]):
        dll, entry = name(place(u(data, at + 12))), place(u(data, at) or u(data, at + 16))
        width = 8 if wide else 4
        while dll and entry is not None and entry + width <= len(data) and (value := u(data, entry, width)):
            hint = place(value & 0x7FFFFFFF)
            function = f"ord{value & 0xFFFF}" if value >> (8 * width - 1) else name(hint + 2) if hint is not None else None
            if function:
                yield (dll[:-4] if dll[-4:] in (".dll", ".ocx", ".sys") else dll) + "." + function
            entry += width
        at += 20


def test_sections_and_import_families(spark, folder):
    images = list(latest_images(spark, folder))
    assert as_multiset(jobs.section_entropy(spark, folder).collect()) == as_multiset(
        (url, *row, label) for url, label, data in images for row in plain_sections(data)
    )
    families = defaultdict(list)
    for url, label, data in images:
        if functions := list(plain_functions(data)):
            families[hashlib.md5(",".join(functions).encode()).hexdigest()].append((url, label))
    want = [
        (key, sum(l == "clean" for _, l in files), sum(l == "malicious" for _, l in files), min(files)[0])
        for key, files in families.items()
    ]
    assert as_multiset(jobs.import_families(spark, folder).collect()) == as_multiset(want)


@pytest.mark.parametrize("plus", [False, True])
def test_functions_by_name_and_number(plus):
    # A made-up image whose import table was put in by hand; addresses are 0x1000 above places in the section.
    image = bytearray(build_pe(dlls=("a", "b", "c"), plus=plus))
    width, top = (8, 1 << 63) if plus else (4, 1 << 31)

    def put(at, data):
        image[0x200 + at : 0x200 + at + len(data)] = data

    for n, library in enumerate((b"Kernel32.DLL\0", b"tool.exe\0", b"\0")):
        put(0x800 + 16 * n, library)
        put(20 * n + (0 if n else 16), struct.pack("<I", 0x1000 + 0x700))
    put(0x700, b"".join(v.to_bytes(width, "little") for v in (0x1780, top + 7, 0x9000, 0x1790, 0)))
    put(0x780, b"\1\0ReadFile\0")
    put(0x790, b"\1\0\xff\0")
    functions = "kernel32.readfile,kernel32.ord7,tool.exe.readfile,tool.exe.ord7"
    assert import_hash(bytes(image)) == hashlib.md5(functions.encode()).hexdigest()
    assert ",".join(plain_functions(bytes(image))) == functions
    assert import_hash(build_pe(with_dirs=False)) is None and import_hash(b"MZ") is None and import_hash(None) is None


def test_damaged_section_tables():
    # A made-up image that claims more sections than it holds, overlapping and past its end.
    image = bytearray(build_pe()) + bytes(range(256)) * 8
    struct.pack_into("<H", image, 64 + 6, 0xFFFF)
    found = section_entropies(bytes(image))
    assert len(found) > 50 and all(0 <= row[3] <= 8 for row in found)
    for row, plain in zip(found, plain_sections(bytes(image)), strict=True):
        assert row == pytest.approx(plain)
    assert section_entropies(b"") is None


def plain_versions(log):
    """Runs of equal contents by URL: url, version, first_at, last_at, downloads, content."""
    done = sorted((r for r in log if r.http_status == 200), key=lambda r: (r.url, r.fetched_at, r.fetch_id))
    for url, rows in groupby(done, lambda r: r.url):
        for version, (content, run) in enumerate(groupby(rows, lambda r: bytes(r.content or b"")), 1):
            run = list(run)
            yield url, version, run[0].fetched_at, run[-1].fetched_at, len(run), content


def test_versions_that_last_over_hours(spark):
    # Made-up downloads of one URL, whose content changes within hours, at their edges and not at all for days.
    import random

    rng = random.Random(4)
    rows = [(n, "/0/a.exe", "http://x/0/a.exe", 600 * n + 90_000 * (n // 40), 200 if n % 7 else 500, None,
             rng.choice([b"a", b"a", b"a", b"b", b""]) if n % 90 < 60 else b"a") for n in range(400)]
    log = spark.createDataFrame(
        rows, "fetch_id long, rel_path string, url string, t long, http_status int, error string, content binary"
    ).selectExpr("*", "timestamp_seconds(t) fetched_at")
    found = versions.file_versions(log).select("url", "version", "first_at", "last_at", "downloads", "n_bytes").collect()
    want = [(*row, len(content)) for *row, content in plain_versions(log.collect())]
    assert as_multiset(found) == as_multiset(want) and len(want) > 20


def plain_listings(spark, folder):
    """(listing, path) to first_listed_at and gone_at."""
    pages = read_table(spark, folder, "index_pages")
    fetches = sorted(listing.main_listings(pages).collect(), key=lambda r: (r.listing, r.fetched_at, r.page_id))
    times = {}
    for name, rows in groupby(fetches, lambda r: r.listing):
        rows = list(rows)
        for n, r in enumerate(rows):
            gone = rows[n + 1].fetched_at if n + 1 < len(rows) else None
            for path in r.paths:
                times[name, path] = (times.get((name, path), (r.fetched_at,))[0], gone)
    return times


def test_a_small_batch_does_not_shuffle_the_catalog(spark, folder, scratch):
    where = f"{scratch}/batch-{uuid.uuid4().hex[:8]}"
    read_table(spark, folder, "task_queue", "path").distinct().limit(20).write.parquet(where)
    catalog = read_table(spark, folder, "files_metadata", "path")
    known = ingest._known_paths(spark.read.parquet(where), catalog, "http://samples.mirror.example")
    plan = known._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
