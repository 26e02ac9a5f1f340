"""Manifests and task files keep every path exactly as written."""

import os
import uuid
from exeledger.plans import jobs

# Made-up manifest bodies with awkward line ends and characters.
BODIES = [
    (1, "a.txt", "﻿/0/a.exe\r\n/0/b, c.dll\n\n   \n/1/q\"uote.exe\r\n/1/it's \\x.exe \n"),
    (2, "b.TXT", "/0/x.exe\n"),
    (3, "../c.txt", "/0/été.exe\r\n/0/lone\rcr.exe"),
    (4, ".txt", "/0/y.exe"),
    (5, "d.txt", ""),
    (6, "e.txt", "\n\n"),
]


def test_task_files_round_trip(spark, sf001):
    got = jobs.task_write_roundtrip(spark, sf001)
    want = jobs.queue_manifest_tasks(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
