"""Anchor extraction from HTML index pages.

Pages are parsed with the standard library's tolerant HTML parser inside an
Arrow-batched pandas UDF: tag and attribute names are case-insensitive, values
may be double-quoted, single-quoted or bare, character references in values
are decoded, and anchors inside comments or script text are not elements.
Each page is one row, parsed where it lies; only the list of hrefs leaves the
Python worker.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._add(attrs)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self._add(attrs)

    def _add(self, attrs) -> None:
        href = None
        for name, value in attrs:
            if name == "href":
                # A bare attribute (<a href>) has an empty value.
                href = "" if value is None else value
                break
        self.hrefs.append(href)


def anchor_hrefs(html: str | None) -> list[str | None] | None:
    """href of every a element in document order; None for a missing attribute."""
    if html is None:
        return None
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def _hrefs_batch(html: pd.Series) -> pd.Series:
    return html.map(anchor_hrefs)


# Marked non-deterministic only so that the optimizer never copies the call into
# an inferred filter, which would parse every page twice.
_hrefs_udf = F.pandas_udf(_hrefs_batch, ArrayType(StringType())).asNondeterministic()


def hrefs(html: Column) -> Column:
    """Array of the a elements' hrefs (null entries for missing attributes)."""
    return _hrefs_udf(html)
