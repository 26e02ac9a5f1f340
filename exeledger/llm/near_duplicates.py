"""Near-duplicate documents by HyperMinHash and exact verification.

A document is its set of word shingles. Each shingle falls into one of 512 registers by its hash;
a register keeps the least remaining hash, compressed to its number of leading zeros and ten bits
after them. Documents that agree in a band of registers may be similar.

Such documents are joined to families, which are spread over tasks, small ones whole. So each text
travels once, and no pair of documents becomes a row. In a task, the share of equal registers, corrected
for chance, sorts out most pairs, and full sets confirm links, the most likely first, until all that
are similar are connected. Families too large for a task are cut into parts that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exeledger.llm.linking import components
from exeledger.llm.words import WORD, mix, shingle_hashes, word_hashes
from exeledger.operators.membership import possibly_in
from exeledger.session import saved

REGISTERS = 512
MANTISSA_BITS = 10
#: 64 bands of 8 registers miss a pair of similarity 0.8 in 8 of a million cases.
BAND = 8
#: Documents of a part, of which a task compares two.
PART_DOCS = 4000
#: Chance that registers of different minima agree.
CHANCE = 0.17 / 2**MANTISSA_BITS
#: Registers in which an empty one looks for a value one by one, before it looks at all.
PROBES = 8

#: For each register, the order of all registers in which an empty one looks for a value, and the places in it.
_ORDERS = np.argsort(np.random.default_rng(8).random((REGISTERS, REGISTERS)), axis=1).astype(np.int16)
_PLACES = np.argsort(_ORDERS, axis=1).astype(np.int16)


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set of distinct 64-bit hashes, as 16-bit codes.

    An empty register takes the value of the first filled one in its own random order, so short
    documents can be compared as well.
    """
    hashes = np.sort(mix(shingles ^ np.uint64(0xA0761D6478BD642F)))
    number = (hashes >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
    filled, rest = number[first], hashes[first] << np.uint64(9)
    fraction, exponent = np.frexp((rest | np.uint64(511)).astype(float))
    codes = (64 - exponent) << MANTISSA_BITS | ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    out = np.full(REGISTERS, -1, np.int64)
    out[filled] = codes
    empty, source = np.flatnonzero(out < 0), out.copy()
    for turn in range(PROBES):
        out[empty] = source[_ORDERS[empty, turn]]
        empty = empty[out[empty] < 0]
    if len(empty):
        out[empty] = codes[_PLACES[empty][:, filled].argmin(axis=1)]
    return out.astype(np.uint16)


def band_hashes(codes: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    bands = codes.reshape(-1, BAND).astype(np.uint64)
    total = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its key, the size and a 128-bit hash of its set, and the hashes of its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_hashes(word_hashes(text), width)
                one, two = (int(mix(s ^ np.uint64(x)).sum(dtype=np.uint64).view(np.int64)) for x in (1, 2))
                rows.append((len(s), one, two, band_hashes(registers(s)) if len(s) else None))
            sketches = pd.DataFrame(rows, columns=["n_shingles", "set_one", "set_two", "bands"])
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), sketches], axis=1)

    return docs.select(document_key().alias("doc"), "text").select("doc.*", "text").mapInPandas(
        sketch,
        "no_id boolean, doc_id long, text_hash long, n_shingles long, set_one long, set_two long, bands array<long>",
    ).select(F.struct("no_id", "doc_id", "text_hash").alias("doc"), "n_shingles", "set_one", "set_two", "bands")


def document_key() -> Column:
    """Identifies a document by id and text; keys sort by id, those without an id last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def grouped(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` of `width`-word shingles.

    Returns doc (see `document_key`), n_shingles and first, the key of the group's first document,
    for every row of `docs`. A text with fewer words than `width` is one shingle; a null text or one
    without words is in a group of its own. Repeated rows are one document and get the same result.
    """
    sketches = saved(_sketched(docs, width), "sketches")
    sets = saved(
        sketches.where("n_shingles > 0")
        .groupBy("set_one", "set_two")
        .agg(F.min("doc").alias("id"), F.first("bands").alias("bands")),
        "sets",
    )
    links = saved(_links(_families(sets), docs, width, percent), "links")
    firsts = sets.join(components(links), "id", "left").select(
        "set_one", "set_two", F.coalesce("component", "id").alias("first")
    )
    return sketches.join(firsts, ["set_one", "set_two"], "left").select(
        "doc", "n_shingles", F.coalesce("first", "doc").alias("first")
    )


def _families(sets: DataFrame) -> DataFrame:
    """Documents connected by shared bands: doc and family. Documents that share none have no row."""
    banded = sets.select(F.explode("bands").alias("band"), F.col("set_one").alias("node"))
    shared = saved(
        banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most"), "bands"
    )
    near = possibly_in(banded, "band", shared).join(shared.select("band", "least"), "band")
    # All the leaders that a document meets are linked with the smallest, and so is the document.
    met = near.groupBy("node").agg(F.collect_set("least").alias("leaders"))
    met = met.select(F.explode(F.array_union("leaders", F.array("node"))).alias("b"), F.array_min("leaders").alias("a"))
    families = components(saved(met.where("a < b").distinct(), "leaders"))
    # A family's smallest document has no row of its own.
    everyone = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())
    docs = sets.select("id", "set_one").join(everyone.withColumnRenamed("id", "set_one"), "set_one")
    return docs.select(F.col("id").alias("doc"), F.col("component").alias("family"))


def _links(families: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a family whose full sets are similar, enough to connect all that are."""
    families = saved(families, "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("n")).where(F.col("n") > PART_DOCS)
    cells = max(1, -(-families.count() // PART_DOCS))
    parts = F.ceil(F.coalesce("n", F.lit(1)) / PART_DOCS).cast("int")
    own = F.pmod(F.xxhash64("doc"), parts)
    # A small family is in one cell with others; each part of a large one meets every other.
    placed = families.join(sizes, "family", "left").select(
        "doc", "family",
        F.when(parts == 1, F.pmod(F.xxhash64("family"), F.lit(cells))).otherwise(F.col("family")).alias("cell"),
        own.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"),
    )
    keyed = docs.select(document_key().alias("doc"), "text").withColumn("text_hash", F.col("doc.text_hash"))
    wanted = families.select(F.col("doc.text_hash").alias("text_hash"))
    # Repeated rows have one key and one text.
    texts = possibly_in(keyed, "text_hash", wanted).join(families.select("doc"), "doc").dropDuplicates(["doc"])
    kind = families.schema["doc"].dataType.simpleString()

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found = [_connected(family, width, percent) for _, family in cell.groupby("family")]
        return pd.concat(found)

    return (
        placed.join(texts.select("doc", "text"), "doc")
        .groupBy("cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .applyInPandas(compare, f"a {kind}, b {kind}")
    )


def _connected(family: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Confirmed links that connect all similar documents of one family or part."""
    docs = sorted(family["doc"], key=_order)
    texts = dict(zip(((d["doc_id"], d["text_hash"]) for d in family["doc"]), family["text"]))
    sets = [shingle_hashes(word_hashes(texts[d["doc_id"], d["text_hash"]]), width) for d in docs]
    sizes, codes = np.array([len(s) for s in sets]), np.stack([registers(s) for s in sets])
    bound, likely = percent / 100, []
    for i in range(len(docs) - 1):
        smaller, larger = np.minimum(sizes[i], sizes[i + 1 :]), np.maximum(sizes[i], sizes[i + 1 :])
        estimate = ((codes[i] == codes[i + 1 :]).mean(axis=1) - CHANCE) / (1 - CHANCE)
        # Five standard deviations below the bound, a link is out of the question.
        error = np.sqrt(bound * (1 - bound) / np.minimum(smaller, REGISTERS))
        fit = np.flatnonzero((100 * smaller >= percent * larger) & (estimate >= bound - 5 * error))
        likely.append(np.stack([np.full(len(fit), i), fit + i + 1, estimate[fit]]))
    group = np.arange(len(docs))
    links = []
    pairs = np.concatenate(likely, axis=1) if likely else np.empty((3, 0))
    for a, b in pairs[:2, np.argsort(-pairs[2], kind="stable")].astype(int).T:
        if group[a] != group[b]:
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                group[group == group[b]] = group[a]
                links.append((docs[a], docs[b]))
    return pd.DataFrame(links, columns=["a", "b"])


def _order(doc: dict) -> tuple:
    """Sorts keys as Spark does: those without an id last."""
    return doc["no_id"], doc["doc_id"] if not doc["no_id"] else 0, doc["text_hash"]


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each document, and its key as `__doc`.

    Copies of a text without an id are one document. Rows with neither an id nor a word have nothing
    in common and all stay.
    """
    keyed = docs.withColumn("__doc", document_key())
    blank = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    return keyed.where(~blank).dropDuplicates(["__doc"]).unionByName(keyed.where(blank))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of the first document of each group alone; column `__doc` is reserved."""
    dropped = grouped(docs, width, percent).where("doc != first").select(F.col("doc").alias("__doc")).distinct()
    return without_repeated_rows(docs).join(dropped, "__doc", "left_anti").select(*docs.columns)
