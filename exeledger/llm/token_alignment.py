"""Align the tokens of two tokenizers, and count how often tokens stand for each other.

Both tokenizers encode the whole text. Where tokens of both end at the same byte and both next
tokens begin with a space, the text is cut into windows. Most windows are single words, which
recur, so how a window's tokens line up is worked out once for each pair of id sequences.

Within a window, the bytes at which tokens of both end cut it into groups, and the tokens of a group
are linked with each other. Documents are stored with their linked pairs, of which Spark counts the
documents. The most frequent pairs, a table of bounded size, are looked up where documents are
read; the others are joined.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exeledger.session import saved

SPACE = "▁"
#: Windows that a task remembers.
REMEMBERED = 400_000
#: Links from which on a group counts as long.
LONG_GROUP = 1000
#: Pairs that are looked up rather than joined.
FREQUENT = 1 << 18
#: Characters encoded at once, and the longest run without a space that the fast encoder is given.
GROUP_CHARS = 1 << 20
LONG_RUN = 2000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters whose classes all versions of Unicode agree on, in runs of moderate length.
_PLAIN = re.compile(rf"(?:[\x00-ɏ]{{0,{LONG_RUN}}}(?: |$))*+")

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
)


class Aligner:
    """Encodes texts with a byte-level BPE (A) and a sentencepiece model (B) and aligns the tokens."""

    def __init__(self, byte_bpe_json: str, piece_model: bytes):
        vocab = json.loads(byte_bpe_json)["model"]["vocab"]
        self.exact = Tokenizer.from_str(byte_bpe_json)
        self.exact.encode_special_tokens = True
        added = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        letters = _byte_letters()
        own = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in added}
        self.fast = tiktoken.Encoding(
            "byte-level", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in own.items()}, special_tokens={}
        )
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.n_b = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.n_b)]
        self.n_a = self.exact.get_vocab_size()
        bytes_a = [own.get(i, b"") for i in range(self.n_a)]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.id_texts = [*map(str, range(max(self.n_a, self.n_b)))]
        self.size_a, self.size_b = ([len(t) for t in b] for b in (bytes_a, self.bytes_b))
        self.lengths_a, self.lengths_b = np.array(self.size_a), np.array(self.size_b)
        self.spaced_a, self.spaced_b = (np.array([t[:1] == b" " for t in b]) for b in (bytes_a, self.bytes_b))
        self.windows: dict[bytes, tuple] = {}

    def encode_a(self, text: str) -> np.ndarray:
        """Ids of A. Both encoders give the same; the fast one is left out where their letter classes may differ."""
        if _PLAIN.fullmatch(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)

    def align(self, text: str | None, b: list[int]) -> tuple:
        """The columns of `ALIGNED` after doc_id, given the text and its ids of B."""
        nothing = 0, 0, 0, 0, "", b"", b""
        whole = (" " + text).encode("utf-8", "surrogatepass") if text else b""
        # Tokens of single bytes restore any text, so only B's have to be compared with it.
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return nothing
        a, b = self.encode_a(" " + text), np.array(b, np.uint32)
        if len(self.windows) > REMEMBERED:
            self.windows.clear()
        windows = self._windows(a, b, len(whole))
        texts, links, counted = zip(*windows)
        groups, linked = ";".join(texts), np.frombuffer(b"".join(links), np.int64)
        long = [c for c in counted if c] if any(counted) else []
        if long:
            linked = np.concatenate([linked, *(pairs for pairs, _ in long)])
            times = np.concatenate([np.ones(len(linked) - sum(len(t) for _, t in long), np.int64), *(t for _, t in long)])
            pairs, place = np.unique(linked, return_inverse=True)
            times = np.bincount(place, times, len(pairs)).astype(np.int64)
        else:
            pairs, times = np.unique(linked, return_counts=True)
        digest = hashlib.sha256(groups.encode()).hexdigest()
        return len(a), len(b), groups.count(";") + 1, int(times.sum()), digest, pairs.tobytes(), times.tobytes()

    def _windows(self, a: np.ndarray, b: np.ndarray, size: int) -> list[tuple]:
        """The alignments of the windows between anchors (see `_learn`)."""
        # A token that begins with a space begins where the one before it ends.
        begins_a, begins_b = (
            np.cumsum(lengths[ids]) - lengths[ids] for ids, lengths in ((a, self.lengths_a), (b, self.lengths_b))
        )
        at_a, at_b = np.flatnonzero(self.spaced_a[a]), np.flatnonzero(self.spaced_b[b])
        in_both = np.zeros(size, np.int8)
        in_both[begins_a[at_a]] += 1
        in_both[begins_b[at_b]] += 1
        # The text begins with a space, and so do both first tokens.
        cuts_a, cuts_b = (
            [*(4 * at[in_both[begins[at]] == 2]).tolist(), 4 * len(ids)]
            for at, begins, ids in ((at_a, begins_a, a), (at_b, begins_b, b))
        )
        # Ids of B are moved past those of A, so the two sequences of a window can be told apart.
        ids_a, ids_b, known = a.tobytes(), (b + np.uint32(self.n_a)).tobytes(), self.windows.get
        keys = [ids_a[i:j] + ids_b[k:m] for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        return [known(key) or self._learn(key) for key in keys]

    def _learn(self, key: bytes) -> tuple[str, bytes, tuple[np.ndarray, np.ndarray] | None]:
        """Align one window and remember it: the text of its groups and its links, packed.

        Links of long groups stand apart, as pairs with their numbers, as such groups may have far more
        links than different pairs.
        """
        n_a, n_b, size_a, size_b = self.n_a, self.n_b, self.size_a, self.size_b
        ids = struct.unpack(f"<{len(key) // 4}I", key)
        text_of = self.id_texts
        if ids[-2] < n_a or ids[1] >= n_a:
            # One token on either side: the window is one group.
            a, b = [i for i in ids if i < n_a], [i - n_a for i in ids if i >= n_a]
            if len(ids) <= LONG_GROUP:
                text = f"{','.join([text_of[i] for i in a])}|{','.join([text_of[i] for i in b])}"
                links = [one * n_b + two for one in a for two in b]
                found = self.windows[key] = text, struct.pack(f"<{len(links)}q", *links), None
                return found
        groups, links, long, of_a, of_b, ahead = [], [], [], [], [], 0
        second = iter([i - n_a for i in ids if i >= n_a])
        for token in ids:
            if token >= n_a:
                break
            of_a.append(token)
            ahead += size_a[token]
            while ahead > 0:
                other = next(second)
                of_b.append(other)
                ahead -= size_b[other]
            if not ahead:
                groups.append(f"{','.join([text_of[i] for i in of_a])}|{','.join([text_of[i] for i in of_b])}")
                if len(of_a) * len(of_b) <= LONG_GROUP:
                    links += [one * n_b + two for one in of_a for two in of_b]
                else:
                    long.append((of_a, of_b))
                of_a, of_b = [], []
        counted = None
        if long:
            pairs = Counter()
            for of_a, of_b in long:
                for one, n in Counter(of_a).items():
                    pairs.update({one * n_b + two: n * m for two, m in Counter(of_b).items()})
            counted = np.array([*pairs], np.int64), np.array([*pairs.values()], np.int64)
        found = self.windows[key] = ";".join(groups), struct.pack(f"<{len(links)}q", *links), counted
        return found


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(1)
def _aligner(byte_bpe_json: str, piece_model: bytes) -> Aligner:
    """One per Python worker, so that windows met in earlier partitions are known."""
    return Aligner(byte_bpe_json, piece_model)


def aligned(docs: DataFrame, byte_bpe_json: str, piece_model: bytes) -> DataFrame:
    """Encode every whole text of `docs` with both tokenizers and align the tokens.

    Per row: doc_id, the numbers of tokens, groups and links, a digest of the groups, and the linked
    pairs (id of A times the size of B's vocabulary, plus id of B) with their numbers of links, packed
    as 64-bit integers. Strings of special tokens are plain text. A text that is null, empty or not
    restored by its tokens has none. Other columns take no part.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _aligner(byte_bpe_json, piece_model)
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // GROUP_CHARS):
                ids = tokens.pieces.encode(part.tolist(), num_threads=1)
                rows = pd.DataFrame(map(tokens.align, part, ids), columns=ALIGNED_COLUMNS)
                rows.insert(0, "doc_id", batch["doc_id"].loc[part.index].to_numpy())
                yield rows

    return docs.select("doc_id", "text").mapInPandas(align, ALIGNED)


ALIGNED_COLUMNS = [c.split()[0] for c in ALIGNED.split(", ")][1:]


def pair_counts(links: DataFrame, n_b: int) -> DataFrame:
    """For every linked pair of ids the number of rows of `links` that hold it, and whether no pair of its A id has more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, docs = np.unique(np.frombuffer(b"".join(batch["pairs"]), np.int64), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "docs": docs})

    counts = links.select("pairs").mapInPandas(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    of_a = Window.partitionBy(F.floor(F.col("pair") / n_b))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(of_a))


def most_frequent(counts: DataFrame, limit: int = FREQUENT) -> tuple[pd.DataFrame, int]:
    """Pairs from some number of documents on, at most `limit`, in order, and that number."""
    level = F.floor(F.log2("docs") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("n"), F.min("docs").alias("docs"))
    total, least = 0, 2**62
    for row in levels.orderBy(F.desc("level")).collect():
        total += row["n"]
        if total > limit:
            break
        least = row["docs"]
    return counts.where(F.col("docs") >= least).toPandas().sort_values("pair"), least


def alignment(docs: DataFrame, byte_bpe_json: str, piece_model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """Align the tokens of every document and rate its links by how common they are in all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best (links whose pair is the most
    common one of its A id, ties included) and count_sum (for each link, the number of documents with
    its pair) for every row of `docs`. Repeated rows each count as a document; an empty table gives no rows.
    """
    spark, n_b = docs.sparkSession, sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    links = saved(aligned(docs, byte_bpe_json, piece_model).withColumn("row", F.monotonically_increasing_id()), "links")
    counts = saved(pair_counts(links, n_b), "pairs")
    table, least = most_frequent(counts, frequent)
    known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "docs", "best")))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rate the frequent pairs of each row, and leave it the others."""
        frequent, docs, best = known.value
        for batch in batches:
            pairs, times = (np.frombuffer(b"".join(batch[c]), np.int64) for c in ("pairs", "times"))
            ends = np.cumsum([0, *map(len, batch["pairs"])]) // 8
            place = np.minimum(np.searchsorted(frequent, pairs), max(len(frequent) - 1, 0))
            rare = frequent[place] != pairs if len(frequent) else np.ones(len(pairs), bool)
            rated = np.where(rare, 0, times)
            sums = (rated * (values[place] if len(frequent) else 0) for values in (best, docs))
            n_best, count_sum = (np.diff(np.concatenate(([0], np.cumsum(s)))[ends]) for s in sums)
            left = [[v[i:j][rare[i:j]].tobytes() for i, j in zip(ends, ends[1:])] for v in (pairs, times)]
            yield batch.assign(pairs=left[0], times=left[1], n_best=n_best, count_sum=count_sum)

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, times = (np.frombuffer(b"".join(batch[c]), np.int64) for c in ("pairs", "times"))
            yield pd.DataFrame({"row": np.repeat(batch["row"], batch["pairs"].map(len) // 8), "pair": pairs, "times": times})

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, row long, pairs binary, times binary"
    rated = links.select(*[c.split()[0] for c in columns.split(", ")]).mapInPandas(
        rate, columns + ", n_best long, count_sum long"
    )
    rated = saved(rated, "rated")
    others = (
        rated.where(F.octet_length("pairs") > 0)
        .select("row", "pairs", "times")
        .mapInPandas(rest, "row long, pair long, times long")
        .join(counts.where(F.col("docs") < least), "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("times") * F.col("docs")).alias("more_sum"),
        )
    )
    return rated.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
