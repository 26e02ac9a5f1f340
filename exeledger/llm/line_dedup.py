"""Remove lines that repeat, exactly or nearly, within or across documents.

Lines are compared after trimming and lower-casing. They nearly repeat if they are at most `edits`
edits of characters apart, or if at most a tenth of their words were changed, added or left out.

Two lines at most `edits` edits apart share one of `edits` + 1 segments at nearly the same place, so
each line is filed under hashes of its segments, by length, and of the substrings that could be a
segment of a line as long or shorter. The same holds for words. Many edits would need too many
segments, so longer lines are filed under their longest phrases, one more than words may differ. A phrase
begins and ends at words with certain first letters. Lines with too few phrases are filed under segments
or short runs of words. Lines that meet are verified by an edit distance limited to the band of allowed
edits, for words with each coded as a character. The first line of each group stays. Only DataFrame
functions are used.

Short lines are compared as a whole, and only those found in many documents count as repeats.

Texts are read where they are needed and not kept: what moves is a pair of numbers for each hash of a
line, and the text only of lines that share a hash with another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exeledger.llm.linking import connected
from exeledger.llm.near_duplicates import document_key, without_repeated_rows
from exeledger.llm.words import let, list_words
from exeledger.operators.membership import marked, possibly_in
from exeledger.session import saved

EDITS = 1
#: Shorter lines say little and repeat by chance, so nearly equal ones aren't looked for.
MIN_CHARS = 30
#: A shorter line is a repeat if it has so many words and stands in so many documents. This spares
#: headings, brackets, refrains and most phrases that authors choose on their own.
SHORT_MIN_WORDS = 3
SHORT_MIN_DOCUMENTS = 20
#: Letters in a row; in scripts without spaces, each letter.
LETTERS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|\p{L}+"
#: An edit changes a word, cuts one in two or joins two.
BITS_PER_EDIT = 3
#: One edit of words is allowed for so many of them.
WORDS_PER_EDIT = 10
#: From so many edits of words on, lines are filed under runs: at least 8 words in a row are equal then.
MANY_EDITS = 4
COMMON_RUN = 8
#: Of the runs of so many words, the one of least hash among neighbours stands for all in `COMMON_RUN` words.
RUN = 4
#: First letters of words that begin a phrase, and of those that end it; all other words can only stand inside.
OPENING, CLOSING = "ceikmosuwyа-м", "bdfghjlnprtvн-я"
#: A phrase depends on its own words and shares none with another, so an edited word changes one at most. (The
#: first word of a line opens none, but without it the next one doesn't either.)
PHRASE = rf" [{OPENING}][^ ]*+(?: [^ {OPENING}{CLOSING}][^ ]*+)*+ [{CLOSING}][^ ]*+"
#: So many phrases at most are too common to compare the lines that share them.
COMMON_PHRASES = 1000


def segment_hashes(line: Column, edits: int, size: Callable = F.length, cut: Callable = F.substring) -> Column:
    """Hashes under which `line` meets every line at most `edits` edits away.

    For a partner `shorter` characters shorter, segment `i` can only be shifted by as many places
    as there are edits before it, and by the difference less the edits after it. With the `size` and
    `cut` of arrays, a line is an array of words.
    """
    parts, hashes = edits + 1, []
    for shorter in range(parts):
        length = size(line) - shorter
        for i in range(parts):
            begin, end = (F.floor(length * n / parts).cast("int") for n in (i, i + 1))
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                hashes.append(F.xxhash64(length, F.lit(i), cut(line, begin + shift + 1, end - begin)))
    return F.array_distinct(F.array(*hashes))


def coded_words(words: Column) -> Column:
    """An array of words as four bytes each, a character in UTF-32 that is chosen by hash; one in a million pairs share it."""

    def character(word: Column) -> Column:
        return F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(1 << 20)) + (1 << 16)), 8, "0")

    return F.unhex(F.array_join(F.transform(words, character), ""))


def word_edits(size: Column) -> Column:
    """How many words may differ between a line of `size` words and one as long or longer."""
    return F.floor(size / WORDS_PER_EDIT).cast("int")


def _has_few_words(size: Column, edits: int) -> Column:
    """Whether edits of characters matter: each changes two words at most, so with more words they are allowed anyway."""
    return size < 2 * edits * WORDS_PER_EDIT + 2 * edits


def line_hashes(line: Column, edits: int, common: Sequence[int] = ()) -> Column:
    """Hashes under which `line` meets every line that nearly repeats it.

    Lines of few words meet by segments. Longer ones that differ by some edits of words differ in as many phrases
    at most. So if one has more phrases, they share one, and the first that they share, in an order that is
    the same for all lines, comes after no more than these. Lines with too few phrases also meet by segments
    or runs of words. Phrases in `common` don't count, so that they don't bring together unlike lines.
    """
    none = F.array().cast("array<long>")

    def by_size(words: Column) -> Column:
        size, changed = F.size(words), word_edits(F.size(words))
        by_character = F.when(_has_few_words(size, edits), segment_hashes(line, edits)).otherwise(none)
        phrases = F.when(changed > 1, _phrases(F.array_join(words, " "), common)).otherwise(none)

        def by_phrase(found: Column) -> Column:
            # A line of so many words may also have to meet one that is too short for phrases.
            more = (changed > 0) & ((F.size(found) <= changed) | (size <= 2 * WORDS_PER_EDIT))
            return F.concat(F.slice(found, 1, changed + 1), F.when(more, by_word(words)).otherwise(none))

        return F.concat(by_character, let(phrases, by_phrase))

    def by_word(words: Column) -> Column:
        size, segments = F.size(words), []
        for changed in range(1, MANY_EDITS):
            # The longer line of a pair may have as many words more as there are edits.
            fits = size.between(WORDS_PER_EDIT * changed, WORDS_PER_EDIT * (changed + 1) - 1 + changed)
            segments.append(F.when(fits, segment_hashes(words, changed, F.size, F.slice)).otherwise(none))
        by_run = F.when(size >= WORDS_PER_EDIT * MANY_EDITS, let(_runs(words), _least_of_neighbours)).otherwise(none)
        return F.concat(*segments, by_run)

    return F.array_distinct(let(_words(line), by_size))


def _words(line: Column) -> Column:
    """The words of a trimmed line that isn't empty. Most have single spaces, at which they are split faster."""
    uneven = reduce(or_, (F.contains(line, F.lit(space)) for space in ("  ", "\t", "\v", "\f", "\r")))
    return F.when(uneven, list_words(line)).otherwise(F.split(line, " "))


def _phrases(text: Column, common: Sequence[int] = ()) -> Column:
    """Hashes of the distinct phrases of a text with single spaces, the longest first, as they are the rarest."""

    def ranked(phrase: Column) -> Column:
        length = F.least(F.length(phrase), F.lit(127)).cast("long")
        return F.shiftrightunsigned(F.xxhash64(phrase), 8) - F.shiftleft(length, 56)

    hashes = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), ranked)
    return F.sort_array(F.array_distinct(F.filter(hashes, lambda h: ~h.isin(*common)) if common else hashes))


def _common_phrases(lines: DataFrame) -> list[int]:
    """The most common phrases, judged by every 50th line. Which they are changes how fast lines are compared, not the result."""
    some = lines.where(F.pmod("id", F.lit(50)) == 0).select(F.explode(_phrases(F.col("line"))).alias("phrase"))
    often = some.groupBy("phrase").count().where("count >= 10").orderBy(F.desc("count"), "phrase").limit(COMMON_PHRASES)
    return [row["phrase"] for row in often.collect()]


def _runs(words: Column) -> Column:
    """Hashes of all runs of `RUN` words."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    starts = F.sequence(F.lit(1), F.size(words) - RUN + 1)
    return let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, RUN))))


def _least_of_neighbours(runs: Column) -> Column:
    """The least of all runs in every `COMMON_RUN` words, so equal ones share a hash, and far fewer are left."""
    near = range(COMMON_RUN - RUN + 1)
    starts = F.sequence(F.lit(0), F.size(runs) - len(near))
    return F.array_distinct(F.transform(starts, lambda i: F.least(*(F.get(runs, i + k) for k in near))))


def word_bits(words: Column) -> Column:
    """Which of `words` occur an odd number of times, as bits by their hash; an edit flips `BITS_PER_EDIT` at most."""

    def flipped(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(word), F.lit(64))))

    return F.aggregate(words, F.lit(0).cast("long"), flipped)


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line that takes part: its document's key, place and normal form with its hash."""
    texts = docs.select(document_key().alias("doc"), F.split("text", "\n").alias("lines"))
    lines = texts.select("doc", F.posexplode("lines").alias("place", "line"))
    return (
        lines.withColumn("line", F.lower(F.trim("line")))
        .where((F.length("line") >= min_chars) | (F.regexp_count("line", F.lit(LETTERS)) >= SHORT_MIN_WORDS))
        .withColumn("id", F.xxhash64("line"))
    )


def _widespread(short: DataFrame, short_documents: int) -> DataFrame:
    """Those of `short` lines that count as repeats: id and keep, the place of the first."""
    return (
        short.groupBy("id", "doc")
        .agg(F.min("place").alias("place"))
        .groupBy("id")
        .agg(F.min(F.struct("doc", "place")).alias("keep"), F.count("*").alias("documents"))
        .where(F.col("documents") >= short_documents)
        .drop("documents")
    )


def repeated_lines(
    docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS, short_documents: int = SHORT_MIN_DOCUMENTS
) -> DataFrame:
    """The places of lines to remove: doc and places, an array.

    Of each group of lines connected by near repeats, all but the first are listed, in the order of
    document ids and places; documents without an id come last. Lines under `min_chars` characters are
    not compared for near repeats: they count as repeats if they have at least three words and stand, exactly
    alike, in at least `short_documents` documents. Lines are told apart by a 64-bit hash.
    """
    # Places and hashes are small, so texts are split again only where lines are compared.
    is_long = F.length("line") >= min_chars
    spots = saved(_lines(docs, min_chars).select("id", "doc", "place", is_long.alias("long")), "lines")
    long = _lines(docs, min_chars).where(is_long)
    firsts = saved(spots.where("long").groupBy("id").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")), "firsts")
    # Nearly all rows that aren't the first of their line go at once. What is left of others has to move.
    spot = F.xxhash64("doc", "place")
    heads = possibly_in(
        long.select("id", "line", spot.alias("spot")), "spot", firsts.select(F.xxhash64("first.*").alias("spot"))
    ).drop("spot")
    again = marked(heads, "id", firsts.where("n > 1"))
    once = again.where("not __possible").unionByName(again.where("__possible").dropDuplicates(["id"]))
    texts: list[DataFrame] = []

    def sketched(crowded: DataFrame) -> DataFrame:
        # Written where they are read; a few lines are there twice, and a few that aren't needed.
        texts.append(saved(possibly_in(heads, "id", crowded), "texts"))
        return crowded.join(_sketches(texts[0], edits).dropDuplicates(["id"]), "id").select("bucket", "id", "bits", "size", "apart")

    groups = connected(
        once.select(F.explode(line_hashes(F.col("line"), edits, _common_phrases(long))).alias("bucket"), "id"),
        sketched,
        lambda pairs: _similar(pairs, texts[0], edits),
    )
    named = firsts.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    keep = named.groupBy("group").agg(F.min("first").alias("keep"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = named.select("id", "group").join(keep, "group").select("id", "keep")
    repeated = saved(repeated.unionByName(_widespread(spots.where("not long"), short_documents)), "repeated")
    return (
        possibly_in(spots.select("id", "doc", "place"), "id", repeated)
        .join(repeated, "id")
        .where(F.struct("doc", "place") != F.col("keep"))
        .groupBy("doc")
        .agg(F.collect_set("place").alias("places"))
    )


def _sketches(texts: DataFrame, edits: int) -> DataFrame:
    """Of each line its number of words, their bits, and how many may differ from those of a line that nearly repeats it."""

    def sketch(words: Column) -> Column:
        return F.struct(word_bits(words).alias("bits"), F.size(words).alias("size"))

    # A changed word flips two bits.
    apart = F.greatest(F.lit(BITS_PER_EDIT * edits), 2 * word_edits(F.col("size")))
    return texts.select("id", let(_words(F.col("line")), sketch).alias("sketch")).select("id", "sketch.*").withColumn("apart", apart)


def _similar(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Those of `pairs` that nearly repeat each other. Each line's words are coded once, however many pairs it is in."""
    pairs = saved(pairs, "pairs")
    words = _words(F.col("line"))
    coded = F.decode(coded_words(words), "UTF-32").alias("coded")
    few = F.when(_has_few_words(F.size(words), edits), F.col("line")).alias("line")
    a, b = (
        possibly_in(texts, "id", pairs.select(F.col(i).alias("id")))
        .select("id", few, coded)
        .dropDuplicates(["id"])
        .toDF(i, f"line_{i}", f"coded_{i}")
        for i in "ab"
    )
    allowed = word_edits(F.least(F.length("coded_a"), F.length("coded_b")))
    by_word = (allowed > 0) & (F.call_function("levenshtein", F.col("coded_a"), F.col("coded_b"), allowed) >= 0)
    by_character = F.levenshtein("line_a", "line_b", edits) >= 0
    return pairs.join(a, "a").join(b, "b").where(by_character | by_word).select("a", "b")


def deduplicated(docs: DataFrame, edits: int = EDITS, **short) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, and __lines and __removed, their numbers.

    All other lines stay as they are. Null texts stay null. Of repeated rows, which are one document,
    one stays. Columns that begin with two underscores are reserved. Options are those of `repeated_lines`.
    """
    repeated = saved(repeated_lines(docs, edits, **short), "places")
    keyed = docs.withColumn("__key", F.xxhash64(document_key()))
    copied = keyed.groupBy("__key").count().where("count > 1").select("__key")
    # Only documents that have copies or lose lines have to move.
    split = marked(keyed, "__key", copied.unionByName(repeated.select(F.xxhash64("doc").alias("__key")))).drop("__key")
    whole = split.where("not __possible").withColumn("__places", F.lit(None).cast("array<int>"))
    cut = without_repeated_rows(split.where("__possible")).join(
        repeated.withColumnsRenamed({"doc": "__doc", "places": "__places"}), "__doc", "left"
    )
    lines = F.split("text", "\n")

    def left_over(of: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(of) - 1), "__places")
        return F.array_join(F.transform(kept, lambda i: F.get(of, i)), "\n")

    return (
        cut.drop("__doc")
        .unionByName(whole)
        .withColumns({
            "text": F.when(F.col("__places").isNull(), F.col("text")).otherwise(let(lines, left_over)),
            "__lines": F.coalesce(F.size(lines), F.lit(0)),
            "__removed": F.coalesce(F.size("__places"), F.lit(0)),
        })
        .drop("__possible", "__places")
    )
