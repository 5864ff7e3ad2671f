"""Removal of lines that repeat, or nearly repeat, a line found earlier.

Two lines match if few characters are inserted, deleted or replaced: at most ``edits`` in
lines under 64 characters, and as many more with each doubling of the shorter line's length
from there on, so that a changed word doesn't hide a copy.

Lines of about one length form a class, and those just above its end belong to it, too. A
line is cut into one segment more than the edits allowed, half of them counted from its start
and half from its end, so at least one segment survives in any match, and is shifted by few
characters. Segments are indexed with their class and number; each line probes the index with
the substrings that an allowed shift can bring in line with a segment of an earlier line. Pairs
that meet and agree in their letter counts, as far as the edits allow, are verified by Spark's
banded edit distance. The index is worked through in parts, a few segment numbers at a time,
which bounds the disk space.

One match is enough for a line to go. So a line is first compared with the earliest line it
meets, which settles nearly all lines of a large group of near copies, then with the earliest
FRONT lines of each of its keys. Lines still without a match then meet the others of crowded
keys, so none is missed, and the pairs grow with the lines instead of the square of a group.

Lines come in order of their document's id and their place in it. A line goes if an equal
or matching line comes before it. Lines under ``shortest`` characters go only if an equal
line comes before: few edits would turn them into anything. Blank lines always stay, since
they set paragraphs apart. Everything is built-in SQL functions, and copies of a line are
compared once.

Null and empty texts have no lines to remove and stay as they are. Rows that repeat a
document's id count as one document in the result of ``repeated_lines``. An empty table
gives an empty result. Other columns are passed on by ``without_repeats``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import passing_tables, settled

SHORTEST = 20
LETTERS = "eaintrosludh"  # the commonest of Latin scripts
PARTS = 4
FRONT = 4  # lines of a key that all others meet first


def class_start(size: Column) -> Column:
    """The shortest length in the class of ``size``: four classes for each doubling."""
    low_bits = F.greatest(F.length(F.bin(size)) - 3, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, low_bits), low_bits)


def allowed_edits(size: Column, edits: int) -> Column:
    """Edits between a line of ``size`` characters and one as long or longer."""
    return edits * F.greatest(F.length(F.bin(size)) - 5, F.lit(1))


def segment_keys(lines: DataFrame, part: int, shifted: bool) -> DataFrame:
    """(key, id): keys of the segments whose number is ``part`` modulo PARTS.

    ``lines`` name their class's shortest length and its edits as ``start`` and ``most``. With
    ``shifted``, the keys of all substrings that may equal such a segment of another line, and
    whether a key is the line's ``own``. Rows are many, so they carry no more than they must."""
    number, most = F.col("number"), F.col("most")
    length = F.floor(F.col("start") / (most + 1)).cast("int")
    # From either end, the first surviving segment that has no more edits before it than segments
    # has exactly as many. Both ends can't lack one, since that takes an edit for each segment.
    reach = F.least(number, most - number)
    begin = F.when(number * 2 <= most, number * length).otherwise(F.col("size") - (most - number + 1) * length)
    shifts = F.sequence(-reach, reach) if shifted else F.array(F.lit(0))
    return (lines.select("id", "line", "start", "most", "size", F.explode(F.when(
                most >= part, F.sequence(F.lit(part), most, F.lit(PARTS)))).alias("number"))
            .select("id", "line", "start", "number", begin.alias("begin"), length.alias("length"), F.explode(shifts).alias("shift"))
            .select(F.xxhash64("start", "number", F.substr("line", F.col("begin") + F.col("shift") + 1, F.col("length"))).alias("key"),
                    "id", *([(F.col("shift") == 0).alias("own")] if shifted else [])))


def letter_counts(line: Column) -> Column:
    """How often each of LETTERS occurs, modulo 32, five bits each."""
    counts = [F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit(""))) for letter in LETTERS]
    packed = F.lit(0).cast("long")
    for place, count in enumerate(counts):
        packed = packed.bitwiseOR(F.shiftleft((count % 32).cast("long"), 5 * place))
    return packed


def letters_apart(a: str, b: str) -> Column:
    """A lower bound on the difference of two lines' letter counts."""
    count = lambda packed, place: F.shiftright(packed, 5 * place).bitwiseAND(F.lit(31))
    return sum((F.abs((count(a, i) - count(b, i) + 48) % 32 - 16) for i in range(len(LETTERS))), F.lit(0))


def repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = SHORTEST, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, line_no): the lines to remove, counted from 0."""
    lines = (docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(r"\S"))
             .withColumn("hash", F.xxhash64("line")).withColumn("check", F.xxhash64(F.lit(1), "line")))
    place = F.struct("doc_id", "line_no")
    firsts = lines.groupBy("hash", "check").agg(F.min(place).alias("first"))
    near = near_lines(lines.where(F.length("line") >= shortest).groupBy("hash", "check").agg(
        F.min(place).alias("first"), F.any_value("line").alias("line")), edits, shortest)
    known = firsts.join(near.withColumn("near", F.lit(True)), ["hash", "check"], "left")
    return (lines.select("hash", "check", "doc_id", "line_no").join(known, ["hash", "check"])
            .where(F.col("near").isNotNull() | (place > F.col("first"))).select("doc_id", "line_no").distinct())


def near_lines(distinct: DataFrame, edits: int, shortest: int) -> DataFrame:
    """(hash, check) of the lines in ``distinct`` (hash, check, first, line) that match one with an earlier ``first``."""
    with passing_tables(distinct.sparkSession) as passing:
        size = F.length("line")
        # its first place names a line, so ids tell which line is earlier
        distinct = passing(distinct.select(F.col("first").alias("id"), "hash", "check", letter_counts(F.col("line")).alias("letters"), "line"),
                           "distinct-lines")
        sized = distinct.select("id", "line", size.alias("size"), class_start(size).alias("start"),
                                allowed_edits(size, edits).alias("most"))
        # a line just above its class's start may also match one of the class below
        below = F.col("start") - 1
        lower = sized.where((F.col("size") - allowed_edits(below, edits) < F.col("start")) & (below >= shortest)).withColumns(
            {"start": class_start(below), "most": allowed_edits(below, edits)})
        members = sized.unionByName(lower)

        def matching(pairs: DataFrame) -> DataFrame:
            """(id, hash, check) of the lines that match their earlier ``other``, among ``pairs`` (id, other)."""
            later = concerned.select("id", "hash", "check", "letters", "line")
            earlier = concerned.select(F.col("id").alias("other"), F.col("letters").alias("other_letters"), F.col("line").alias("other_line"))
            most = allowed_edits(F.least(F.length("line"), F.length("other_line")), edits)
            # an edit changes two letter counts by one at most
            near = pairs.join(later, "id").join(earlier, "other").where(
                (letters_apart("letters", "other_letters") <= 2 * most)
                & (F.call_function("levenshtein", F.col("line"), F.col("other_line"), most) >= 0))
            return settled(near.select("id", "hash", "check").distinct(), "near-lines")

        in_key = Window.partitionBy("key").orderBy("id")
        met = []
        for part in range(PARTS):
            earliest = segment_keys(members, part, False).withColumn("nth", F.row_number().over(in_key)).where(
                F.col("nth") <= FRONT + 1).select("key", F.col("id").alias("other"), "nth")
            # whoever meets the line after the front, or is it, has more to meet in a crowded key
            met.append(passing(segment_keys(members, part, True).join(earliest.hint("shuffle_hash"), "key").where(
                (F.col("other") < F.col("id")) | (F.col("nth") > FRONT) & (F.col("other") == F.col("id"))), "line-pairs"))
        met = reduce(DataFrame.union, met)
        front = met.where(F.col("nth") <= FRONT)
        # most lines meet none, and needn't be moved again
        concerned = passing(met.select("id").union(met.select("other")).distinct(), "concerned-ids")
        concerned = passing(distinct.join(concerned, "id", "left_semi"), "concerned-lines")
        near = matching(front.groupBy("id").agg(F.min("other").alias("other")))
        near = near.union(matching(front.select("id", "other").distinct().join(near.select("id"), "id", "left_anti")))
        # a line that is still there may match any earlier one of a crowded key
        crowded = met.where(F.col("nth") > FRONT).select("key", "id", "own").distinct()
        staying = passing(crowded.join(near.select("id"), "id", "left_anti").select("key", "id").distinct(), "open-lines")
        if not staying.isEmpty():
            others = crowded.where("own").select("key", F.col("id").alias("other"))
            pairs = staying.join(others, "key").where(F.col("other") < F.col("id")).select("id", "other").distinct()
            near = near.union(matching(passing(pairs, "line-pairs")))
        return near.select("hash", "check")


def removals(docs: DataFrame, **matching) -> DataFrame:
    """(doc_id, removed): the sorted numbers of each document's lines to remove, if any."""
    return repeated_lines(docs, **matching).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))


def without_repeats(docs: DataFrame, **matching) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the repeated lines taken out of the text.

    No row is dropped: a document of which every line repeats keeps an empty text."""
    found = removals(docs, **matching).withColumnsRenamed({"doc_id": "_doc_id", "removed": "_removed"})
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    text = F.element_at(F.transform(F.array(lines), lambda all_: F.array_join(
        F.transform(kept, lambda i: F.get(all_, i)), "\n")), 1)
    return docs.join(found, F.col("doc_id") == F.col("_doc_id"), "left").withColumn(
        "text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(text)).select(*docs.columns)
