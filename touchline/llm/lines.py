"""Deleting repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions.

The least line hash of each window is a fingerprint, so equal windows are sure to have the same one.
The positions of fingerprints that occur more than once are extended both ways, into the windows that
chose them. Each window is matched only with its earliest occurrence, never with all of them, and
overlapping windows add up to repeated runs of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bloom import bloom_left_join, build_key_filter
from touchline.llm.corpus import deduplicate_by_id, settle
from touchline.llm.salting import join_salted

MIN_LINES = 3
MIN_CHARS = 200


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Delete each run of ``min_lines`` lines, or of ``min_chars`` characters, that also starts earlier.

    Earlier means in a document with a smaller id, or higher up in the same one; runs are judged on the
    input. Lines are compared without outer blanks, as 64-bit hashes. Blank lines stay and interrupt no run.
    Adds ``removed_lines``, their numbers from 0. Other columns pass through, unless they have that name.

    A null text stays null, and a very long one is searched whole. Of rows that share an id, only the one with
    the greatest text stays, and a row without an id loses nothing.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line.")
    docs = deduplicate_by_id(docs)
    positions = settle(
        winnow_fingerprints(
            docs.filter(F.col("doc_id").isNotNull()), min_lines, min_chars
        )
    )
    recurring = settle(
        positions.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    candidates, _ = build_key_filter(recurring, "fingerprint").split(positions)
    place = F.struct("doc_id", F.col("window.number").alias("numbers"))
    windows = settle(
        join_salted(
            candidates,
            recurring,
            "fingerprint",
            size="count",
            spread_by=["doc_id"],
            strategy="shuffle_hash",
        )
        .select(
            "doc_id",
            F.explode(fingerprint_windows(min_lines, min_chars)).alias("window"),
        )
        .select(F.col("window.hash").alias("hashes"), place.alias("place"))
    )
    runs = windows.groupBy("hashes").agg(
        F.min("place").alias("earliest"), F.count("*").alias("count")
    )
    repeated = settle(
        join_salted(
            windows,
            settle(runs.filter(F.col("count") > 1)),
            "hashes",
            size="count",
            spread_by=["place"],
        )
        .filter(F.col("place") > F.col("earliest"))
        .select("place.doc_id", F.explode("place.numbers").alias("number"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )
    return (
        bloom_left_join(docs, repeated)
        .withColumn(
            "text",
            F.coalesce(_remove_lines(F.col("text"), F.col("removed_lines")), "text"),
        )
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
    )


def winnow_fingerprints(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """One row per line that is the rightmost minimum of a window.

    It has the line's hash as ``fingerprint``, the lines ``near`` it, and how many of those come ``before`` it.
    """

    def describe(line: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    hashed = docs.select(
        "doc_id",
        F.filter(F.transform(trimmed, describe), lambda line: line.chars > 0).alias(
            "lines"
        ),
    )

    def surroundings(line: Column, index: Column) -> Column:
        before = F.least(index, F.lit(min_lines - 1))
        near = F.slice("lines", index - before + 1, before + min_lines)
        return F.struct(
            line.hash.alias("fingerprint"), before.alias("before"), near.alias("near")
        )

    positions = hashed.select("doc_id", F.inline(F.transform("lines", surroundings)))
    return positions.filter(F.size(fingerprint_windows(min_lines, min_chars)) > 0)


def fingerprint_windows(min_lines: int, min_chars: int) -> Column:
    """Extend a position both ways, into all windows that have it as their fingerprint."""

    def window(left: int, length: int) -> Column:
        lines = F.slice("near", F.col("before") - left + 1, length)
        inside = (F.col("before") >= left) & (
            F.col("before") - left + length <= F.size("near")
        )
        chars = F.aggregate(lines.chars, F.lit(0), lambda total, more: total + more)
        chooses = (
            F.array_position(F.reverse(lines.hash), F.array_min(lines.hash))
            == length - left
        )
        return F.when(
            inside,
            F.when(
                chooses & (F.lit(length == min_lines) | (chars >= min_chars)), lines
            ),
        )

    shapes = [
        window(left, length)
        for length in range(1, min_lines + 1)
        for left in range(length)
    ]
    return F.array_compact(F.array(*shapes))


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    # As the argument of a function, the text is split once rather than once per line.
    return F.when(
        numbers.isNotNull(), F.transform(F.array(F.split(text, "\n")), rejoin)[0]
    )
