"""Group rare spelling variants under much more frequent words at edit distance 1."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import settle
from touchline.llm.near_words import LETTERS_PER_CELL, find_single_edit_pairs

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10
_LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
_PAIR_DIRECTIONS = (("one", "other"), ("other", "one"))


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Null or empty texts produce no rows, and long texts are processed
    in full. Input rows are not deduplicated. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    tokens_df = docs.select("doc_id", F.explode_outer(tokens).alias("run")).filter(
        F.col("run").isNotNull()
    )
    token = F.col("run")
    lowercased = F.when(
        token.rlike("[A-Z]"), F.translate(token, ascii_uppercase, ascii_lowercase)
    ).otherwise(token)
    return tokens_df.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences_df: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_FREQUENCY_RATIO,
    letters_per_cell: int = LETTERS_PER_CELL,
) -> DataFrame:
    """Map each distinct ``word`` that meets ``min_length`` and ``min_count`` to its canonical spelling.

    ``n`` is the word's row count, including duplicates. ``n_near`` counts its neighbours: words that differ by
    exactly one inserted, deleted or substituted code point. ``form`` is the most frequent neighbour, with ties
    broken by code point order, and ``form_n`` is its count. Both are null unless that neighbour is at least
    ``min_ratio`` times as frequent. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, and long words are compared in full. Other columns are ignored.
    ``letters_per_cell`` limits the size of each task's k-d tree and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form has to be commoner than its variants, so the ratio must exceed 1."
        )
    counts_df = occurrences_df.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    words_df = settle(
        counts_df.filter(
            (F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count)
        )
    )
    edges = [
        F.struct(F.col(src).word.alias("word"), F.col(dst).alias("near"))
        for src, dst in _PAIR_DIRECTIONS
    ]
    top_neighbour = F.min(F.struct((-F.col("near.n")).alias("rarity"), "near.word"))
    neighbours_df = (
        find_single_edit_pairs(words_df, letters_per_cell)
        .select(F.inline(F.array(*edges)))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbour.alias("best"))
    )
    has_form = -F.col("best.rarity") >= min_ratio * F.col("n")
    forms_df = settle(
        words_df.join(neighbours_df, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.word")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(has_form, -F.col("best.rarity")).alias("form_n"),
        )
    )
    with_roots_df = forms_df.join(
        _resolve_roots(forms_df.filter(F.col("form").isNotNull())), "word", "left"
    )
    return with_roots_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(variants_df: DataFrame) -> DataFrame:
    """Follow each variant's chain of forms to its root.

    Counts grow geometrically along a chain, so chains are short. Join fan-out is bounded by a word's neighbour count.
    """
    levels = [
        variants_df.select("word", "form", "form_n").toDF("word", "root", "root_n")
    ]
    while not levels[-1].isEmpty():
        next_level_df = variants_df.select("word", "form").join(
            levels[-1].withColumnRenamed("word", "form"), "form"
        )
        levels.append(settle(next_level_df.select("word", "root", "root_n")))
    return (
        reduce(DataFrame.union, levels)
        .groupBy("word")
        .agg(F.max_by("root", "root_n").alias("root"))
    )
