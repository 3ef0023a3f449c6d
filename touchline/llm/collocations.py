"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

All statistics come from a single stripes table. Stripe entries are the candidate phrases, stripe totals are
the counts of their subphrases, and each stripe's maximum identifies candidates subsumed by a longer phrase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import settle, sanitized_text
from touchline.llm.language import UNDETERMINED
from touchline.llm.salting import join_salted
from touchline.llm.stripes import OCCURRENCES_PER_SEGMENT, count_stripes
from touchline.operators.ordered import number_rows_in_slices

MAX_WORDS = 5
MIN_COUNT = 100
SUBSUMING_PERCENT = 100
TOP_PHRASES = 2000
_SCORE_SCALE = 1000


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsuming_percent: int = SUBSUMING_PERCENT,
    per_segment: int = OCCURRENCES_PER_SEGMENT,
) -> DataFrame:
    """Find and score, per ``lang``, each ``phrase`` of 2 to ``max_words`` words with count ``a`` >= ``min_count``.

    Texts are ASCII-lowercased and split into fragments at line breaks and at ``.,;:!?``. Words are delimited by
    spaces and tabs, and ``n`` is the total word count. Phrases may overlap but never cross a fragment boundary.
    Splitting a phrase in two gives parts with counts ``l`` and ``r``. Its ``score`` is the minimum of
    floor(1000 a n / (l r)) over all splits, with ties going to the earliest split. A phrase is dropped if a longer
    candidate contains it and has at least ``subsuming_percent`` percent of its count.

    A null ``lang`` becomes ``und``. A null or empty text has no words, and long texts are not truncated.
    Duplicate rows are counted too. Other columns are ignored. ``per_segment`` does not affect the result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase needs at least two words and one occurrence.")
    texts_df = docs_df.select(
        F.coalesce(F.make_valid_utf8("lang"), F.lit(UNDETERMINED)).alias("lang"),
        sanitized_text(),
    )
    return score_phrases(
        count_stripes(texts_df, max_words, min_count, per_segment), subsuming_percent
    )


def score_phrases(
    stripes_df: DataFrame, subsuming_percent: int = SUBSUMING_PERCENT
) -> DataFrame:
    """Drop subsumed phrases from the output of ``count_stripes`` and score the rest; see ``mine_collocations``."""
    prefixes_df = settle(
        stripes_df.groupBy("lang", F.col("prefix").alias("phrase")).agg(
            F.sum("total").alias("total"),
            F.max(F.array_max(F.map_values("extensions"))).alias("most_with_next"),
        )
    )
    entries_df = stripes_df.filter(F.col("prefix") != "").select(
        "lang", "prefix", F.explode("extensions").alias("word", "a")
    )
    candidates_df = entries_df.select(
        "lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), "a"
    )
    # A phrase is at least as frequent as any phrase containing it, so checking one-word extensions is enough.
    by_suffix = candidates_df.groupBy(
        "lang", F.split("phrase", " ", 2)[1].alias("phrase")
    )
    max_extension_count = F.greatest("most_with_next", "most_with_previous")
    unsubsumed_df = (
        candidates_df.join(prefixes_df.drop("total"), ["lang", "phrase"], "left")
        .join(
            by_suffix.agg(F.max("a").alias("most_with_previous")),
            ["lang", "phrase"],
            "left",
        )
        .filter(
            max_extension_count.isNull()
            | (100 * max_extension_count < subsuming_percent * F.col("a"))
        )
    )
    counts_df = _with_affix_counts(
        settle(unsubsumed_df.select("lang", "phrase", "a")), prefixes_df
    )
    total_words = F.col("totals")[0]
    return counts_df.withColumn("cut", _min_split_score(total_words)).select(
        "lang", "phrase", "a", "cut.l", "cut.r", total_words.alias("n"), "cut.score"
    )


def top_collocations(phrases_df: DataFrame, limit: int = TOP_PHRASES) -> DataFrame:
    """Return the top ``limit`` phrases per language with their ``rank``.

    Phrases are ordered by descending score, then by descending count, then in code point order.
    """
    ranked_df = number_rows_in_slices(
        phrases_df, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    return ranked_df.filter(F.col("rank") <= limit).select(
        "lang", "rank", *phrases_df.drop("lang").columns
    )


def _with_affix_counts(phrases_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add ``totals``, which maps k to the count of the k-word prefix and -k to the count of the k-word suffix."""
    n_gaps = F.size(F.split("phrase", " ")) - 1
    affixes_df = phrases_df.withColumn(
        "k", F.explode(F.sequence(-n_gaps, n_gaps))
    ).withColumn(
        "part",
        F.struct(
            "lang",
            F.call_function("substring_index", "phrase", F.lit(" "), "k").alias(
                "phrase"
            ),
        ),
    )
    totals_df = prefixes_df.select(F.struct("lang", "phrase").alias("part"), "total")
    affix_counts_df = settle(
        affixes_df.groupBy("part")
        .agg(F.count("*").alias("n_uses"))
        .join(totals_df, "part")
    )
    return (
        join_salted(
            affixes_df, affix_counts_df, "part", size="n_uses", spread_by=["phrase"]
        )
        .groupBy(*phrases_df.columns)
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "total"))).alias("totals"))
    )


def _min_split_score(total_words: Column) -> Column:
    n_words = F.size(F.split("phrase", " "))

    def score_split(k: Column) -> Column:
        left = F.col("totals")[k]
        right = F.col("totals")[k - n_words]
        numerator = F.col("a").cast("decimal(38,0)") * total_words * _SCORE_SCALE
        denominator = left.cast("decimal(38,0)") * right
        score = F.call_function("div", numerator, denominator)
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), score_split))
