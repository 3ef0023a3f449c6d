"""Exact deduplication with a two-pass Bloom filter.

The first pass records whether each filter bit was set by one hash or by several. A hash with a bit that
was set only once is guaranteed to be unique. In the second pass those rows skip the shuffle, and only the
candidate duplicates are shuffled and grouped by their full digest.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import flatten_bytes, chunk_slices
from touchline.llm.bloom import (
    WORDS_PER_SHARD,
    build_key_filter,
    build_duplicate_key_filter,
)
from touchline.llm.corpus import settle
from touchline.llm.salting import join_salted
from touchline.operators.ordered import top_n_per_group


def with_text_digest(docs_df: DataFrame) -> DataFrame:
    """Add ``text_sha256``, the hex digest of the ASCII-lowercased text. A null text is treated as empty."""
    return docs_df.withColumn("text_sha256", _text_digest(F.col("text")))


def mark_exact_duplicates(
    hashed_df: DataFrame, words_per_shard: int = WORDS_PER_SHARD
) -> DataFrame:
    """Flag exact duplicates, returning one row per ``doc_id`` and ``text_sha256``.

    Each row has ``keep_id`` (the greatest id with that digest), ``group_size`` and ``kept``. Input rows with the
    same id and digest are one document, and ``n_rows`` counts them. A row with a null id is kept only if none of
    its duplicates has an id. Other columns are ignored. The Bloom filter is built in shards of
    ``words_per_shard``, which affects neither the result nor the number of jobs.
    """
    digests_df = settle(hashed_df.select("doc_id", "text_sha256"))
    candidates_df, unique_df = build_duplicate_key_filter(
        digests_df, "text_sha256", words_per_shard
    ).split(digests_df)
    docs_df = settle(
        candidates_df.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n_rows"))
    )
    groups_df = docs_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined_df = join_salted(
        docs_df,
        settle(groups_df),
        "text_sha256",
        size="group_size",
        spread_by=["doc_id"],
    )
    one = F.lit(1).cast("long")
    return (
        unique_df.withColumns(
            {"keep_id": F.col("doc_id"), "group_size": one, "n_rows": one}
        )
        .unionByName(joined_df)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the greatest id and all its columns.

    A null text is treated as empty, and long texts are compared in full. Rows with the same id and text are
    reduced to one. Each text is hashed once; only rows whose id may have a row to drop are shuffled and rehashed.
    """
    marked_df = mark_exact_duplicates(
        with_text_digest(docs_df.select("doc_id", "text"))
    )
    dedup_key = F.struct("doc_id", "text_sha256").alias("identity")
    duplicates_df = settle(
        marked_df.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", dedup_key, "kept"
        )
    )
    candidates_df, unaffected_df = build_key_filter(duplicates_df, "doc_id").split(
        docs_df
    )
    keyed_df = with_text_digest(
        candidates_df.select(F.struct("*").alias("row"), "doc_id", "text")
    ).select("row", dedup_key)
    deduped_df = top_n_per_group(
        keyed_df, ["identity"], [F.xxhash64(F.to_json("row"))], 1
    )
    retained_df = deduped_df.join(
        duplicates_df.filter(~F.col("kept")), "identity", "left_anti"
    )
    return unaffected_df.union(retained_df.select("row.*"))


def _text_digest(text: Column) -> Column:
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        digests = []
        for chunk in chunk_slices(texts):
            data, offsets = flatten_bytes(pc.ascii_lower(texts[chunk]))
            digests += [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ]
        return pa.array(digests, pa.string())

    # Mark the UDF nondeterministic so that Spark does not rehash each text for every pushed-down filter.
    return digest.asNondeterministic()(text)
