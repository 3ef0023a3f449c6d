"""Predefined queries that run each operator over a full corpus table and summarize the result.

Texts are reported as digests so that two runs, or two copies of a corpus, are cheap to compare.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    chat,
    collocations,
    embeddings,
    exact,
    jaccard,
    language,
    lines,
    mixing,
    packing,
    pieces,
    secrets,
    spelling,
    substrings,
)
from touchline.llm.corpus import read_corpus_table, settle
from touchline.llm.tokens import broadcast_vocabulary
from touchline.sources.store import TableStore


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then reconstruct each from its windows to verify that no turn or target was lost.

    Hashing is sequential, so unlike the formatting step, this audit collects each conversation into a single row.
    """
    transcript = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    part = F.struct(
        "first_turn",
        F.array_join(transcript, "").alias("transcript"),
        chat.extract_loss_text().alias("loss"),
    )
    loss_text = F.array_join("parts.loss", "")
    return (
        chat.format_conversations(turns_df)
        .withColumn("turns", chat.parse_new_turns())
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            F.size("parts").cast("long").alias("n_windows"),
        )
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier documents, and hash the remainder."""
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return substrings.remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    digests_df = exact.with_text_digest(_read_texts(spark, data_dir))
    return exact.mark_exact_duplicates(digests_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets found in each document by an initial scan with an empty ledger."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda hit: F.concat_ws(":", hit.kind, hit.start, hit.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.scan_versions(
        _read_texts(spark, data_dir), TableStore.scratch(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return embeddings.cluster_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document with cyclic source weights 3, 1, 2 and a budget of 150% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    return plan_df.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "document.source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.cluster_near_duplicates(_read_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and return the cleaned text and removed lines."""
    cleaned_df = lines.remove_repeated_lines(_read_texts(spark, data_dir))
    return cleaned_df.withColumn("n_removed", F.size("removed_lines").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences of 512 to 8,192 tokens."""
    return packing.pack_sequences(
        _read_texts(spark, data_dir), broadcast_vocabulary(spark)
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = pieces.broadcast_piece_model(spark)
    encoded_df = pieces.encode_texts(_read_texts(spark, data_dir), model)
    digests_df = pieces.decode_ids(encoded_df, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_token_ids(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    return settle(digests_df)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of seven or more letters to the much more frequent spelling it is a variant of."""
    return spelling.group_variants(spelling.extract_words(_read_texts(spark, data_dir)))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 top-scoring collocations of two to five words that occur at least 100 times."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return collocations.top_collocations(collocations.mine_collocations(docs))


def _hash_token_ids(token_ids: Column) -> Column:
    """Compute the SHA-256 of the ids as little-endian 32-bit integers. No SQL function encodes an array this way."""

    @F.arrow_udf("string")
    def sha256_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in batch
                ]
            )

    return sha256_udf(token_ids)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
