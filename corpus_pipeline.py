"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. See each stage's operator for how it handles edge-case rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import exact, jaccard, language, mixing, packing
from touchline.llm.corpus import MEMORY_SETTINGS, read_corpus_table, apply_step_conf
from touchline.llm.tokens import (
    DEFAULT_RANKS_FILE,
    broadcast_vocabulary,
    resolve_tokenizer_file,
)
from touchline.session import build_session
from touchline.sources.landed import fingerprint_input
from touchline.sources.scratch import scratch_scope
from touchline.sources.store import TableStore


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents, and drop texts with no known language or no letters.

    As the first stage, it also limits the session's buffer sizes, since callers write stage outputs themselves.
    ``run`` restores the original session configuration.
    """
    for name, value in MEMORY_SETTINGS.items():
        spark.conf.set(name, value)
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the highest id per group."""
    return exact.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, plus all rows with a null id."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to approximate its target size."""
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every token of every row, including duplicate rows, into training sequences."""
    return packing.pack_sequences(docs, broadcast_vocabulary(spark))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to Parquet and reading it back.

    ``store`` saves each output under its stage name, along with the version of its input. A rerun with
    the same store recomputes only the stages that are incomplete or whose input has changed.
    """
    resolve_tokenizer_file(None, DEFAULT_RANKS_FILE)
    store = store or TableStore.scratch(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_version = fingerprint_input(spark, sf_dir, "documents")
    with apply_step_conf(spark):
        for name, stage in STAGES:
            if not store.has(name) or store.noted(name) != input_version:
                with scratch_scope(spark), store.commit() as commit:
                    commit.replace(name, stage(spark, docs, sf_dir))
                    commit.note(name, input_version)
            docs, input_version = store.read(name), store.version(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the path of the packed sequences."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder of the stages' results; a stopped run resumes from it",
    )
    args = parser.parse_args()
    store = TableStore(build_session(), args.output)
    run(store.spark, args.input, store)
    print(store.location(STAGES[-1][0]))


if __name__ == "__main__":
    main()
