import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    random_words,
    run_duckdb_query,
)
from touchline.llm import packing, queries, tokens

COSTS = {4: 6, 10: 11, 16: 20}
END_TOKEN = 50256


@pytest.fixture(scope="module")
def vocabulary(spark):
    return tokens.broadcast_vocabulary(spark)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.DocumentEncoder(vocabulary.value)


@pytest.fixture(scope="module")
def tokenize():
    """Return a reference tokenizer that encodes whole texts with the same vocabulary via Hugging Face tokenizers."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ[tokens.TOKENIZER_DIR_ENV_VAR]) / "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_TOKEN,
    )


def naive_best_fit(sizes):
    """Return each bin's final capacity and item indices, using a linear scan of all bins for every item."""
    free_space, bins = [], []
    for item, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            free_space.append(
                min(
                    (length for length in COSTS if length >= size),
                    key=lambda length: COSTS[length] / length,
                )
            )
            bins.append([])
        bin_index = free_space.index(
            min(space for space in free_space if space >= size)
        )
        free_space[bin_index] -= size
        bins[bin_index].append(item)
    return [
        (min(n for n in COSTS if n >= sum(sizes[item] for item in items)), items)
        for items in bins
    ]


def test_best_fit_opens_cheapest_bin_and_shrinks_to_fit():
    # 12 needs the largest bin. 7 opens the bin with the lowest cost per token, 3 fills it, and the last bin shrinks.
    assert packing.pack_best_fit([12, 7, 3, 3, 2], COSTS) == (
        [0, 1, 1, 0, 2],
        [0, 0, 7, 12, 0],
        [16, 10, 4],
    )


@given(st.lists(st.integers(1, 16), max_size=40))
def test_bins_have_contiguous_offsets_and_minimal_capacity(sizes):
    bins, offsets, capacities = packing.pack_best_fit(sizes, COSTS)
    used = [0] * len(capacities)
    for size, bin_index, offset in zip(sizes, bins, offsets, strict=True):
        assert offset == used[bin_index]
        used[bin_index] += size
    assert capacities == [
        min(length for length in COSTS if length >= filled) for filled in used
    ]


def test_packing_round_trips_all_rows_including_edge_cases(
    spark, vocabulary, tokenize, chance
):
    rows = [
        (doc_id, " ".join(random_words(chance, chance.randint(1, 60))))
        for doc_id in range(10, 150)
    ]
    rows += [
        (1, None),
        (2, ""),
        *[(3, "again")] * 1500,
        (3, "other"),
        (None, "<|endoftext|>"),
    ]
    rows.append((4, "  \n ".join(random_words(chance, 5000))))
    docs = make_documents_df(spark, rows).selectExpr("*", "1 AS count", "2 AS document")
    costs = {32: 40, 64: 70, 128: 150}
    sequences = packing.pack_sequences(
        docs, vocabulary, costs, documents_per_shard=200
    ).collect()
    assert all(
        len(row.token_ids) == row.n_tokens <= row.capacity in costs for row in sequences
    )

    reconstructed = defaultdict(tuple)
    packed_pieces = [
        (piece, row.token_ids) for row in sequences for piece in row.pieces
    ]
    for piece, ids in sorted(packed_pieces, key=lambda pair: pair[0].token_start):
        reconstructed[piece.doc_id, piece.text_hash, piece.copy] += tuple(
            ids[piece.offset : piece.offset + piece.n_tokens]
        )
    assert Counter((key[0], ids) for key, ids in reconstructed.items()) == Counter(
        (doc_id, tokenize(t)) for doc_id, t in rows
    )
    assert sum(row.n_tokens for row in sequences) == sum(
        map(len, reconstructed.values())
    )
    repacked_df = packing.pack_sequences(
        make_documents_df(spark, rows[::-1], partitions=5), vocabulary, costs, 200
    )
    assert sorted_rows(sequences) == sorted_rows(repacked_df)


def test_packing_matches_naive_best_fit(spark, vocabulary, chance):
    sizes = [chance.randint(1, 16) for _ in range(300)]
    docs = make_documents_df(
        spark, {doc_id: " word" * (size - 1) for doc_id, size in enumerate(sizes)}
    )
    longest_first = sorted(range(300), key=lambda doc_id: -sizes[doc_id])
    expected = naive_best_fit([sizes[doc_id] for doc_id in longest_first])
    actual_df = (
        packing.pack_sequences(docs, vocabulary, COSTS)
        .orderBy("sequence_id")
        .select("capacity", "doc_ids")
    )
    assert actual_df.collect() == [
        (capacity, [longest_first[item] for item in items])
        for capacity, items in expected
    ]


@pytest.mark.parametrize(
    "gap", ["", "\n", "日本", "\n" * 20_000, " \u00a0" * 20_000 + "\x1c"], ids=len
)
def test_long_unspaced_text_matches_reference_tokenizer(encoder, tokenize, chance, gap):
    text = gap.join(random_words(chance, 5000 if len(gap) < 9 else 3)) + gap
    assert tuple(encoder.encode(pa.array([text]))[0]) == tokenize(text)


def test_very_long_word_or_whitespace_run_is_fully_tokenized(encoder):
    _, lengths = encoder.encode(pa.array(["\x01" * 1_000_000, "\n" * 2_000_001 + "x"]))
    assert lengths.tolist() == [1_000_001, 1_000_003]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.text("as't1.é   \n\u00a0\x1c", max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_deduplicated_word_encoding_matches_reference_tokenizer(
    encoder, tokenize, texts
):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert list(map(tuple, np.split(ids, lengths.cumsum()[:-1]))) == list(
        map(tokenize, texts)
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        packing.pack_sequences(make_documents_df(spark, []), vocabulary).collect() == []
    )


def test_query_packs_all_tokens_with_low_padding(spark, data_dir, tokenize):
    sequences = queries.packed_sequences(spark, data_dir).collect()
    n_tokens = sum(
        len(tokenize(row["text"]))
        for row in run_duckdb_query(data_dir, "FROM documents")
    )
    assert sum(len(row.token_ids) for row in sequences) == n_tokens
    assert n_tokens > 0.98 * sum(row.capacity for row in sequences)
