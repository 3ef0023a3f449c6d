"""Language identification with span labels for mixed-language text.

Text is tokenized on whitespace and at script changes. Each word is scored per language by naive Bayes over
its hashed character n-grams, and languages that do not use its script are excluded.
Viterbi decoding then finds the best language sequence with a penalty for each switch, so an isolated
foreign word does not start a new span but a foreign paragraph does.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from touchline.llm.batches import (
    CHUNK_BYTES,
    EncodedWords,
    to_binary_array,
    code_points,
    flatten_bytes,
    chunk_slices,
    split_words,
)
from touchline.llm.bloom import build_key_filter
from touchline.llm.corpus import settle, sanitized_text
from touchline.operators.ordered import number_rows_in_slices

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 5000
SWITCH_PENALTY = 14.0
MIN_SCORE = 0.3

# Main Unicode blocks of each script, as inclusive code point ranges. All other letters share a catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 1
_MIN_SCRIPT_SHARE = 0.01
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 18
_N_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# Per-word score floor for languages that use the word's script, and the fixed score for those that do not.
_WORST_SCORE, _RULED_OUT = -6.0, -1e4
# A shared probability floor stops unseen n-grams from favouring the language with the least training data.
_MIN_PROBABILITY = 1e-7
_WHITESPACE_CODE_POINTS = [9, 10, 11, 12, 13, 32]
_LAST_BASIC_LATIN = SCRIPT_RANGES["Latin"][0][1]
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start long, end long, lang string>>"
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)


class LanguageModel(NamedTuple):
    """Sparse n-gram log probabilities per language, plus ``written_in``, a script-by-language usage mask.

    The layout is CSR: n-gram g has the entries from ``starts[g]`` to ``starts[g + 1]``, each a language index
    in ``holders`` and a value in ``log_probabilities``. Only n-grams seen in a language's training sample are
    stored, which takes at most 2 MiB per language.
    """

    languages: list[str]
    starts: np.ndarray
    holders: np.ndarray
    log_probabilities: np.ndarray
    written_in: np.ndarray


class _WordFeatures(NamedTuple):
    """Padded word ``widths``, n-gram hashes by length and position (``grams``), letter counts and script ids."""

    widths: np.ndarray
    grams: list[np.ndarray]
    letters: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling at most ``documents_per_language`` full texts per language.

    The sample is each language's distinct texts with the smallest hashes, so duplicates have no effect. Rows
    with a null in either column are ignored. Any number of languages is supported.
    """
    sample_key = F.struct("lang", F.xxhash64("text").alias("hash")).alias("lot")
    labelled = (
        labelled.select("text", "lang").dropna().select(sample_key, sanitized_text())
    )
    ranked_keys = number_rows_in_slices(
        labelled.select("lot.*").distinct(), ["lang"], ["hash"], "place"
    )
    sampled_keys = settle(ranked_keys.filter(F.col("place") <= documents_per_language))
    languages = sorted(
        row.lang for row in sampled_keys.select("lang").distinct().collect()
    )
    join_keys = sampled_keys.select(F.struct("lang", "hash").alias("lot"))
    sample = (
        build_key_filter(join_keys, "lot")
        .split(labelled)[0]
        .distinct()
        .join(join_keys, "lot", "left_semi")
    )
    partial_counts = sample.select("text", "lot.lang").mapInArrow(
        partial(_count_features, languages=languages),
        "feature int, language int, count double",
    )
    totals = settle(
        partial_counts.groupBy("feature", "language").agg(F.sum("count").alias("count"))
    ).toArrow()
    sorted_totals = totals.sort_by(
        [("feature", "ascending"), ("language", "ascending")]
    )
    features, language_ids, counts = (
        column.to_numpy() for column in sorted_totals.columns
    )

    is_ngram = (0 < features) & (features < _N_NGRAM_BUCKETS)
    is_script = features >= _N_NGRAM_BUCKETS
    script_counts = np.zeros((_N_SCRIPTS, len(languages)))
    script_counts[features[is_script] - _N_NGRAM_BUCKETS, language_ids[is_script]] = (
        counts[is_script]
    )
    features = features[is_ngram]
    language_ids = language_ids[is_ngram]
    counts = counts[is_ngram]
    log_probabilities = np.log(
        counts / np.bincount(language_ids, counts)[language_ids] + _MIN_PROBABILITY
    ).astype(np.float32)
    starts = np.searchsorted(features, np.arange(_N_NGRAM_BUCKETS + 1))
    written_in = script_counts > _MIN_SCRIPT_SHARE * sum(script_counts)
    return LanguageModel(languages, starts, language_ids, log_probabilities, written_in)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, computed from ``text`` only.

    The spans cover the whole text, as end-exclusive code point offsets. The prediction is the language that
    covers the most letters. Ties in letter count or in model fit go to the first language in code point order.
    The score is that language's share of all letters times its posterior probability; letters in a script
    the language does not use are not counted towards its share.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has
    no languages. Rows are classified independently, and long texts are not truncated. Other columns pass
    through, except that any with an output column's name are overwritten.
    """
    predicted = docs.withColumn(
        "lang_pred", _prediction_column(docs, model, switch_penalty)
    )
    return predicted.withColumns(
        {
            name: F.col("lang_pred")[name]
            for name in ("lang_pred", "score", "lang_spans")
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, unchanged. If the model has no languages, keep rows with a letter."""
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        _prediction_column(docs, model, SWITCH_PENALTY)["score"] >= min_score
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path's state at each step of concatenated sequences, given ``scores[step, state]``.

    Steps are rearranged in time-major order, so that each iteration is vectorized across all sequences.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(n_active)
    packed_indices = offsets[concat_ranges(0, lengths)] + np.repeat(
        length_rank, lengths
    )
    path_scores = np.empty(scores.shape[::-1], np.float32)
    path_scores[:, packed_indices] = scores.T
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), n_active[1:].tolist()))
    for prev_start, next_start, count in steps:
        previous = path_scores[:, prev_start : prev_start + count]
        path_scores[:, next_start : next_start + count] += np.maximum(
            previous - previous.max(axis=0), -penalty
        )

    states = path_scores.argmax(axis=0)
    keeps_state = path_scores - path_scores.max(axis=0) >= -penalty
    columns = np.arange(len(states))
    for prev_start, next_start, count in reversed(steps):
        next_states = states[next_start : next_start + count]
        previous = slice(prev_start, prev_start + count)
        np.copyto(
            states[previous],
            next_states,
            where=keeps_state[next_states, columns[previous]],
        )
    return states[packed_indices]


def _prediction_column(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    chunk_bytes = 2 * CHUNK_BYTES // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        predict_chunk = partial(
            _predict_languages,
            model=LanguageModel(*broadcast_model.value),
            penalty=penalty,
        )
        return pa.concat_arrays(
            [predict_chunk(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    return predict_language(sanitized_text())


def _extract_word_features(vocabulary: pa.Array) -> _WordFeatures:
    """Extract the n-gram hashes, letter count and script of each word.

    Hash 0 is a sentinel for an invalid n-gram: one that runs past its word, or does not start at or just
    before a letter.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(vocabulary.cast(pa.string())), " ", ""
    )
    widths = pc.utf8_length(padded).to_numpy()
    char_codes = code_points(padded)
    is_letter = np.strings.isalpha(char_codes.view("U1"))
    char_codes = np.where(
        is_letter | (char_codes > 127), char_codes, np.uint32(ord(" "))
    )
    offsets = lengths_to_offsets(widths)

    ngrams = []
    hashes = np.zeros(len(char_codes), np.uint32)
    is_valid = is_letter | np.roll(is_letter, -1)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ np.roll(char_codes, -shift)) * np.uint32(0x9E3779B1)
        ngrams.append(
            (hashes >> (32 - _NGRAM_HASH_BITS)) * (is_valid if shift else is_letter)
        )
        is_valid[np.maximum(offsets[1:] - shift - 1, offsets[:-1])] = False

    letter_offsets = lengths_to_offsets(is_letter)[offsets]
    first_letters = np.append(char_codes[is_letter], 0)[letter_offsets[:-1]]
    return _WordFeatures(
        widths, ngrams, np.diff(letter_offsets), _script_ids(first_letters)
    )


def _script_ids(letters: np.ndarray) -> np.ndarray:
    scripts = np.zeros(len(letters), np.int64)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            scripts[(first <= letters) & (letters <= last)] = script
    return scripts


def _script_boundaries(char_codes: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Return the positions of letters whose script differs from that of the previous letter in the same word."""
    if char_codes.max(initial=0) <= _LAST_BASIC_LATIN:
        return np.zeros(0, np.int64)
    letter_positions = np.flatnonzero(np.strings.isalpha(char_codes.view("U1")))
    changes = np.flatnonzero(np.diff(_script_ids(char_codes[letter_positions])))
    word_before, word_after = np.searchsorted(
        word_starts,
        [letter_positions[changes], letter_positions[changes + 1]],
        side="right",
    )
    return letter_positions[changes + 1][word_before == word_after]


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace, then split each distinct word at script boundaries."""
    vocabulary, codes, counts = words = split_words(texts)
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    if not len(boundaries := _script_boundaries(code_points(vocabulary), offsets[:-1])):
        return words
    data, _ = flatten_bytes(vocabulary)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    tokens = to_binary_array(
        data, byte_offsets[np.sort(np.append(offsets, boundaries))]
    ).view(pa.string())
    token_offsets = np.arange(len(offsets)) + np.searchsorted(boundaries, offsets)
    n_tokens = np.diff(token_offsets)[codes]
    return EncodedWords(
        tokens,
        concat_ranges(token_offsets[codes], n_tokens),
        np.diff(lengths_to_offsets(n_tokens)[lengths_to_offsets(counts)]),
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(_N_NGRAM_BUCKETS + _N_SCRIPTS)
            for chunk in chunk_slices(texts):
                words = _tokenize(texts[chunk])
                features = _extract_word_features(words.vocabulary)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for hashes in features.grams:
                    counts += np.bincount(
                        hashes, np.repeat(word_counts, features.widths), len(counts)
                    )
                counts += np.bincount(
                    _N_NGRAM_BUCKETS + features.scripts,
                    word_counts * features.letters,
                    len(counts),
                )
            feature_ids = np.flatnonzero(counts).astype(np.int32)
            language_ids = np.full_like(
                feature_ids, bisect_left(languages, lang.as_py())
            )
            yield pa.record_batch(
                {
                    "feature": feature_ids,
                    "language": language_ids,
                    "count": counts[feature_ids],
                }
            )


def _ngram_log_prob_table(
    ngrams: list[np.ndarray], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense n-gram-by-language log probability table for ``ngrams``, and a hash-to-row lookup."""
    is_present = np.zeros(_N_NGRAM_BUCKETS, bool)
    for hashes in ngrams:
        is_present[hashes] = True
    n_entries = np.diff(model.starts)[is_present]
    table = np.full(
        (len(n_entries), len(model.languages)), np.log(_MIN_PROBABILITY), np.float32
    )
    entries = concat_ranges(model.starts[:-1][is_present], n_entries)
    table[segment_ids(n_entries), model.holders[entries]] = model.log_probabilities[
        entries
    ]
    return table, np.cumsum(is_present) - 1


def _score_words(features: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Score each word for each language, relative to the word's best candidate language."""
    table, row_lookup = _ngram_log_prob_table(features.grams, model)
    position_scores = sum(
        table.take(row_lookup[hashes], axis=0) for hashes in features.grams
    )
    scores = (
        np.add.reduceat(position_scores, lengths_to_offsets(features.widths)[:-1])
        / _MAX_NGRAM_LENGTH
    )
    allowed_by_script = model.written_in | ~model.written_in.any(axis=1, keepdims=True)
    is_candidate = (
        allowed_by_script[features.scripts] | (features.letters == 0)[:, None]
    )
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    return np.where(is_candidate, np.maximum(scores, _WORST_SCORE), _RULED_OUT)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    predictions = [UNDETERMINED] * len(texts)
    confidences = np.zeros(len(texts))
    spans = [[]] * len(texts)
    words = _tokenize(texts)
    if model.languages and len(words.codes):
        features = _extract_word_features(words.vocabulary)
        scores = _score_words(features, model).take(words.codes, axis=0)
        states, rows = viterbi_decode(scores, words.counts, penalty), segment_ids(
            words.counts
        )
        letter_counts = features.letters[words.codes]
        in_script_counts = (
            letter_counts * model.written_in[features.scripts[words.codes], states]
        )

        span_starts = run_starts(rows, states)
        letter_counts, in_script_counts, scores = (
            np.add.reduceat(values, span_starts)
            for values in (letter_counts, in_script_counts, scores)
        )
        states, rows, lengths = (
            states[span_starts],
            rows[span_starts],
            pc.utf8_length(texts).to_pylist(),
        )
        for span_ids in np.split(np.arange(len(span_starts)), run_starts(rows)[1:]):
            if not (total_letters := letter_counts[span_ids].sum()):
                continue
            row = rows[span_ids[0]]
            top_language = np.bincount(
                states[span_ids], letter_counts[span_ids]
            ).argmax()
            top_span_ids = span_ids[states[span_ids] == top_language]
            log_likelihoods = scores[top_span_ids].sum(axis=0, dtype=np.float64)
            posterior = np.exp(
                log_likelihoods[top_language] - np.logaddexp.reduce(log_likelihoods)
            )
            predictions[row], confidences[row] = (
                model.languages[top_language],
                posterior * in_script_counts[top_span_ids].sum() / total_letters,
            )
            boundaries = [
                0,
                *_word_start_offsets(
                    texts[row], span_starts[span_ids[1:]] - span_starts[span_ids[0]]
                ),
                lengths[row],
            ]
            spans[row] = [
                (*span, model.languages[state])
                for *span, state in zip(boundaries, boundaries[1:], states[span_ids])
            ]
    columns = [
        pa.array(predictions, pa.string()),
        pa.array(confidences),
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_spans"])


def _word_start_offsets(text: pa.Scalar, word_indices: np.ndarray) -> list[int]:
    if not len(word_indices):
        return []
    char_codes = code_points(pa.array([text]))
    is_whitespace = np.isin(char_codes, _WHITESPACE_CODE_POINTS)
    starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1]))
    return np.union1d(starts, _script_boundaries(char_codes, starts))[
        word_indices
    ].tolist()
