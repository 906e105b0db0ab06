"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, with map-side aggregation so that only partial
counts are shuffled. The model is a matrix of log probabilities with a column for each hash bucket,
so its size does not depend on the corpus. It is broadcast, and texts are scored in sparse batches.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from innstar.llm.workers import (
    CharacterMap,
    PerWorker,
    decoded,
    row_slices,
    run_starts,
    struct_array,
    text_sizes,
    utf8,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# A language covers an n-gram if it assigns it a log probability above this uniform baseline.
UNIFORM_LOG_PROB = -math.log(BUCKETS)
# At four bytes per bucket, this caps the model at 128 MiB.
MAX_LANGUAGES = 256
# A task flushes its partial counts once it has buffered this many languages.
LANGUAGES_PER_TASK = 32
BLOCK_CHARACTERS = 1 << 16
# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of bucket log probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SEPARATOR
    )


def _count_ngrams(
    texts: Sequence[str], char_map: CharacterMap
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse text-by-bucket count matrix as (rows, buckets, counts) blocks in row order.

    Non-letters are separators. An n-gram may begin or end with a separator but not span one, so
    n-grams never cross text boundaries.
    """
    code_points = char_map(
        "".join(f" {text}" for text in texts) + " " * MAX_NGRAM_LENGTH
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 1 for text in texts]
    )
    for start in range(0, len(rows), BLOCK_CHARACTERS):
        row_bits = rows[start : start + BLOCK_CHARACTERS] << BUCKET_BITS
        window = code_points[start : start + len(row_bits) + MAX_NGRAM_LENGTH]
        is_letter = window != _SEPARATOR
        hashes = np.zeros_like(row_bits)
        is_valid = is_letter[: len(row_bits)]
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + window[offset:][: len(hashes)]
            ) * _HASH_MULTIPLIER
            if offset == 1:
                is_valid = is_valid | is_letter[1:][: len(hashes)]
            elif offset > 1:
                is_valid = is_valid & is_letter[offset - 1 :][: len(hashes)]
            keys.append((row_bits | (hashes >> (32 - BUCKET_BITS)))[is_valid])
        sorted_keys = np.sort(np.concatenate(keys))
        if len(sorted_keys):
            starts = run_starts(sorted_keys)
            unique_keys = sorted_keys[starts]
            yield unique_keys >> BUCKET_BITS, unique_keys % BUCKETS, np.diff(
                starts, append=len(sorted_keys)
            )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and bucket. An extra final bucket holds the text count."""
    char_map = CharacterMap(_normalize_character)
    partial_counts = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in batches:
        for row_slice in row_slices(text_sizes(batch["text"])):
            texts_by_language = defaultdict(list)
            for row in batch[row_slice].to_pylist():
                texts_by_language[row["language"]].append(decoded(row["text"]))
            for language, texts in texts_by_language.items():
                partial_counts[language][BUCKETS] += len(texts)
                for _, buckets, counts in _count_ngrams(texts, char_map):
                    np.add.at(partial_counts[language], buckets, counts)
                if len(partial_counts) >= LANGUAGES_PER_TASK:
                    yield from _to_sparse_batches(partial_counts)
                    partial_counts.clear()
    yield from _to_sparse_batches(partial_counts)


def _to_sparse_batches(
    partial_counts: Mapping[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for language, counts in partial_counts.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model on all rows with a non-null text and language, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    buckets. Unlike a pseudocount, it does not bias unseen n-grams towards the rarer languages.
    """
    counts_table = (
        docs.filter(col(text).isNotNull() & col(language).isNotNull())
        .select(
            col(language).cast("string").alias("language"), utf8(text).alias("text")
        )
        .mapInArrow(_count_by_language, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("language")
        .agg(collect_list(struct("bucket", "n")).alias("cells"))
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts_table) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    counts = np.zeros((len(counts_table), BUCKETS + 1), np.float32)
    for row, cells in zip(counts, counts_table["cells"], strict=True):
        buckets, bucket_counts = cells.values.flatten()
        row[buckets.to_numpy()] = bucket_counts.to_numpy()
    ngram_counts = counts[:, :BUCKETS]
    text_counts = counts[:, BUCKETS]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        tuple(counts_table["language"].to_pylist()),
        np.log(text_counts / text_counts.sum()),
        np.log((1 - smoothing) * frequencies + smoothing / BUCKETS),
    )


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._letters = CharacterMap(_normalize_character)

    def predict(self, encoded_texts: Sequence[bytes]) -> pa.StructArray:
        texts = list(map(decoded, encoded_texts))
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.full(len(texts), len(self._model.languages))
        score = np.zeros(len(texts))
        if self._model.languages:
            log_joint, coverage = self._evidence(texts)[:, :, has_letter]
            predictions[has_letter] = best_idx = log_joint.argmax(axis=0)
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            score[has_letter] = posterior * coverage[best_idx, np.arange(len(best_idx))]
        return struct_array(
            language=self._names.take(predictions), score=score, has_letter=has_letter
        )

    def _evidence(self, texts: Sequence[str]) -> np.ndarray:
        """Return the log joint probability and n-gram coverage for each language and text."""
        log_joint = np.zeros(len(texts)) + self._model.log_priors[:, None]
        covered_counts = np.zeros_like(log_joint)
        ngram_counts = np.zeros(len(texts))
        for rows, buckets, counts in _count_ngrams(texts, self._letters):
            starts = run_starts(rows)
            text_idx = rows[starts]
            ngram_counts[text_idx] += np.add.reduceat(counts, starts)
            for lang_idx, log_probs in enumerate(self._model.log_probabilities):
                weights = log_probs.take(buckets)
                log_joint[lang_idx, text_idx] += np.add.reduceat(
                    weights * counts, starts
                )
                covered_counts[lang_idx, text_idx] += np.add.reduceat(
                    (weights > UNIFORM_LOG_PROB) * counts, starts
                )
        return np.stack([log_joint, covered_counts / np.maximum(ngram_counts, 1)])


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is the language's posterior times the fraction of the text's n-grams that it covers.
    The posterior alone is overconfident on long texts, even for languages unseen in training.

    Texts that are null or contain no letters get 'und' with score 0, as do all texts if the model
    is empty. Ties are broken by language name. All rows are kept, including duplicates, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _predict_language(docs, model, text)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.35,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model. Texts that are null or contain no letters
    are always dropped. If the model is empty, all other rows are kept.
    """
    prediction = _predict_language(docs, model, text)
    if not model.languages:
        return docs.filter(prediction["has_letter"])
    is_allowed = prediction["language"].isin(
        *(model.languages if languages is None else languages)
    )
    return docs.filter(
        prediction["has_letter"] & is_allowed & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    return PerWorker(docs.sparkSession, _Scorer, model).over_texts(
        _Scorer.predict, text, "language string, score double, has_letter boolean"
    )
