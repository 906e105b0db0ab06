"""Fit a toxicity lexicon from labelled documents in any language.

Terms are words and stems (prefixes) that occur mostly in toxic documents. Exceptions are the
phrases in which those terms occur in clean documents. The length exponent and toxic density
threshold are then calibrated to minimize classification errors.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    size,
    split,
    xxhash64,
)

from innstar.llm.folding import TextNormalizer
from innstar.llm.simhash import shingle_hashes
from innstar.llm.toxicity import STEM_WILDCARD, Lexicon, Matcher, compute_match_stats
from innstar.llm.workers import PerWorker, decoded, struct_array
from innstar.sources.scratch import materialize, short_lived_tables

STEM_LENGTHS = range(4, 9)
LENGTH_POWERS = (0.5, 0.75, 1.0)
MAX_ENTRY_LENGTH = 64
# Minimum occurrences of a term in toxic documents. Each word counts once per document.
MIN_OCCURRENCES = 3
# Minimum document frequency for a term or exception.
MIN_DOCUMENTS = 2
# Log-likelihood ratio threshold that about one term in 100,000 reaches by chance.
STRONG_EVIDENCE = 12
# Size of a Spark bitmap in bits. Each term's documents are hashed into one bitmap.
BITMAP_BITS = 32_768


@short_lived_tables()
def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 50_000,
    max_entries: int = 10_000,
) -> Lexicon:
    """Fit a lexicon on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Rows with a null id or label are ignored, and an id with conflicting labels is toxic. Exact
    duplicates and most near-duplicates count once, so that benign words in a heavily duplicated
    toxic document do not become terms. Terms and exceptions are each capped at ``max_entries``.
    The lexicon is empty unless there are both toxic and clean examples.
    """
    examples = _build_training_examples(
        docs.select(key, text), labels.select(key, label), max_examples
    )
    word_counts = dict(
        examples.groupBy("toxic").agg(F.sum(size(_distinct_words()))).collect()
    )
    if len(word_counts) < 2:
        return Lexicon({})
    prior = word_counts[True] / sum(word_counts.values())
    lexicon = Lexicon(
        _select_weighted_terms(_select_candidates(examples, prior, max_entries), prior)
    )
    lexicon = replace(
        lexicon,
        exceptions=_find_exception_phrases(examples, lexicon, prior, max_entries),
    )
    return _calibrate_lexicon(examples, lexicon)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return normalized ``words``, deduplicated by label (``toxic``) and MinHash (``family``)."""
    sampled_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max(col("label").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    normalized = PerWorker(docs.sparkSession, TextNormalizer).over_texts(
        _normalize_and_minhash, "text", "words string, family long"
    )
    return materialize(
        docs.toDF("id", "text")
        .join(broadcast(sampled_labels), "id")
        .select(
            "toxic",
            normalized["family"].alias("family"),
            normalized["words"].alias("words"),
        )
        .groupBy("toxic", "family")
        .agg(F.min("words").alias("words"))
    )


def _normalize_and_minhash(
    fold: TextNormalizer, texts: Sequence[bytes]
) -> pa.StructArray:
    normalized = [fold(decoded(text)).strip() for text in texts]
    minhashes = [
        min(shingle_hashes(text.encode().split(), 3).tolist(), default=0)
        for text in normalized
    ]
    return struct_array(words=normalized, family=[value % 2**63 for value in minhashes])


def _count_entry_occurrences(examples: DataFrame, entries: Column) -> DataFrame:
    """Count the occurrences of each ``entry`` in ``toxic`` and ``clean`` examples."""
    return (
        examples.select("toxic", explode_outer(entries).alias("entry"))
        .groupBy("entry")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )


def _has_valid_entry_length() -> Column:
    return F.length("entry").between(1, MAX_ENTRY_LENGTH)


def _distinct_words() -> Column:
    return array_distinct(split("words", " "))


def _with_stems(words: DataFrame) -> DataFrame:
    """Explode ``entry`` into one row for the word itself and one for each of its stems."""
    word = col("entry")
    stems = (
        concat(word.substr(1, length), lit(STEM_WILDCARD)) for length in STEM_LENGTHS
    )
    num_stems = greatest(F.length(word) - STEM_LENGTHS.start + 1, lit(0))
    forms = F.slice(array(word, *stems), 1, num_stems + 1)
    return words.withColumn("entry", explode(forms)).filter(_has_valid_entry_length())


def _select_candidates(
    examples: DataFrame, prior: float, max_entries: int
) -> list[Row]:
    """Return the top entries by ``evidence``, each with a bitmap of its toxic ``documents``."""
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * log(precision / prior) + coalesce(
        clean * log((1 - precision) / (1 - prior)), lit(0)
    )
    # Aggregate first, so that each word is stemmed once rather than once per occurrence.
    top_entries = materialize(
        _with_stems(_count_entry_occurrences(examples, _distinct_words()))
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic >= MIN_OCCURRENCES) & (precision >= (1 + prior) / 2))
        .withColumn("evidence", log_likelihood_ratio)
        .orderBy(desc("evidence"), "entry")
        .limit(max_entries)
    )
    words = examples.filter("toxic").select(
        "family", explode(_distinct_words()).alias("entry")
    )
    return (
        _with_stems(words)
        .join(broadcast(top_entries), "entry")
        .groupBy(*top_entries.columns)
        .agg(bitmap_construct_agg(col("family") % BITMAP_BITS).alias("documents"))
        .collect()
    )


def _select_weighted_terms(candidates: Sequence[Row], prior: float) -> dict[str, float]:
    """Greedily select non-redundant candidates and weight them by log odds ratio.

    A candidate with strong evidence is dropped if it almost always co-occurs with a single
    higher-ranked term. A weak one may be noise, so it is kept only if most of its documents are not
    yet covered by any term.
    """
    terms = {}
    selected_bitmaps = []
    covered_bitmap = 0
    for row in sorted(candidates, key=_candidate_sort_key):
        bitmap = int.from_bytes(row.documents, "little")
        doc_count = bitmap.bit_count()
        if row.evidence >= STRONG_EVIDENCE:
            is_informative = all(
                (bitmap & other).bit_count() <= 0.9 * doc_count
                for other in selected_bitmaps
            )
        else:
            is_informative = (bitmap & covered_bitmap).bit_count() <= 0.25 * doc_count
        if is_informative and doc_count >= MIN_DOCUMENTS:
            terms[row.entry] = math.log(
                (row.toxic / prior + 1) / (row.clean / (1 - prior) + 1)
            )
            selected_bitmaps.append(bitmap)
            covered_bitmap |= bitmap
    return terms


def _candidate_sort_key(row: Row) -> tuple:
    """Order by descending evidence, breaking ties in favour of the more specific entry."""
    return -row.evidence, row.entry.endswith(STEM_WILDCARD), -len(row.entry), row.entry


def _find_exception_phrases(
    examples: DataFrame, lexicon: Lexicon, prior: float, max_entries: int
) -> tuple[str, ...]:
    """Return the phrases around matched terms whose toxic rate does not exceed the prior."""
    matcher = PerWorker(examples.sparkSession, Matcher, lexicon)
    toxic, clean = col("toxic"), col("clean")
    benign_phrases = (
        _count_entry_occurrences(
            examples,
            matcher.over_texts(_extract_match_phrases, "words", "array<string>"),
        )
        .filter(
            _has_valid_entry_length()
            & (clean >= MIN_DOCUMENTS)
            & (toxic <= prior * (toxic + clean))
        )
        .orderBy(desc("clean"), "entry")
    )
    return tuple(row.entry for row in benign_phrases.take(max_entries))


def _extract_match_phrases(matcher: Matcher, texts: Sequence[bytes]) -> pa.Array:
    """Extract each match as whole words: alone, with the previous word, and with the next word."""
    phrases_per_text = []
    for text in texts:
        padded, phrases = f" {decoded(text)} ", set()
        for match_start, (_, match_end) in matcher.hits(padded).items():
            word_end = padded.index(" ", match_end)
            prev_start = padded.rfind(" ", 0, match_start)
            next_end = padded.find(" ", word_end + 1)
            spans = (
                (match_start, word_end),
                (prev_start, word_end),
                (match_start, next_end),
            )
            phrases.update(
                padded[start + 1 : stop] for start, stop in spans if -1 < start < stop
            )
        phrases_per_text.append(sorted(phrases))
    return pa.array(phrases_per_text, pa.list_(pa.string()))


def _calibrate_lexicon(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Tune the length exponent and density threshold, preferring the smallest exponent on ties."""
    match_stats = compute_match_stats(examples.sparkSession, lexicon, "words")
    log_density = F.round(log("found.weight") - col("power") * log("found.words"), 2)
    histogram = (
        examples.select("toxic", match_stats.alias("found"))
        .withColumn("power", explode(lit(list(LENGTH_POWERS))))
        .groupBy("power", log_density)
        .agg(expr("sum(if(toxic, 1, -1))"))
        .collect()
    )
    gains = defaultdict(dict)
    for power, value, gain in histogram:
        if value is not None:
            gains[power][value] = gain
    if not gains:
        return lexicon
    best_by_power = {
        power: _find_best_threshold(gains[power]) for power in LENGTH_POWERS
    }
    power = max(best_by_power, key=lambda power: best_by_power[power][0])
    return replace(
        lexicon, length_power=power, toxic_density=math.exp(best_by_power[power][1])
    )


def _find_best_threshold(gains: Mapping[float, int]) -> tuple[int, float]:
    """Return the maximum gain (true minus false positives) and its log density threshold.

    The threshold is midway between the lowest flagged log density and the next one down, but never
    corresponds to less than half the lowest flagged density.
    """
    log_densities = [*sorted(gains, reverse=True), -math.inf]
    cumulative_gains = list(accumulate(gains[value] for value in log_densities[:-1]))
    best_idx = cumulative_gains.index(max(cumulative_gains))
    return cumulative_gains[best_idx], max(
        (log_densities[best_idx] + log_densities[best_idx + 1]) / 2,
        log_densities[best_idx] - math.log(2),
    )
