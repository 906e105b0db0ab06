"""Toxicity scoring with a weighted lexicon.

Text is normalised (see ``folding``), then a single Aho-Corasick pass finds all terms and exception
phrases, regardless of lexicon size. The weights of terms outside exception phrases are summed and
divided by a power of the word count. An exponent below 1 tolerates an isolated term in a long text
while still flagging long texts with heavily toxic passages. Scoring needs no shuffle. See
``lexicon_fit`` for training a lexicon.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innstar.llm.folding import TextNormalizer
from innstar.llm.workers import PerWorker, decoded, struct_array

TOXICITY_THRESHOLD = 0.7
STEM_WILDCARD = "*"


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights. A trailing '*' matches any word suffix.

    Matches inside one of the ``exceptions``, which use the same syntax, are ignored. A text's
    density is its total weight divided by its word count raised to ``length_power``. A density of
    ``toxic_density`` maps to a score of ``TOXICITY_THRESHOLD``.
    """

    terms: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    toxic_density: float = 0.1
    length_power: float = 0.5

    def __post_init__(self):
        if not all(
            0 < value < math.inf for value in (*self.terms.values(), self.toxic_density)
        ):
            raise ValueError(
                "weights and the toxic density must be positive and finite"
            )


class Matcher:
    """Finds a lexicon's terms in texts."""

    def __init__(self, lexicon: Lexicon):
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.terms.items(), key=lambda term: term[1])
        for entry, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            normalized = self.fold(entry)
            pattern = (
                normalized.rstrip() if entry.endswith(STEM_WILDCARD) else normalized
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> dict[int, tuple[float, int]]:
        """Return the weight and inclusive end offset of the highest-weighted match at each start.

        Results are keyed by the offset of the match's leading space.
        """
        matches, exception_ends = [], {}
        for end, (length, weight) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            start = end - length + 1
            if weight is None:
                phrase_end = normalized.index(" ", end)
                exception_ends.update(dict.fromkeys(range(start, end), phrase_end))
            else:
                matches.append((weight, start, end))
        return {
            start: (weight, end)
            for weight, start, end in sorted(matches)
            if end > exception_ends.get(start, -1)
        }

    def measure(self, texts: Sequence[bytes]) -> pa.StructArray:
        normalized = [self.fold(decoded(text)) for text in texts]
        return struct_array(
            weight=[
                math.fsum(w for w, _ in self.hits(text).values()) for text in normalized
            ],
            words=[max(text.count(" ") - 1, 1) for text in normalized],
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label (1 at or above ``TOXICITY_THRESHOLD``).

    The full text is scored. Text that is null, empty or has no matches scores 0. If several terms
    start at the same word, only the highest-weighted one counts. All rows are preserved, including
    duplicates. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", _score(docs, lexicon, text_col))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Return rows scoring below ``TOXICITY_THRESHOLD``, unchanged. Null and empty text is kept."""
    return docs.filter(_score(docs, lexicon, text_col) < TOXICITY_THRESHOLD)


def compute_match_stats(spark: SparkSession, lexicon: Lexicon, text_col: str) -> Column:
    """Return a struct of the total matched ``weight`` and the number of ``words`` (at least 1)."""
    matcher = PerWorker(spark, Matcher, lexicon)
    return matcher.over_texts(Matcher.measure, text_col, "weight double, words long")


def _score(docs: DataFrame, lexicon: Lexicon, text_col: str) -> Column:
    stats = compute_match_stats(docs.sparkSession, lexicon, text_col)
    ratio = (
        stats["weight"]
        / F.pow(stats["words"], lexicon.length_power)
        / lexicon.toxic_density
    )
    return (
        TOXICITY_THRESHOLD
        * ratio
        / (TOXICITY_THRESHOLD * ratio + (1 - TOXICITY_THRESHOLD))
    )
