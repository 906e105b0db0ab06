"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncating a text can change the tokens before the cut, so prefix counts cannot be derived from the
full text's token offsets. However, dropping the last token of an encoding gives the encoding of a
shorter prefix, and of the tokens ending at a position, exactly one can follow the last token of
the preceding prefix. A single pass therefore finds each prefix's last token and its count, which
is one more than that of the shorter prefix.

The counts are stored alongside the text in one pass, without a shuffle. Token budget checks and
truncation then become plain column expressions that need no tokenizer.
"""

import re
from array import array
from collections.abc import Sequence
from itertools import groupby
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    nullif,
    reverse,
    size,
    transform,
)
from sentencepiece import SentencePieceProcessor

from innstar.llm.vocabulary import merge_pairs
from innstar.llm.workers import (
    BoundedCache,
    PerWorker,
    decoded,
    list_array,
    word_blocks,
)

# SentencePiece encodes a space as this character and does not distinguish between the two.
SPACE_MARK = "▁"
# Tokens never span a word and the following space, so counts can be cached per word.
_WORD = re.compile(" *[^ ]+| +")
# Detects unsupported models: normalisation, missing byte fallback or a non-BPE algorithm causes
# a count mismatch on some prefix of this text.
_PROBE_TEXT = (
    "  Unbelievably,\tthe ﬁrst Ａ cafe\u0301\n\U0001fae0\U0001fae1  costs 1234.  "
)

WORD_CACHE_SIZE = 600_000
PAIR_CACHE_SIZE = 600_000


class PrefixCounter:
    """Counts prefix tokens for a non-normalising SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self._ranks = {
            model.id_to_piece(token).replace(SPACE_MARK, " "): -model.get_score(token)
            for token in range(len(model))
            if not (
                model.is_control(token)
                or model.is_unknown(token)
                or model.is_byte(token)
            )
        }
        self._alphabet = {token for token in self._ranks if len(token) == 1}
        self._tokens = ahocorasick.Automaton()
        for token in self._ranks:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._words = BoundedCache(self._word_steps, WORD_CACHE_SIZE)
        self._follows = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        expected = [
            len(model.encode(_PROBE_TEXT[:end])) for end in range(len(_PROBE_TEXT) + 1)
        ]
        respects_word_boundaries = all(map(_WORD.fullmatch, self._ranks))
        if (
            not respects_word_boundaries
            or self.counts(_PROBE_TEXT).tolist() != expected
        ):
            raise ValueError(
                "the model must be a word-wise BPE that leaves its input as it is"
            )

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of every prefix, from the empty string to the full text."""
        blocks = word_blocks(" " + text.replace(SPACE_MARK, " "), _WORD)
        deltas = np.frombuffer(self._words.joined(map(_WORD.findall, blocks)), np.int32)
        counts = deltas.cumsum(dtype=np.int32)
        # The model only prepends a space to non-empty text.
        counts[0] = 0
        return counts

    def count_all(self, texts: Sequence[bytes]) -> pa.ListArray:
        return list_array([self.counts(decoded(text)) for text in texts])

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word. Deltas can be negative."""
        if self._alphabet.issuperset(word):
            return self._sweep(word).tobytes()
        deltas = array("i")
        for in_vocab, run in groupby(word, self._alphabet.__contains__):
            deltas.extend(
                self._sweep("".join(run))
                if in_vocab
                else map(len, map(str.encode, run))
            )
        return deltas.tobytes()

    def _sweep(self, word: str) -> array:
        last_tokens = [""]
        counts = [0]
        next_position = 0
        can_follow = self._follows
        for position, token in self._tokens.iter(word):
            if (
                position == next_position
                and can_follow[last_tokens[-len(token)], token]
            ):
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
                next_position += 1
        return array("i", map(sub, counts[1:], counts))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether the second token can follow the first (empty at the start of a word)."""
        return merge_pairs("".join(pair), self._ranks) == [
            token for token in pair if token
        ]


def with_prefix_counts(
    docs: DataFrame, model_file: Path | str, text_col: str = "text"
) -> DataFrame:
    """Add a ``prefix_tokens`` array, where element n is the token count of the first n characters.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    or empty text gives ``[0]``, and long text is never truncated. All rows are preserved,
    including duplicates. An existing ``prefix_tokens`` column is overwritten.
    """
    counter = PerWorker(docs.sparkSession, PrefixCounter, Path(model_file).read_bytes())
    counts = counter.over_texts(PrefixCounter.count_all, text_col, "array<int>")
    return docs.withColumn("prefix_tokens", counts)


def token_count(counts_col: str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return element_at(counts_col, -1)


def tokens_in_prefix(length: Column | int, counts_col: str = "prefix_tokens") -> Column:
    """Return the token count of the first ``length`` characters, or of the full text if shorter."""
    return get(counts_col, least(greatest(lit(length), lit(0)), size(counts_col) - 1))


def max_prefix_length(
    budget: Column | int, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the longest prefix length within ``budget`` tokens, or null for a negative budget.

    Searches from the end because counts are not monotonic: completing a word can lower the count.
    """
    fits = transform(reverse(counts_col), lambda count: count <= budget)
    return (size(counts_col) - nullif(array_position(fits, True), lit(0))).cast("int")


def truncate_to_token_budget(
    budget: Column | int, text_col: str = "text", counts_col: str = "prefix_tokens"
) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return left(text_col, max_prefix_length(budget, counts_col))
