"""Byte-level BPE encoding and decoding, implemented as tree reductions.

Encodings form a monoid: two can be joined into the encoding of the concatenated texts. Each match
of the split pattern is therefore split in half, encoded recursively, and joined. A join re-encodes
only a window around the boundary, doubling the window until the tokens on either side are
guaranteed not to change. Halves repeat far more often than whole words, so most are cache hits,
and encoding time is roughly linear in match length. Decoding is the same reduction with
concatenation as the join operation.

Both run in one pass over the documents, without a shuffle.
"""

import base64
import re
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from innstar.llm.vocabulary import merge_pairs
from innstar.llm.workers import (
    BoundedCache,
    PerWorker,
    decoded,
    list_array,
    row_slices,
    struct_array,
    word_blocks,
)

# Pre-tokenization pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode whitespace. SPLIT_PATTERN matches never cross from non-whitespace into whitespace, so text
# can be split into words at those boundaries first. The slow pattern then runs only on cache misses.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

LEAF_BYTES = 4
LEAF_TOKENS = 4096
WORD_CACHE_SIZE = 600_000
PART_CACHE_SIZE = 250_000

TokenIds = tuple[int, ...]


class BytePairCodec:
    """BPE codec built from the contents of a rank file (one base64 token and its id per line)."""

    def __init__(self, rank_data: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_data.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._token_array = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1))
        )
        self._matches = regex.compile(pattern).finditer
        self._by_words = pattern == SPLIT_PATTERN
        self._words = BoundedCache(self._encode_matches, WORD_CACHE_SIZE)
        self._halves = BoundedCache(self._encode_tree, PART_CACHE_SIZE)
        self._windows = BoundedCache(self._encode_window, PART_CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        words = (
            map(_WORD.findall, word_blocks(text, _WORD)) if self._by_words else [[text]]
        )
        return np.frombuffer(self._words.joined(words), np.int32)

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Merge two token sequences into the encoding of their concatenated bytes."""
        head, window, tail, radius = left, (), right, 1
        if self._is_seam(left, right):
            return left + right
        while not (
            window and self._is_seam(head, window) and self._is_seam(window, tail)
        ):
            head, tail = left[:-radius], right[radius:]
            window = self._windows[
                b"".join(map(self._tokens.get, left[-radius:] + right[:radius]))
            ]
            radius *= 2
        return head + window + tail

    def decode(self, ids: pa.Array) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is null or unknown."""
        values = ids.to_numpy(zero_copy_only=False)
        if not ((values >= 0) & (values < len(self._token_array))).all():
            return None
        tokens = self._token_array.take(ids)
        return None if tokens.null_count else _concatenate(tokens)

    def encode_all(self, texts: Sequence[bytes]) -> pa.ListArray:
        return list_array([self.encode(decoded(text)) for text in texts])

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        texts = [self.decode(ids.values) if ids.is_valid else None for ids in id_lists]
        return pa.array(texts, pa.binary())

    def round_trip(self, texts: Sequence[bytes]) -> pa.StructArray:
        ids = self.encode_all(texts)
        return struct_array(ids=ids, decoded=self.decode_all(ids))

    def _is_seam(self, left: TokenIds, right: TokenIds) -> bool:
        """Return True if no BPE merge would cross the boundary between the two sequences."""
        if not left or not right:
            return True
        last, first = left[-1], right[0]
        return self._windows[self._tokens[last] + self._tokens[first]] == (last, first)

    def _encode_matches(self, text: str) -> bytes:
        ids = array("i")
        for match in self._matches(text):
            part = match[0].encode()
            # Emit an in-vocabulary match as one token, even if no merge sequence produces it.
            ids.extend(
                (self._ranks[part],) if part in self._ranks else self._encode_tree(part)
            )
        return ids.tobytes()

    def _encode_tree(self, part: bytes) -> TokenIds:
        if len(part) <= LEAF_BYTES:
            return self._windows[part]
        # Repeated bytes merge in powers of two, so align the split to avoid merges across it.
        alignment = 1 << max(len(part).bit_length() - 4, 0)
        split_at = len(part) // 2 // alignment * alignment
        return self.join(self._halves[part[:split_at]], self._halves[part[split_at:]])

    def _encode_window(self, window: bytes) -> TokenIds:
        return tuple(map(self._ranks.get, merge_pairs(window, self._ranks)))


def _concatenate(tokens: pa.Array) -> bytes:
    if len(tokens) > LEAF_TOKENS:
        mid = len(tokens) // 2
        return _concatenate(tokens[:mid]) + _concatenate(tokens[mid:])
    _, offsets_buffer, data_buffer = tokens.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[tokens.offset :]
    return data_buffer[offsets[0] : offsets[len(tokens)]].to_pybytes()


def encode_texts(
    df: DataFrame,
    rank_file: Path | str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, replacing any column of that name.

    Each match of ``pattern`` is encoded independently, with no special tokens. Null or empty text
    yields no ids. All rows are preserved, including duplicates; empty input gives empty output.
    """
    codec = _build_worker_codec(df, rank_file, pattern)
    return df.withColumn(
        "ids", codec.over_texts(BytePairCodec.encode_all, text_col, "array<int>")
    )


def decode_ids(df: DataFrame, rank_file: Path | str, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any column of that name.

    The column is binary because a list may end mid-character. An empty list decodes to empty
    bytes; a null list, or one containing a null or unknown id, decodes to null.
    """
    codec = _build_worker_codec(df, rank_file, SPLIT_PATTERN)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in row_slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ):
                yield codec.get().decode_all(id_lists[row_slice])

    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids_col))


def encode_and_decode(
    df: DataFrame,
    rank_file: Path | str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` then ``decode_ids`` in a single Python UDF."""
    result = _build_worker_codec(df, rank_file, pattern).over_texts(
        BytePairCodec.round_trip, text_col, "ids array<int>, decoded binary"
    )
    return df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _build_worker_codec(
    df: DataFrame, rank_file: Path | str, pattern: str
) -> PerWorker[BytePairCodec]:
    return PerWorker(
        df.sparkSession, BytePairCodec, Path(rank_file).read_bytes(), pattern
    )
