"""Pack tokenized documents into fixed-size sequences, using exact fits to minimize their number.

Only documents longer than a sequence are split. A corpus-wide histogram of chunk lengths determines
which lengths are packed together (see ``packing_plan``). Each chunk is then indexed among chunks of
the same length, and the plan maps that index to a sequence and offset. Texts are tokenized once,
and chunks are shuffled once, with salting to avoid skew on the most common lengths.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from innstar.llm.literals import array_literal
from innstar.llm.packing_plan import PackingPattern, plan_sequences
from innstar.llm.workers import BoundedCache, PerWorker, decoded
from innstar.sources.scratch import materialize

ID_BYTES = 4
SHORT_ID_BYTES = 2
_ID_FORMATS = {ID_BYTES: "I", SHORT_ID_BYTES: "H"}
# The driver collects one row per length and per salt bucket, so these limits bound its work.
MAX_CAPACITY = 131_072
EXTRA_SALT_BUCKETS = 65_536
MIN_ROWS_PER_SALT_BUCKET = 64
MAX_BROADCAST_ROWS = 1_000_000
WORD_CACHE_SIZE = 900_000
_PUNCTUATION = ".,;:!?"
# Detects tokenizers whose word-by-word encoding differs from their whole-text encoding.
_PROBE_TEXT = b" It's a  Trial,\n\tof 12 WORDS?! And no more. "


class _DocumentChunker:
    def __init__(
        self,
        tokenizer_json: str,
        capacity: int,
        end_id: int,
        by_words: bool,
        cache_size: int,
        id_bytes: int,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_format = _ID_FORMATS[id_bytes]
        self._piece_bytes, self._end = capacity * id_bytes, self._as_bytes([end_id])
        self._by_words, self._words = by_words, BoundedCache(
            self._encode_word, cache_size
        )
        if self._encode([_PROBE_TEXT]) != [self._encode_whole(_PROBE_TEXT)]:
            raise ValueError(
                "this tokenizer heeds white space or case, and needs whole texts"
            )

    def cut_all(self, texts: Sequence[bytes]) -> pa.Array:
        step = self._piece_bytes
        encoded = (ids + self._end for ids in self._encode(texts))
        chunks = [
            [ids[i : i + step] for i in range(0, len(ids), step)] for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    def _encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self._by_words:
            return list(map(self._encode_whole, texts))
        split = pc.ascii_split_whitespace(pa.array(map(decoded, texts), pa.string()))
        raw_words = split.values.dictionary_encode()
        ids = self._encode_spellings(raw_words.dictionary).take(raw_words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()

    def _encode_spellings(self, raw_words: pa.Array) -> pa.Array:
        """Encode each alphabetic word only once, regardless of case or trailing punctuation."""
        stripped = pc.ascii_rtrim(raw_words, _PUNCTUATION)
        n_punct = pc.subtract(pc.binary_length(raw_words), pc.binary_length(stripped))
        # Beyond Latin-1, normalization can produce an accent that merges with the punctuation.
        ends_latin1 = pc.less_equal(pc.utf8_slice_codeunits(stripped, -1), "ÿ")
        is_plain = pc.and_(
            pc.and_(pc.utf8_is_alpha(stripped), ends_latin1), pc.less_equal(n_punct, 1)
        )
        words = pc.if_else(is_plain, pc.ascii_lower(stripped), raw_words)
        last_char = pc.utf8_slice_codeunits(raw_words, -1)
        suffixes = pc.if_else(pc.and_(is_plain, pc.equal(n_punct, 1)), last_char, "")
        return pc.binary_join_element_wise(
            self._recall(words), self._recall(suffixes), b""
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        distinct = words.cast(pa.binary()).dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._words.__getitem__, keys)), pa.binary())
        return ids.take(distinct.indices)

    def _encode_word(self, word: bytes) -> bytes:
        """Skip normalization and pre-tokenization for words of ASCII letters, halving the time."""
        if not word.isalpha():
            return self._encode_whole(word)
        return self._as_bytes(
            [token.id for token in self._model.tokenize(word.decode())]
        )

    def _encode_whole(self, text: bytes) -> bytes:
        return self._as_bytes(
            self._tokenizer.encode(decoded(text), add_special_tokens=False).ids
        )

    def _as_bytes(self, ids: Sequence[int]) -> bytes:
        return pack(f"<{len(ids)}{self._id_format}", *ids)


def chunk_documents(
    docs_df: DataFrame,
    tokenizer_file: Path | str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    by_words: bool = False,
    remembered_words: int = WORD_CACHE_SIZE,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into chunks.

    Returns one row per chunk, with the columns key, piece, start, length and ids. ``ids`` holds
    little-endian unsigned integers of ``id_bytes`` bytes. Every chunk but a document's last has
    ``capacity`` tokens, and a null or empty text yields one chunk containing only the end id. Every
    input row is a document, even if its id is null or duplicated. Other columns are not read.

    ``by_words`` encodes each distinct word once, which is several times faster. It gives the same
    ids if the tokenizer ignores case, drops whitespace, and splits there and before punctuation.
    Each worker caches up to ``remembered_words`` words (about 200 bytes each); the cache size only
    affects speed.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    if id_bytes not in _ID_FORMATS or max_id >= 256**id_bytes:
        raise ValueError(f"ids up to {max_id} cannot be stored in {id_bytes} bytes")
    settings = (tokenizer_json, capacity, end_id, by_words, remembered_words, id_bytes)
    chunker = PerWorker(docs_df.sparkSession, _DocumentChunker, *settings)
    chunks = chunker.over_texts(_DocumentChunker.cut_all, text, "array<binary>")
    return docs_df.select(key, posexplode_outer(chunks).alias("piece", "ids")).select(
        key,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"octet_length(ids) div {id_bytes}").alias("length"),
        "ids",
    )


def widen_token_ids(ids: Column | str = "ids") -> Column:
    """Convert ``SHORT_ID_BYTES`` ids, which halve shuffle size, to full width. Preserves nulls."""

    def widen(chunks: pa.Array) -> pa.Array:
        short = chunks.to_pylist()
        wide = [
            chunk and np.frombuffer(chunk, "<u2").astype("<u4").tobytes()
            for chunk in short
        ]
        return pa.array(wide, pa.binary())

    return arrow_udf(widen, "binary")(ids)


def pack_chunks(
    chunks_df: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Chunks of equal length
    are ordered by a hash of ``key_cols``, so the result does not depend on input partitioning;
    chunks with duplicate keys still get distinct positions. Empty input returns no rows, and
    existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"a sequence must hold between 1 and {MAX_CAPACITY} tokens")
    keyed_df = materialize(
        chunks_df.select(
            coalesce(col("length").cast("long"), lit(0)),
            xxhash64(*key_cols),
            monotonically_increasing_id(),
            struct("*"),
        ).toDF("length", "lot", "serial", "piece")
    )
    counts = dict(keyed_df.groupBy("length").count().take(capacity + 1))
    placements_df = _build_placement_table(
        chunks_df.sparkSession, plan_sequences(counts, capacity)
    )
    placed_df = (
        _with_index_per_length(keyed_df, counts)
        .join(placements_df, "length")
        .withColumn("seat", col("turn") - col("first_turn"))
        .filter("seat >= 0 AND seat < seats")
    )
    columns = (
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    )
    return placed_df.select(
        *(col("piece")[name].alias(name) for name in columns),
        expr("first_sequence + seat div abreast").alias("sequence_id"),
        expr("first_offset + seat % abreast * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its chunks' ``keys`` and ``lengths``."""
    chunk = struct("offset", col(key).alias("key"), "length", "ids")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
        "parts.key AS keys",
        "parts.length AS lengths",
    )


def _with_index_per_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add ``turn``, each chunk's zero-based index among chunks of the same length.

    Rows are numbered within a salt bucket (``lane``), then offset by the sizes of earlier buckets.
    """
    bucket_size = max(
        math.ceil(sum(counts.values()) / EXTRA_SALT_BUCKETS), MIN_ROWS_PER_SALT_BUCKET
    )
    lengths = range(max(counts, default=0) + 1)
    n_buckets = array_literal(
        [counts.get(length, 0) // bucket_size + 1 for length in lengths]
    )
    # Fall back to salting by row id, the only way to spread many chunks that share a key.
    for salt_hash in (col("lot"), xxhash64("serial")):
        salted_df = df.withColumn(
            "lane", pmod(salt_hash, n_buckets[col("length").cast("int")])
        )
        sizes = sorted(salted_df.groupBy("length", "lane").count().collect())
        if all(size <= 4 * bucket_size for _, _, size in sizes):
            break
    offsets, running_counts = [], Counter()
    for length, bucket, size in sizes:
        offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += size
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("lot", "serial")
    )
    return (
        salted_df.withColumn("in_lane", row_number)
        .join(
            _build_lookup_table(df.sparkSession, offsets, ["length", "lane", "before"]),
            ["length", "lane"],
        )
        .withColumn("turn", col("before") + col("in_lane") - 1)
    )


def _build_placement_table(
    spark: SparkSession, patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Map ranges of chunk indices to sequences and offsets, with one row per pattern and length.

    A row covers ``seats`` chunks starting at index ``first_turn``, with ``abreast`` per sequence.
    """
    placements = []
    next_index = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_seq in sorted(pattern.pieces.items(), reverse=True):
            count = per_seq * pattern.sequences
            placements.append(
                (length, next_index[length], count, per_seq, sequence_id, offset)
            )
            next_index[length] += count
            offset += per_seq * length
        sequence_id += pattern.sequences
    names = [
        "length",
        "first_turn",
        "seats",
        "abreast",
        "first_sequence",
        "first_offset",
    ]
    return _build_lookup_table(spark, placements, names)


def _build_lookup_table(
    spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))
    ]
    lookup_df = spark.createDataFrame(pa.table(columns, names))
    return broadcast(lookup_df) if len(rows) <= MAX_BROADCAST_ROWS else lookup_df
