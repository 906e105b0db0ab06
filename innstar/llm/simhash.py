"""Near-duplicate detection using SimHash, with Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into two 23-bit segments and two 9-bit tails. A segment can be fuzzy
matched on the indices of nearby codewords, which tolerates a one-bit difference. Fingerprints
within Hamming distance 3 always match on one of ten combinations of fuzzy and exact parts, so no
pair is missed. Each combination has at least 30 bits, which keeps random collisions rare across
billions of documents.

Only fingerprints are shuffled, and they are deduplicated first. Oversized buckets are split into
blocks, and each pair of blocks is compared independently. A task verifies its candidates and emits
at most one edge per fingerprint, so a large cluster never produces a quadratic number of edges.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, row_number, struct
from xxhash import xxh64_intdigest

from innstar.llm.golay import INDEX_BITS, WORD_BITS, GolayHasher
from innstar.llm.linking import Pairs, find_component_roots
from innstar.llm.workers import PerWorker, word_blocks
from innstar.operators.components import component_roots
from innstar.operators.skew import lookup_join
from innstar.sources.scratch import materialize

HASH_SEED = 42
GREATEST_DISTANCE = 3


class BitRange(NamedTuple):
    """A contiguous range of bits in a fingerprint."""

    shift: int
    width: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self.shift) & ((1 << self.width) - 1)


class Combination(NamedTuple):
    """A match rule: each ``fuzzy`` part may differ by one bit; ``exact`` parts must be equal."""

    fuzzy: tuple[BitRange, ...]
    exact: tuple[BitRange, ...]


LOW = BitRange(0, WORD_BITS)
HIGH = BitRange(WORD_BITS, WORD_BITS)
TAILS = (BitRange(46, 9), BitRange(55, 9))
COMBINATIONS = (
    # Tails are identical: one segment differs by at most one bit.
    *(Combination((segment,), TAILS) for segment in (LOW, HIGH)),
    # Tails differ by one bit: the segments differ by one bit each, or one matches exactly.
    *(Combination((LOW, HIGH), (tail,)) for tail in TAILS),
    *(Combination((), (segment, tail)) for segment in (LOW, HIGH) for tail in TAILS),
    # Tails differ by two or more bits: the segments differ by at most one bit in total.
    Combination((LOW,), (HIGH,)),
    Combination((HIGH,), (LOW,)),
)


def shingle_hashes(words: Sequence[bytes], length: int) -> np.ndarray:
    """Return the XXH64 hash of each ``length``-word shingle. Shorter input forms one shingle."""
    shingles = zip(
        *(words[start:] for start in range(min(length, len(words)))), strict=False
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )


class Fingerprinter(NamedTuple):
    """Computes SimHash fingerprints by bitwise majority vote over each text's shingle hashes."""

    shingle_words: int

    def of_all(self, texts: Sequence[bytes]) -> pa.Array:
        bits = np.array([self._majority(text) for text in texts])
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    def _majority(self, text: bytes) -> np.ndarray:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for hashes in self._hashes(text):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += bits.sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
            num_shingles += len(hashes)
        return 2 * bit_counts > num_shingles

    def _hashes(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield shingle hashes per block, carrying trailing words over to the next block."""
        words, is_short = [], True
        for block in word_blocks(text):
            words += block.lower().split()
            if len(words) >= self.shingle_words:
                yield shingle_hashes(words, self.shingle_words)
                words = words[len(words) - self.shingle_words + 1 :]
                is_short = False
        if is_short:
            yield shingle_hashes(words, self.shingle_words)


def simhash_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = GREATEST_DISTANCE,
) -> DataFrame:
    """Return the integer ``id_col``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in more than half of the text's shingle hashes, so ties give 0. Null or blank text has
    fingerprint 0 and is matched like any other. See ``fingerprint_components`` for how components
    are assigned. No other columns are read.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    hasher = PerWorker(docs.sparkSession, Fingerprinter, shingle_words)
    fingerprint = hasher.over_texts(Fingerprinter.of_all, text_col, "long")
    fingerprints = docs.select(id_col, fingerprint).toDF("id", "fingerprint")
    return fingerprint_components(fingerprints, max_distance).withColumnRenamed(
        "id", id_col
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = GREATEST_DISTANCE,
    block_size: int = 4096,
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. All rows are
    preserved, and empty input gives empty output. Rows that share an id are treated as one
    document, which may merge their components. Rows with a null id are never matched and get a
    null component.
    """
    if not 0 <= max_distance <= GREATEST_DISTANCE:
        raise ValueError(f"the keys find all links only up to {GREATEST_DISTANCE} bits")
    df = materialize(fingerprints.select(col("id").cast("long"), "fingerprint"))
    nodes = materialize(
        df.dropna().groupBy("fingerprint").agg(F.min("id").alias("node"))
    )
    roots = component_roots(_find_spanning_edges(nodes, max_distance, block_size))
    components = lookup_join(nodes, roots, ["node"], "left")
    return lookup_join(
        df, components, ["fingerprint"], "left", spread_by=["id"]
    ).selectExpr(
        "id",
        "fingerprint",
        "if(id IS NULL, NULL, coalesce(root, node)) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = GREATEST_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, columns unchanged.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are
    always kept.

    Only ids with rows to drop are joined against. If their measured size fits in a broadcast, no
    text is shuffled; otherwise each text is shuffled once and skewed ids are salted.
    """
    components = simhash_components(docs, id_col, text_col, shingle_words, max_distance)
    duplicate_ids = materialize(
        components.toDF("id", "fingerprint", "component_id")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("any(id = component_id) AS wins"), expr("count(*) > 1 AS repeats"))
        .filter("repeats OR NOT wins")
    )
    df = docs.select(col(id_col).cast("long").alias("id"), struct("*").alias("doc"))
    unique_docs = lookup_join(
        df, duplicate_ids.select("id"), ["id"], "left_anti"
    ).select("doc.*")
    repeated_root_ids = duplicate_ids.filter("wins").select("id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    row_num = row_number().over(
        Window.partitionBy("id").orderBy(col("doc")[text_col].desc())
    )
    ranked = lookup_join(df, repeated_root_ids, ["id"], "left_semi").withColumn(
        "place", row_num
    )
    return unique_docs.union(ranked.filter("place = 1").select("doc.*"))


def bucket_keys(hasher: GolayHasher, fingerprints: np.ndarray) -> Iterator[Pairs]:
    """Yield fingerprint positions and their bucket keys for each combination."""
    for combination_idx, combination in enumerate(COMBINATIONS):
        positions = np.arange(len(fingerprints))
        keys = np.zeros_like(fingerprints)
        for bit_range in combination.exact:
            keys = keys << bit_range.width | bit_range.of(fingerprints)
        for bit_range in combination.fuzzy:
            row_idx, codeword_idx = hasher.keys(bit_range.of(fingerprints[positions]))
            positions = positions[row_idx]
            keys = keys[row_idx] << INDEX_BITS | codeword_idx
        yield positions, keys * len(COMBINATIONS) + combination_idx


def _find_spanning_edges(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    hasher = PerWorker(nodes.sparkSession, GolayHasher)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for positions, keys in bucket_keys(
                hasher.get(), batch["fingerprint"].to_numpy()
            ):
                yield batch.take(positions).append_column("bucket", pa.array(keys))

    bucketed = nodes.mapInArrow(
        assign_buckets, "fingerprint long, node long, bucket long"
    )
    oversized_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    cells = (
        lookup_join(bucketed, oversized_buckets, ["bucket"], "left")
        .fillna({"blocks": 1})
        .withColumn("own", expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .filter("own <> other OR blocks = 1")
        .withColumn(
            "cell", expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .select("cell", "fingerprint", "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_verify_cells, max_distance), "node long, root long"
    )


def _verify_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints, ids in _rebatch_by_cell(batches):
        nodes, node_idx = np.unique(ids, return_inverse=True)
        pairs = _find_close_pairs(cells, fingerprints.view(np.uint64), max_distance)
        roots = nodes[
            find_component_roots(
                len(nodes), ((node_idx[a], node_idx[b]) for a, b in pairs)
            )
        ]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell into column arrays so that no cell spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete
    yield pending


def _find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[Pairs]:
    """Yield index pairs of rows in the same cell that differ by at most ``max_distance`` bits.

    Rows are compared at increasing offsets, vectorised across all cells.
    """
    cell_ends = np.searchsorted(cells, cells, side="right")
    left, offset = np.arange(len(cells)), 1
    while len(left := left[left + offset < cell_ends[left]]):
        distances = np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
        matches = left[distances <= max_distance]
        yield matches, matches + offset
        offset += 1
