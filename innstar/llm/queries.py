"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url). The results are reports: they contain
checksums in place of the texts and token ids that the operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length

from innstar.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    lexicon_fit,
    neighbours,
    packing,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from innstar.llm.url_filter import ALLOW, BLOCK, Rule
from innstar.llm.vocabulary import tokenizer_file
from innstar.llm.workers import utf8
from innstar.sources.scratch import create_scratch_folder
from innstar.sources.sizes import input_bytes

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARDS = 8
# Spark does not split files finer than this, so a smaller corpus would leave cores idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# DuckDB reference implementation of ``embedding_duplicates``. The tests compare the two.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON r.other = l.vec_id
)
SELECT vec_id,
    (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached r
GROUP BY vec_id
"""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the scan has too few splits to use all cores."""
    df = read_table(spark, source_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores) if 1 < input_bytes(df) / MIN_SPLIT_BYTES < cores else df
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's link count (same label, cosine >= 0.98) and its connected component."""
    return embedding_dedup.embedding_components(
        read_table(spark, source_dir, "embeddings"), 0.98
    )


def document_shards(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each document to one of eight size-balanced shards, with its position as ``slot``.

    The slot map is published under ``root``. If one already exists, it is rebalanced.
    """
    docs_df = read_table(spark, source_dir, "documents")
    store = sharding.SlotMapStore(spark, root or create_scratch_folder(spark))
    current_map = store.read() if store.versions() else sharding.SlotMap()
    store.publish(sharding.rebalance(docs_df, current_map, SHARDS))
    slot_map = store.read()
    assigned_df = sharding.assign_shards(docs_df, slot_map).select(
        "doc_id",
        "size",
        crc32(utf8("text")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.number_within_shards(assigned_df, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out from training."""
    docs_df = read_table(spark, source_dir, "documents")
    lexicon = train_lexicon(docs_df, read_table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs_df, lexicon).select(
        "doc_id", _is_lexicon_holdout().alias("held_out"), "score", "predicted"
    )


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into 4,096-token sequences and return each chunk's placement."""
    chunks_df = build_token_chunks(
        read_repartitioned_documents(spark, source_dir), tokenizer_dir
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksums_df, CONTEXT_TOKENS)


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    components_df = simhash.simhash_components(
        read_table(spark, source_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_DIFFERING_BITS,
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts_df = token_counts.with_prefix_counts(
        read_repartitioned_documents(spark, source_dir),
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir),
    )
    n_tokens = token_counts.token_count().cast("long")
    return counts_df.select(
        "doc_id",
        octet_length(utf8("text")).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training."""
    docs_df = read_table(spark, source_dir, "documents")
    return language_id.identify_languages(
        docs_df, train_language_model(docs_df)
    ).select("doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    index = neighbours.build_index(embeddings_df)
    neighbours_df = neighbours.search_index(
        index, embeddings_df.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to models trained on the rules' labels."""
    verdicts_df = url_filter.filter_urls(
        read_table(spark, source_dir, "pages"), URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def byte_bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded bytes."""
    round_trip_df = byte_bpe.encode_and_decode(
        read_repartitioned_documents(spark, source_dir),
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir),
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def train_lexicon(docs_df: DataFrame, labels_df: DataFrame) -> toxicity.Lexicon:
    return lexicon_fit.fit_lexicon(docs_df, labels_df.filter(~_is_lexicon_holdout()))


def train_language_model(docs_df: DataFrame) -> language_id.LanguageModel:
    return language_id.fit_language_model(docs_df.filter(~_is_language_holdout()))


def build_token_chunks(
    docs_df: DataFrame,
    tokenizer_dir: str | None = None,
    words: int = packing.WORD_CACHE_SIZE,
    id_bytes: int = packing.ID_BYTES,
) -> DataFrame:
    """Tokenize the documents and split their token ids into chunks that fit in a sequence.

    ``words`` is the size of each worker's word cache.
    """
    vocab_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    options = {"by_words": True, "remembered_words": words, "id_bytes": id_bytes}
    return packing.chunk_documents(
        docs_df, vocab_path, CONTEXT_TOKENS, END_OF_DOCUMENT, **options
    )


def _is_lexicon_holdout() -> Column:
    return _in_fold(1, of=3)


def _is_language_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
