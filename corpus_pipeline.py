"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first three filter rows and preserve
the input schema, including any extra columns. Empty input produces empty output.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from innstar.llm import language_id, packing, queries, simhash, toxicity
from innstar.sources.scratch import (
    allow_local_scratch,
    create_scratch_folder,
    short_lived_tables,
)

# On a cluster, spark.checkpoint.dir must point to shared storage. Local runs can leave it unset.
allow_local_scratch(tempfile.gettempdir())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a lexicon on the labelled documents and drop the documents it classifies as toxic.

    Null and empty texts are kept. Nothing is dropped unless both label classes are present.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(docs, queries.train_lexicon(docs, labels))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a trained language."""
    return language_id.filter_by_language(docs, queries.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Rows with null ids are kept."""
    return simhash.drop_near_duplicates(
        docs,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_DIFFERING_BITS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Null text is treated as empty. ``packing.assemble_sequences`` concatenates a sequence's chunks.
    """
    # Token ids pass through the executor heap here, which leaves less memory for the workers.
    chunks = queries.build_token_chunks(
        docs, words=250_000, id_bytes=packing.SHORT_ID_BYTES
    )
    packed = packing.pack_chunks(chunks, queries.CONTEXT_TOKENS)
    return (
        packed.withColumn("ids", packing.widen_token_ids("ids"))
        .withColumn("ids_crc32", crc32("ids"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            "sequence_id",
            "offset",
            "ids",
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each output as Parquet to the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with short_lived_tables():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
