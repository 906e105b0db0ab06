"""Small corpora for the tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "id ids decoded score predicted lang_pred prefix_tokens piece length offset sequence_id size"
    " shard virtual_slot position record tie number fingerprint component_id node doc place toxic"
    " host path rule verdict rejected vector rank distance n_links kept"
).split()

LONG_TEXT = " ".join(
    random.Random(1).choices(["stone", "river,", "Über", "42", "\n"], k=300_000)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "the same again",
    "the same again",
    "12 345 !?",
    "It's  they'LL\n\n\n  say é é ﬁ Ａ ΟΔΟΣ İ 中文\u3000🫠 \x00\x1c ▁ ",
    "<s> </s> <unk> <0x41> <|endoftext|>x<|startoftext|>",
    "W\u030a, J\u030c. <|ENDOFTEXT|>. Word?! Étude... wORD's. end.'s ?!",
    "a" * 5000 + " " * 300 + "=" * 999,
    LONG_TEXT,
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]})


def table(
    spark: SparkSession, types: dict[str, pa.DataType], rows: Iterable
) -> DataFrame:
    records = [dict(zip(types, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang) rows; lang is optional."""
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (vec_id, embedding, label) rows; label is optional."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return table(spark, types, rows)


def edge_case_rows() -> list[tuple]:
    """Return a row per edge-case text, plus a duplicate row and two rows with null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id at all"),
        (None, None),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, edge_case_rows()))


def read_parquet_rows(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def random_text(rng: random.Random, syllables: str, num_words: int) -> str:
    """Generate random text in which each word consists of one to three of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )
