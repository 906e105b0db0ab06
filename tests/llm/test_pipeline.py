"""Test that the pipeline drops the bad records in a synthetic corpus and packs the rest."""

import random
from zlib import crc32

import pyarrow as pa

import corpus_pipeline
from innstar.sources.scratch import materialize
from tests.llm.corpus import documents, random_text, table, with_clashing_columns
from tests.llm.test_packing import collect_and_check_sequences, reference_chunks
from tests.support import to_multiset

SYLLABLES = {"aa": "ka lo mi ta ne", "bb": "sch ung ge ei rü"}


def write_corpus(spark, output_dir, rows, toxic_ids):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    label_rows = [(row[0], int(row[0] in toxic_ids)) for row in rows]
    labels_df = table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, label_rows)
    labels_df.write.parquet(f"{output_dir}/labels.parquet")


def test_each_stage_drops_only_its_target_records(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, random_text(rng, SYLLABLES[lang], 80), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    clean_rows += [
        (120, random_text(rng, SYLLABLES["aa"], 30_000), None),
        (None, "kalo mita", "aa"),
    ]
    toxic_rows = [
        (n, f"{random_text(rng, SYLLABLES['aa'], 60)} snork", "aa")
        for n in range(200, 230)
    ]
    non_alpha_rows = [(300, None, "aa"), (301, "", None), (302, "1 2 3 !", "bb")]
    duplicate_rows = [
        clean_rows[0],
        (400, clean_rows[1][1], "bb"),
        (401, f"{clean_rows[120][1].upper()} ka", "aa"),
    ]
    write_corpus(
        spark,
        tmp_path,
        clean_rows + toxic_rows + non_alpha_rows + duplicate_rows,
        range(200, 230),
    )

    docs_df = source_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_by_stage = [
        clean_rows + non_alpha_rows + duplicate_rows,
        clean_rows + duplicate_rows,
        clean_rows,
    ]
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == source_df.dtypes
        assert to_multiset(docs_df.select("doc_id", "text", "lang")) == to_multiset(
            expected
        )
    rows = pack_stage(spark, docs_df, str(tmp_path)).collect()
    expected_chunks = reference_chunks([row[:2] for row in clean_rows], 4096)
    assert to_multiset((*row[:4], row.ids) for row in rows) == to_multiset(
        expected_chunks
    )
    assert collect_and_check_sequences(rows, 4096) and all(
        row.ids_crc32 == crc32(row.ids) for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
