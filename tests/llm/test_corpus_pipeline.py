"""Tests that each pipeline stage's output feeds the next. The insults and password are fake."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from courtcast.llm.queries import get_tokenizer_path
from courtcast.session import written
from tests.compare import assert_rows
from tests.llm.corpus import apply_random_edits, make_df, random_words, random_sentence

COLUMNS = dict(
    doc_id="BIGINT", text="STRING", lang="STRING", source="STRING", n_chars="BIGINT"
)


def write_tables(spark, output_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": make_df(spark, docs, **COLUMNS),
        "labels": make_df(spark, labels, doc_id="BIGINT", toxic="INT"),
        "benchmark": make_df(spark, benchmark_items, item_id="BIGINT", text="STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean = {doc_id: random_sentence(120, doc_id) for doc_id in range(150)} | {
        150: None
    }
    toxic = {
        doc_id: f"{random_sentence(120, doc_id)} you utter turnip"
        for doc_id in range(200, 250)
    }
    benchmark_item = random_sentence(30, "item")
    duplicates = {
        300: clean[1],
        301: " ".join(apply_random_edits(random_words(120, 2), 1, 0)),
        302: "",
    }
    leaks = {
        400: f"{random_sentence(80, 400)} {benchmark_item}",
        500: "my password=hunter22 leaked",
    }
    texts = clean | toxic | duplicates | leaks
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic] if doc_id % 10
    ]
    data_dir = write_tables(
        spark, tmp_path, [*texts.items(), (3, clean[3])], labels, [(1, benchmark_item)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, [400], []]
    ):
        docs, remaining_ids = written(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(dropped_ids)
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    token_buffers = {doc_id: b"" for doc_id in remaining_ids}
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    ):
        token_buffers[chunk.doc_id] += chunk.ids
    decode = Tokenizer.from_file(str(get_tokenizer_path())).decode
    decoded_texts = {
        doc_id: decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
        for doc_id, buffer in token_buffers.items()
    }
    assert decoded_texts == clean | {150: "", 500: "my [REDACTED] leaked"}


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    edge_cases = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    edge_cases.append((4, random_sentence(100_000, "long")))
    data_dir = write_tables(
        spark, tmp_path, edge_cases, [(None, 1), (1, None)], [(None, None), (1, "")]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        if name == "packing":
            result = result.filter("start = 0")
        expected_ids = (
            [1, 3, None, 4]
            if name == "near_duplicates"
            else [doc_id for doc_id, _ in edge_cases]
        )
        assert_rows(result.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
