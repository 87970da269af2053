"""Tests for the corpus pipeline on synthetic data with injected cases for each stage."""

import corpus_pipeline
from shopstrata.llm.corpus import DATASETS, load_codec
from shopstrata.llm.steps import save_result
from tests.llm.corpora import replace_words, generate_text, table


def write_corpus(spark, output_dir, documents, benchmark_items, **extra_columns):
    table(spark, documents, DATASETS["documents"], **extra_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, benchmark_items, DATASETS["benchmark"]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_its_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    alphabets = {"aa": "abcdefghijklmnop", "bb": "àéîõüqrstuvw"}
    passage = generate_text(60, "passage")
    benchmark_item = generate_text(20, "item")
    clean_docs = {
        n: generate_text(80, n, alphabets["bb" if n % 2 else "aa"]) for n in range(40)
    }
    clean_docs |= {None: generate_text(80, "no id"), 40: generate_text(30_000, "long")}
    injected_docs = {
        100: None,
        101: "",
        102: "12 34 !",
        104: clean_docs[0],
        106: replace_words(clean_docs[2], [40], 0),
        108: f"{generate_text(70, 108)}.{passage}",
        110: f"{passage}!{generate_text(70, 110)}",
        112: passage,
        114: f"{generate_text(70, 114)} {benchmark_item}",
    }
    rows = [
        (n, text, None if n is None else "bb" if n % 2 else "aa", None, len(text or ""))
        for n, text in (clean_docs | injected_docs).items()
    ]
    conflicting_columns = {"score": 1, "key": 2, "removed": 3, "row": 4}
    data_dir = write_corpus(
        spark, tmp_path, [*rows, rows[5]], [(1, benchmark_item)], **conflicting_columns
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = save_result(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids_by_stage == [{100, 101, 102}, {5, 104, 106}, {112}, {114}]

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_text = load_codec().decode("token_ids").cast("string")
    actual = tokens_df.select(
        "doc_id", decoded_text, "n_chars", *conflicting_columns
    ).collect()
    expected = clean_docs | {
        108: f"{generate_text(70, 108)}.",
        110: f"!{generate_text(70, 110)}",
    }
    assert set(map(tuple, actual)) == {
        (n, text, len(text), *conflicting_columns.values())
        for n, text in expected.items()
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert tokens_df.count() == 0 and tokens_df.columns[-2:] == [
        "token_ids",
        "n_tokens",
    ]
