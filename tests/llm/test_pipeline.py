"""End-to-end pipeline tests checking that each stage's results propagate to the token files."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from wattmart.llm.distributed import use_small_batches
from wattmart.runtime import create_local_dataframe


def write_corpus(spark, corpus_dir, rows, labels, items):
    frame(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_dataframe(spark, items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = random_text("item", 25)
    clean_rows = [
        (doc_id, random_text(f"clean {doc_id}", 20 + 3 * doc_id), "abc"[doc_id % 3])
        for doc_id in range(90)
    ]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (doc_id, random_text(doc_id, 80).replace(" ", "$$$ "), "a")
        for doc_id in range(100, 130)
    ]
    injected_rows = [
        (200, clean_rows[50][1] + "\n", "b"),
        (201, f"{random_text('leak', 70)} {benchmark_text}", "c"),
    ]
    labels = [(row[0], 1) for row in clean_rows[::2]] + [
        (row[0], 0) for row in low_quality_rows[::2]
    ]
    write_corpus(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + make_edge_case_rows(),
        labels,
        [(0, benchmark_text)],
    )

    docs, id_counts_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    regular_ids_by_stage = [
        id_counts.keys() & set(range(1000)) for id_counts in id_counts_by_stage
    ]
    assert regular_ids_by_stage[:3] == [
        {*range(90), 200, 201},
        {*range(90), 201},
        {*range(90)},
    ]
    assert (
        max(id_counts_by_stage[1].values()) == 1
        and max(id_counts_by_stage[3].values()) == 2
    )
    assert (
        id_counts_by_stage[3].keys() <= id_counts_by_stage[2].keys()
        and id_counts_by_stage[4] == id_counts_by_stage[3]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_arrow_batch_size_is_reduced_unless_already_configured(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    use_small_batches(session)
    assert session.conf.get(config_key) == "4m"
    session.conf.set(config_key, "9m")
    use_small_batches(session)
    assert session.conf.get(config_key) == "9m"
