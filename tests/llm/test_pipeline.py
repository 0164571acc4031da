"""Test that each corpus pipeline stage filters out only the documents it targets."""

from pyspark.sql import functions as F

import corpus_pipeline
from backhaul.llm.queries import benchmark_overlap
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows


def ids(df) -> set[int]:
    return {doc_id for (doc_id,) in to_multiset(df, "doc_id")}


def run_all_stages(spark, docs_df, data_dir: str) -> list:
    """Return the input and each filter's output, asserting all retained documents are packed."""
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    *filtered_dfs, packed_df = outputs
    for input_df, output_df in zip(filtered_dfs, filtered_dfs[1:]):
        assert output_df.dtypes == input_df.dtypes and to_multiset(
            output_df
        ) <= to_multiset(input_df)
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        filtered_dfs[-1], "doc_id"
    )
    return filtered_dfs


def test_removes_low_quality_toxic_duplicate_and_contaminated_documents(
    spark, large_sample_dir
):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    _, quality_df, non_toxic_df, deduped_df, clean_df = run_all_stages(
        spark, docs_df, large_sample_dir
    )

    for input_df, output_df, is_bad in (
        (docs_df, quality_df, F.col("quality") == 0),
        (quality_df, non_toxic_df, F.col("toxic") == 1),
    ):
        bad_ids, good_ids = (
            ids(labels_df.filter(condition)) & ids(input_df)
            for condition in (is_bad, ~is_bad)
        )
        assert len(bad_ids & ids(output_df)) < 0.05 * len(bad_ids)
        assert len(good_ids - ids(output_df)) < 0.01 * len(good_ids)
    assert (
        0.85 * non_toxic_df.count()
        < deduped_df.count()
        == deduped_df.select("text").distinct().count()
    )
    contaminated_ids = ids(
        benchmark_overlap(spark, large_sample_dir).filter("contaminated")
    )
    assert ids(clean_df) == ids(deduped_df) - contaminated_ids != ids(deduped_df)


def test_all_stages_handle_edge_case_rows_and_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

    docs_df, *_, clean_df = run_all_stages(
        spark, documents(spark, make_edge_case_rows()), str(tmp_path)
    )
    assert to_multiset(docs_df, "doc_id") - to_multiset(
        clean_df, "doc_id"
    ) == to_multiset([(20,), (20,)])
