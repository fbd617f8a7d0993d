"""Tests common to all jobs and the pipeline: empty tables, column name conflicts and query plans."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barcast.llm import jobs, quality_rules
from barcast.llm.__main__ import JOBS, main
from barcast.llm.frames import salted_join, stored, with_group_aggregates
from barcast.llm.tokenizer_files import load_tokenizer, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from tests.support import settings

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

TABLES = ("documents", "benchmark", "pages", "conversations")
CONFLICTING_COLUMN_NAMES = "doc m count kept n_words ids words word shard slot block page host lines message place"
CONFLICTING_COLUMN_NAMES += (
    " outcome Outcome_ _salt hash rule verdict failures root digest position a.b"
)


def rewrite_tables(source_dir, output_dir, transform):
    for name in TABLES:
        pq.write_table(
            transform(pq.read_table(f"{source_dir}/{name}.parquet")),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def with_clashing_columns(table):
    for name in CONFLICTING_COLUMN_NAMES.split():
        table = table.append_column(name, pa.array(["x"] * len(table), pa.string()))
    return table


@pytest.fixture(scope="module")
def no_rows_dir(small_dir, tmp_path_factory):
    return rewrite_tables(
        small_dir, tmp_path_factory.mktemp("none"), lambda table: table.slice(0, 0)
    )


@pytest.fixture(scope="module")
def clashing_dir(small_dir, tmp_path_factory):
    return rewrite_tables(
        small_dir, tmp_path_factory.mktemp("clashing"), with_clashing_columns
    )


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_jobs_handle_empty_tables_and_ignore_extra_columns(
    spark, small_dir, no_rows_dir, clashing_dir, job
):
    baseline_df = job(spark, small_dir)
    empty_df = job(spark, no_rows_dir)
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])
    assert_same_rows(job(spark, clashing_dir), baseline_df.collect())


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_text = generate_text("clean", 300)
    other_text = generate_text("other", 96)
    question = generate_text("question", 30)
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text,
        f"{other_text}\n{clean_text.splitlines()[3]}",
        replace_random_words(clean_text, 1, 2),
        f"{generate_text('leaky', 100)} {question}",
    ]
    pq.write_table(
        pa.table({"doc_id": range(6), "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    docs_df, doc_ids_per_stage = (
        jobs.read_corpus_table(spark, str(tmp_path), "documents"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 3, 5],
        [0, 3],
        [0, 3],
    ]
    tokenizer = load_tokenizer(tokenizer_path(jobs.ENCODING_TOKENIZER))
    token_ids = [
        np.frombuffer(row.tokens, "<u4").tolist() for row in sorted(docs_df.collect())
    ]
    assert tokenizer.decode_batch(token_ids) == [clean_text, other_text]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_pass_through_edge_case_rows(
    spark, small_dir, name, stage
):
    extra_columns = [
        f"string(NULL) AS `{column}`" for column in CONFLICTING_COLUMN_NAMES.split()
    ]
    docs_df = make_documents_df(spark, with_edge_case_rows(EDGE_CASE_TEXTS)).selectExpr(
        *extra_columns, "*", "bigint(NULL) AS n_chars"
    )
    result_df = stage(spark, docs_df, small_dir)
    assert result_df.dtypes == docs_df.dtypes
    output_rows = set(result_df.collect())
    assert output_rows <= set(docs_df.collect())
    assert {None, 9001, 9002, len(EDGE_CASE_TEXTS) - 1} <= {
        row.doc_id for row in output_rows
    }


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "manifest")
    main(
        [
            "shard_manifest",
            "--data",
            small_dir,
            "--output",
            output_path,
            "--set",
            "shards=3",
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("shard").distinct(), [(0,), (1,), (2,)]
    )


def test_quality_filter_splits_each_text_once(spark, small_dir):
    filtered_df = quality_rules.drop_rejected(
        jobs.read_corpus_table(spark, small_dir, "documents")
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_salted_joins_distribute_skewed_key_and_preserve_row_count(spark):
    skewed_df = spark.range(6400).selectExpr("id", "if(id < 6000, 0, id) AS key")
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        with_counts_df = with_group_aggregates(skewed_df, "key", "id", count="count(*)")
        for joined_df in (
            with_counts_df,
            salted_join(skewed_df, skewed_df.groupBy("key").count(), "key", "id"),
        ):
            hot_key_df = joined_df.filter("count = 6000").selectExpr(
                "spark_partition_id() AS task"
            )
            assert joined_df.count() == 6400
            assert (
                max(size for _, size in hot_key_df.groupBy("task").count().collect())
                < 2000
            )
