"""End-to-end tests for the corpus pipeline, from documents to shards. The toxic term is synthetic."""

import pytest

import corpus_pipeline
from mailtally.llm.frames import stored
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = {n: generate_text(n, 100) for n in range(300)}
TOXIC_DOCS = {n: f"{generate_text(n, 100)} grobnik" for n in range(300, 360)}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[7],
    401: mutate_text(CLEAN_DOCS[8], 1, seed=1),
    402: CLEAN_DOCS[9].replace(" ", "\n"),
}
CONTAMINATED_DOCS = {500: f"{generate_text(500)} {generate_text('item', 30)}"}


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "epoch", "n_tokens", "contaminated"
    )
    labels = spark.createDataFrame(
        [(n, int(n in TOXIC_DOCS)) for n in range(100, 350)], "doc_id long, toxic int"
    )
    benchmark = spark.createDataFrame(
        [(1, generate_text("item", 30))], "item_id long, text string"
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    rows = [
        (n, text, "en" if n % 3 else "de", f"src{n % 12}") for n, text in texts.items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows + EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[6:]
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir), name))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    assert (
        raw - non_toxic,
        non_toxic - deduplicated,
        deduplicated - decontaminated,
    ) == (TOXIC_DOCS.keys(), DUPLICATE_DOCS.keys(), CONTAMINATED_DOCS.keys())
    assert mixed < decontaminated and len(mixed) == pytest.approx(
        0.7 * len(decontaminated), rel=0.1
    )
    assert sharded == mixed
    assert collect_sorted_rows(stage_dfs[-1].select("shard").distinct()) == [
        (shard,) for shard in range(16)
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_main_writes_long_text_without_truncation(spark, tmp_path):
    corpus_pipeline.main(
        [write_corpus(spark, tmp_path, EDGE_CASE_ROWS[5:6]), str(tmp_path / "shards")]
    )
    [shard_dir] = tmp_path.glob("shards/shard=*")
    assert (
        collect_sorted_rows(spark.read.parquet(str(shard_dir)), "doc_id", "text")
        == EDGE_CASE_ROWS[5:6]
    )
