"""End-to-end tests of the corpus pipeline, with documents that exercise every stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.made_up import documents, mutate_text, reference_token_ids, generate_text

BENCHMARK_PASSAGE = generate_text(900, 15)
CLEAN_ROWS = [
    (
        i,
        generate_text(i, 80, "aa" if i % 2 else "bb"),
        "aa" if i % 2 else "bb",
        f"source{i % 3}",
    )
    for i in range(60)
]
CLEAN_ROWS += [
    (60, generate_text(60), None, None),
    (None, generate_text(61), "aa", None),
    (62, generate_text(62, 30_000)),
]
INVALID_ROWS = [(70, None, "aa"), (71, "", "aa"), (72, "12 34 !!", "bb")]
DUPLICATE_ROWS = [
    CLEAN_ROWS[1],
    (80, CLEAN_ROWS[3][1].upper(), "aa"),
    (81, mutate_text(CLEAN_ROWS[5][1], 1, 0), "aa"),
]
CONTAMINATED_ROWS = [(90, f"{generate_text(90)} {BENCHMARK_PASSAGE}", "aa", "source0")]


@pytest.fixture
def run(spark, tmp_path, monkeypatch, installed_tokenizer):
    """Provide a function that runs the pipeline on rows and returns (stage inputs, result)."""

    def run_pipeline(rows):
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]}),
            tmp_path / "benchmark.parquet",
        )
        inputs = []

        def capture_input(stage):
            return lambda spark, docs, data_dir: inputs.append(docs) or stage(
                spark, docs, data_dir
            )

        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return inputs, corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_each_stage_processes_previous_stage_output(run, installed_tokenizer):
    inputs, result = run(
        [*CONTAMINATED_ROWS, *DUPLICATE_ROWS, *INVALID_ROWS, *CLEAN_ROWS]
    )
    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    *filtered, mixed = (
        collect_rows(docs.select("doc_id", "text")) for docs in inputs[1:]
    )
    for actual, expected in zip(
        filtered,
        (
            CLEAN_ROWS + CONTAMINATED_ROWS + DUPLICATE_ROWS,
            CLEAN_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS,
        ),
    ):
        assert Counter(actual) == Counter(row[:2] for row in expected)
    assert set(mixed) <= set(filtered[-1]) and max(Counter(mixed).values()) == 2

    token_ids = reference_token_ids(installed_tokenizer, [text for _, text in mixed])
    sizes = Counter(
        (doc_id, len(tokens) + 1) for (doc_id, _), tokens in zip(mixed, token_ids)
    )
    assert Counter(collect_rows(result.select("doc_id", "n_tokens"))) == sizes


def test_all_stages_handle_empty_input(run):
    inputs, result = run([])
    assert len(inputs) == 5 and result.isEmpty()
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
