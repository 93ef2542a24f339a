import subprocess
import sys

from pyspark import cloudpickle

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import documents, edge_case_rows, generate_text
from tillstar.llm import (
    crowds,
    decontamination,
    extraction,
    licenses,
    passages,
    repeats,
    simhash,
)
from tillstar.llm.attention import AttentionModel
from tillstar.llm.tagger import Tagger
from tillstar.llm.tokenizing import PieceCodec
from tillstar.sources.literals import create_literal_df


def write_source(
    spark, folder, rows: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_literal_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_from_previous_stage_output(
    spark, tmp_path, monkeypatch
):
    # Synthetic cases: spam, an exact and a near duplicate of document 21, and a benchmark passage.
    injected_texts = {
        20: "WIN!!! $$$ " * 40,
        21: generate_text(21, 3000),
        22: generate_text(21, 3000),
        23: generate_text(21, 3001),
        24: generate_text(24, 90),
    }
    rows = [*edge_case_rows(), *injected_texts.items()]
    labels = [(doc_id, int(doc_id != 20)) for doc_id, _ in rows]
    source = write_source(spark, tmp_path, rows, labels, [(1, generate_text(24, 12))])
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, folder):
            assert docs.dtypes == documents(spark, []).dtypes
            stage_inputs.append(
                {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
            )
            return stage(spark, docs, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, source)
    assert [
        before - after for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [{20}, {1, 2, None, 22}, {10, 23}, {24}]
    assert_rows_equal(
        tokens_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id in (*stage_inputs[-1], 6)],
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_source(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_executor_code_unpickles_without_package_installed():
    executor_code = [
        extraction.main_text,
        AttentionModel,
        decontamination._search_batches,
        licenses.LicenseIndex,
        Tagger,
        PieceCodec,
    ]
    executor_code += [
        simhash._compare_tiles,
        passages._compute_signatures,
        passages._verify,
        repeats._find_repeated_windows,
        repeats.PrefixFreeParser,
    ]
    executor_code += [
        passages._extract_run_tokens,
        crowds._trim_runs,
        crowds._match_passages,
    ]
    loader_script = "import pickle, sys; sys.modules['tillstar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(executor_code),
        check=True,
    )
