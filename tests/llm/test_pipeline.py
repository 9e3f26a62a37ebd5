import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from stridelake.scratch import materialize
from tests.llm.corpus import (
    replace_words,
    sorted_rows,
    document_table,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

QUESTION = generate_text("question", 20)
PASSAGE = generate_text("passage", 70)
ROWS = [
    (1, generate_text(1, 2000)),
    (2, f"{generate_text(2, 200)} {PASSAGE} {generate_text(-2, 200)}"),
    (3, "too short"),
    (4, generate_text(1, 2000)),
    (5, replace_words(generate_text(1, 2000), 700)),
    (6, f"{generate_text(6, 200)} {PASSAGE} {generate_text(-6, 200)}"),
    (7, f"{generate_text(7, 100)} {QUESTION}"),
]


def write_tables(data_dir, rows):
    pq.write_table(document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, [*ROWS, *edge_case_rows()])
    docs = input_df = make_documents_df(
        spark, [*ROWS, *edge_case_rows()], clashing=True
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(
            dict(
                docs.filter("doc_id BETWEEN 1 AND 7").select("doc_id", "text").collect()
            )
        )
    assert list(map(sorted, stage_outputs)) == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 6, 7],
        [1, 2, 6, 7],
        [1, 2, 6],
    ]
    assert stage_outputs[-1] == {
        **dict(ROWS[:2]),
        6: f"{generate_text(6, 200)} {generate_text(-6, 200)}",
    }
    assert sorted_rows(corpus_pipeline.run(spark, data_dir)) == sorted_rows(
        corpus_pipeline.packing(spark, docs, data_dir)
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()
