import corpus_pipeline
from fundtide.llm.queries import pack_for_training
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, mutate_text, generate_text


def write_tables(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id BIGINT, quality INT", [(1, 1)]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = table(
        spark, "item_id BIGINT, text STRING", [(1, generate_text(900, 15))]
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1)),
        (2, mutate_text(generate_text(1), 2, 1)),
        (3, f"{generate_text(3)} {generate_text(900, 15)}"),
        # The password is a dummy test value.
        (4, f"{generate_text(4)} password: made-up-one"),
        (5, "spam and more " * 50),
    ]
    expected_rows = [row for row in rows if row[0] in (None, -8, -6, 1)]
    expected_rows.append((4, f"{generate_text(4)} password: [REDACTED]"))
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert_rows_equal(packed, pack_for_training(make_documents(spark, expected_rows)))


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
