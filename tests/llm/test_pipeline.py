"""Test each corpus pipeline stage on typical, edge-case and empty tables."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.tables import make_df, collect_sorted_tuples


def run_stages(spark, input_dir, output_dir):
    result_df = corpus_pipeline.run(spark, input_dir, str(output_dir))
    stage_outputs = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES
    ]
    input_table = pq.read_table(f"{input_dir}/documents.parquet")
    assert [table.column_names for table in stage_outputs[:-1]] == [
        input_table.column_names
    ] * 4
    assert result_df.count() == len(stage_outputs[-2])
    return [table.to_pylist() for table in (input_table, *stage_outputs)]


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_each_stage_consumes_previous_stage_output(spark, usual_tables, tmp_path):
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(
        spark, usual_tables, tmp_path
    )
    assert (
        ids(raw)
        > ids(filtered)
        > ids(exact_deduped)
        > ids(near_deduped)
        == ids(mixed)
        == ids(encoded)
    )
    assert len(near_deduped) == len(mixed)
    labels = pq.read_table(f"{usual_tables}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in ids(filtered)) == label["quality"] for label in labels
    ) > 0.97 * len(labels)
    last_row_by_text = {
        row["text"]: row for row in sorted(filtered, key=lambda row: row["doc_id"])
    }
    assert ids(exact_deduped) == ids(last_row_by_text.values())
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) > 0 for row in encoded
    )


def test_mix_reweights_skewed_sources_and_preserves_token_count(spark, usual_tables):
    rows = [(n, "word", "web" if n < 90 else "books") for n in range(100)]
    mixed_df = corpus_pipeline.mix(
        spark,
        make_df(spark, "doc_id long, text string, source string", rows),
        usual_tables,
    )
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("books", 20),
        ("web", 80),
    ]


def test_all_stages_handle_edge_case_rows(spark, odd_corpus, tmp_path):
    _, filtered, exact_deduped, _, mixed, encoded = run_stages(
        spark, odd_corpus, tmp_path
    )
    assert sorted(row["text"] or "" for row in exact_deduped) == sorted(
        {row["text"] or "" for row in filtered}
    )
    assert mixed and all(
        row[name] == f"own {name}" for row in mixed for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(row["round_trips"] for row in encoded)


def test_empty_corpus_produces_empty_outputs(spark, empty_corpus, tmp_path):
    assert run_stages(spark, empty_corpus, tmp_path) == [[]] * 6
