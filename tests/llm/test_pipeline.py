"""Tests for each stage of the corpus pipeline. All abusive text is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from kerbline.sources.scratch import materialize
from tests.llm.support import NO_BROADCASTS, generate_random_words, table
from tests.support import override_spark_conf, collect_sorted_tuples

CORPUS_SCHEMA = (
    "doc_id long, text string, source string, score string, kept string, size string"
)


def write_corpus(spark, output_dir, rows):
    docs_df = table(spark, CORPUS_SCHEMA, [(*row, "x", None, "z") for row in rows])
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return docs_df


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCASTS], ids=["as it is", "without broadcasts"]
)
def test_each_stage_transforms_previous_stage_output(spark, tmp_path, limits):
    texts = [" ".join(generate_random_words(seed, 2000)) for seed in range(3)]
    rows = [
        (1, texts[0], "a"),
        (2, texts[0].upper(), "a"),
        (3, texts[0] + " more", "a"),
        (4, texts[1] + " You stupid idiot.", "b"),
        *[(5, texts[1], "b")] * 2,
        *[(6, None, "a"), (7, "", "a")],
        *(
            (10 + n, " ".join(generate_random_words(10 + n, 40)), None)
            for n in range(100)
        ),
    ]
    docs_df = write_corpus(spark, tmp_path, rows)
    stage_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [
            column.split()[0] for column in CORPUS_SCHEMA.split(", ")
        ]
        with override_spark_conf(spark, limits):
            docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        per_doc_df = docs_df.where("piece = 0") if name == "packing" else docs_df
        stage_counts[name] = Counter(
            min(doc_id, 10) for (doc_id,) in collect_sorted_tuples(per_doc_df, "doc_id")
        )

    assert stage_counts["toxicity"] == {1: 1, 2: 1, 3: 1, 5: 2, 6: 1, 7: 1, 10: 100}
    assert stage_counts["exact_dedup"] == {2: 1, 3: 1, 5: 1, 7: 1, 10: 100}
    assert stage_counts["near_dedup"] == {2: 1, 5: 1, 7: 1, 10: 100}
    # The 8,000-word budget is split across sources as 5,000, 2,000 and 1,000.
    assert (
        stage_counts["mixing"] == stage_counts["packing"] == {2: 3, 5: 1, 7: 2, 10: 25}
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
