from halfstar.llm.pinned_rows import materialize_with_row_ids, join_annotations
from halfstar.llm.tasks import make_text_udf
from halfstar.sources.scratch import materialize
from tests.support import get_executed_plan


def test_join_matches_every_row_and_shuffles_only_annotations(either_spark):
    rows_df = materialize_with_row_ids(either_spark.range(0, 50_000, 1, 3))
    annotations_df = materialize(
        rows_df.selectExpr("pin", "-row.id AS negated").repartition(5)
    )
    annotated_df = join_annotations(rows_df, annotations_df).select("row.*", "note.*")
    assert (
        annotated_df.where("id + negated = 0").count() == annotated_df.count() == 50_000
    )
    assert (
        get_executed_plan(annotated_df).split("Initial Plan")[0].count("Exchange") == 1
    )
    assert either_spark.catalog.listTables(pattern="halfstar*") == []


def test_batched_annotations_are_pruned_before_python_udf(spark):
    rows_df = materialize_with_row_ids(spark.range(9))
    annotated_df = join_annotations(
        rows_df, materialize(rows_df.selectExpr("pin", "string(row.id) AS text"))
    )
    result_df = annotated_df.select(
        make_text_udf(spark, lambda texts: texts, "string")("note.text")
    )
    eval_python_node = next(
        line
        for line in get_executed_plan(result_df).splitlines()
        if "EvalPython" in line
    )
    assert "notes#" not in eval_python_node
