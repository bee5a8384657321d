"""The main plans stay on built-in expressions and avoid pairwise joins."""

import os

from returnrisk.plans import queries as q


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_has_no_python_and_no_pair_join(spark, data_root):
    plan = _plan(q.features_of(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_upload_parsing_has_no_python(spark, data_root):
    plan = _plan(q.read_score_upload(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan
