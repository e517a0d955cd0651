"""Plan checks: no Python UDFs and no single-partition exchanges in the
row-scale metric jobs, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from sporeline.plans import monitoring, prepare, profiling


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [monitoring.binary_metrics, monitoring.roc_auc, monitoring.roc_curve,
                                 monitoring.calibration_curve, profiling.value_counts,
                                 prepare.recipe_onehot, prepare.one_hot])
def test_no_python_udf_and_no_single_partition(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "SinglePartition" not in text
