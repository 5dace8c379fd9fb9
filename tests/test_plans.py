"""Physical-plan properties: no Python on the data path, pruned scans, pushed filters."""

from __future__ import annotations

from ledgerlift.jobs import features, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_runs_without_python(spark, tables_dir):
    plan = _plan(features.build_feature_table(spark, tables_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scans_read_only_used_columns(spark, tables_dir):
    plan = _plan(features.late_payment_profile(spark, tables_dir))
    assert "NUM_INSTALMENT_VERSION" not in plan
    assert "AMT_ANNUITY" not in plan


def test_filters_reach_the_scan(spark, tables_dir):
    plan = _plan(profiles.refusal_reason_counts(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(NAME_CONTRACT_STATUS), EqualTo(NAME_CONTRACT_STATUS,Refused)" in plan


def test_history_rollups_aggregate_before_shuffle(spark, tables_dir):
    plan = _plan(features.installments_rollup(spark, tables_dir))
    assert "partial_max" in plan and "partial_avg" in plan
