"""Physical plans: Python runs only where a user function is given, filters and
column pruning reach the Parquet scan, and hot-key work combines map-side."""

from __future__ import annotations

import pytest

from keyfold.__main__ import jobs, main
from keyfold.plans import grid, lines, numbers, pairs, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonMapInArrow", "MapInArrow",
                "FlatMapGroupsInPandas", "MapInPandas")
CALLBACK_JOBS = {"kv_custom_flat_map", "kv_custom_xor_by_key", "kv_custom_reduce_any", "kv_python_mean_by_key"}
WRITING_JOBS = {"sweep_report", "numbers_ingest_validate"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for module in (numbers, pairs, words, lines, grid):
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if fn is not None and fn.__name__ not in CALLBACK_JOBS | WRITING_JOBS:
                    yield pytest.param(fn, id=fn.__name__)


@pytest.mark.parametrize("fn", list(_jobs()))
def test_no_python_outside_user_functions(spark, tiny_dir, fn):
    plan = _plan(fn(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_user_functions_run_in_arrow_batches(spark, tiny_dir):
    assert "MapInArrow" in _plan(pairs.kv_custom_xor_by_key(spark, tiny_dir))


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(pairs.kv_sum_by_key(spark, tiny_dir))
    assert "ReadSchema: struct<k:string,v:bigint>" in plan
    assert "partial_sum" in plan


def test_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(pairs.kv_filter_value_above(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(v), GreaterThan(v,100)]" in plan


def test_name_pieces_are_broadcast(spark, tiny_dir):
    plan = _plan(numbers.number_spelled_letter_extremes(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "partial_count" in plan


def test_command_line_runs_a_job(spark, tiny_dir, tmp_path, capsys):
    assert {"kv_sum_by_key", "suite_report", "stream_kv_dedupe"} <= set(jobs())
    assert main(["kv_sum_by_key", tiny_dir, "--out", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["k", "v_sum"]
    assert main(["--list"]) == 0
    assert "word_count" in capsys.readouterr().out
