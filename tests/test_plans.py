"""Physical plans: Python only where a user function runs, no cartesian
products, and scans that read only the columns a job uses."""

import contextlib
import io
import os

import pytest

from tests.support import data_dir
from tidewater import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PYTHON_ALLOWED = {"per_window_function", "window_function_summary", "session_backfill"}
ITERATIVE = {"driver_taxi_groups"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def plans(spark):
    base = data_dir("sf0.001")
    return {name: plan_text(fn(spark, base)) for name, fn in catalog.JOBS.items() if name not in ITERATIVE}


def test_python_only_in_user_function_jobs(plans):
    for name, text in plans.items():
        uses_python = any(node in text for node in PYTHON_NODES)
        assert uses_python == (name in PYTHON_ALLOWED), name


def test_no_cartesian_products(plans):
    for name, text in plans.items():
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


@pytest.mark.parametrize("name,table,columns", [
    ("approx_distinct_words", "text_lines", ["line"]),
    ("tokenize_words", "text_lines", ["line_id", "line"]),
    ("sessionize", "session_events", ["event_seq", "key", "ts_ms"]),
    ("fare_totals_by_payment_type", "fare_lines", ["line"]),
])
def test_scans_read_only_used_columns(plans, name, table, columns):
    text = plans[name]
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    wanted = "ReadSchema: struct<" + ",".join(f"{c}:" for c in columns)
    for s in schemas:
        fields = [f.split(":")[0] for f in s[len("ReadSchema: struct<"):-1].split(",")]
        assert set(fields) <= set(columns) | {"received_at"}, (name, s)
    assert schemas, wanted


def test_every_job_runs_on_odd_tables(spark):
    base = data_dir("odd")
    if not os.path.isdir(base):
        pytest.skip(base)
    for name, fn in catalog.JOBS.items():
        fn(spark, base).write.format("noop").mode("overwrite").save()
