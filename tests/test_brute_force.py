"""Whole-table checks of queries that have no SQL statement, against plain Python over the collected rows."""

import datetime as dt
import json
import math
import re

import pytest

from foliolens.operators import runs as rh
from foliolens.sources.tables import read_source_table

HEX32 = re.compile(r"^[0-9a-fA-F]{32}$")
INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


@pytest.fixture(params=["sf0.001", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


def _longest_paths(models):
    """models: {name: (own_time, [upstream names in the run])} -> {name: path time or None on a cycle}."""
    memo, active = {}, set()

    def path(name):
        if name in memo:
            return memo[name]
        if name in active:
            return None
        active.add(name)
        own, ups = models[name]
        best = 0.0
        for up in ups:
            p = path(up)
            if p is None:
                best = None
                break
            best = max(best, p)
        active.discard(name)
        memo[name] = None if best is None else own + best
        return memo[name]

    # A model met again while it is still being resolved lies on a cycle.
    return {name: path(name) for name in models}


def test_critical_path_matches_longest_path(spark, location):
    clean = rh.clean_runs(read_source_table(spark, location, "model_runs"))
    runs = {}
    for r in clean.select("run_id", "model_name", "execution_time", "depends_on").collect():
        runs.setdefault(r.run_id, {})[r.model_name] = (r.execution_time, r.depends_on or [])
    want = {}
    for run_id, models in runs.items():
        present = {m: (t, sorted({u for u in ups if u in models})) for m, (t, ups) in models.items()}
        for m, p in _longest_paths(present).items():
            want[(run_id, m)] = None if p is None else round(p, 4)
    got = {(r.run_id, r.model_name): r.path_time for r in rh.critical_path(clean).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert (got[key] is None) == (value is None), key
        if value is not None:
            assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ingest(report_id, body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return []
    if not isinstance(doc, dict):
        return []
    meta = doc.get("metadata")
    meta = meta if isinstance(meta, dict) else {}
    pipeline, run_id, generated = meta.get("pipeline"), meta.get("run_id"), meta.get("generated_at")
    if not isinstance(pipeline, str) or not isinstance(run_id, str):
        return []
    if not isinstance(generated, str) or not INSTANT.match(generated):
        return []
    try:
        instant = dt.datetime.strptime(generated, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return []
    models = doc.get("models")
    if isinstance(models, list):
        entries = [(m.get("model_name") if isinstance(m, dict) else None, m) for m in models]
    elif isinstance(models, dict):
        entries = list(models.items())
    else:
        return []
    out = []
    for name, m in entries:
        if not isinstance(m, dict) or not isinstance(name, str):
            continue
        t, rows, size, h = m.get("execution_time"), m.get("rows_produced"), m.get("bytes_scanned"), m.get("data_hash")
        if not all(_is_number(v) and v >= 0 for v in (t, rows, size)):
            continue
        if not isinstance(h, str) or not HEX32.match(h):
            continue
        cost = m.get("estimated_cost_usd")
        out.append((
            report_id, pipeline, run_id, instant, name, m.get("materialization"), float(t), int(rows), int(size),
            float(cost) if _is_number(cost) else None, h,
        ))
    return out
