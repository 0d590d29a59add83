"""Jobs that write tables and documents, and builds that are published as a whole."""

import json
import os
from pathlib import Path

import pytest

from foliolens.plans import jobs, runs
from foliolens.session import shared_folder
from foliolens.sources.tables import read_source_table, read_table


def test_run_jobs_write_one_document_per_run(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.01"
    jobs.realized_gains_job(spark, location, scratch)
    assert read_table(spark, f"{scratch}/open_lots").filter("open_quantity <= 0").count() == 0
    jobs.position_reconciliation_job(spark, location, scratch)
    assert read_table(spark, f"{scratch}/position_reconciliation").count() > 0
    measured = jobs.measure_runs_job(spark, location, scratch)
    profiled = jobs.profile_runs_job(spark, location, scratch)
    ids = {r.run_id for r in read_table(spark, measured["measured_runs"]).select("run_id").distinct().collect()}
    for folder in (measured["reports"], profiled["profiles"]):
        assert {n.removeprefix("run_id=") for n in os.listdir(folder) if "=" in n} == ids


def test_reports_are_compared_straight_from_files(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.01"
    files = Path(scratch) / "received"
    files.mkdir()
    for r in read_source_table(spark, location, "run_reports").collect():
        (files / f"{r.report_id}.json").write_text(r.body, encoding="utf-8")
    done = jobs.report_compare_job(spark, str(files), f"{scratch}/out")
    want = runs.compare_reports(spark, location)
    assert sorted(map(tuple, read_table(spark, done["report_comparison"]).select(want.columns).collect())) == sorted(map(tuple, want.collect()))
    documents = [json.loads(line) for p in Path(done["comparisons"]).rglob("part-*.json") for line in p.read_text(encoding="utf-8").splitlines()]
    assert len(documents) == want.count()


def test_a_local_session_without_a_checkpoint_folder_gets_one(spark, monkeypatch):
    monkeypatch.setattr("foliolens.session.checkpoint_dir", lambda _: None)
    folder = shared_folder(spark)
    assert os.path.isdir(folder)
    assert shared_folder(spark) == folder


def test_history_jobs_write_their_side_tables(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.01"
    done = [job(spark, location, scratch) for job in (
        jobs.time_weighted_returns_job, jobs.restatement_impact_job, jobs.value_at_risk_job, jobs.drift_causes_job, jobs.sql_rewrites_job, jobs.warehouse_uptime_job,
    )]
    for tables in done:
        assert read_table(spark, next(iter(tables.values()))).count() > 0
    reasons = {r.reason for r in read_table(spark, f"{scratch}/flows_left_out").select("reason").distinct().collect()}
    assert reasons <= {"no_valuation", "before_first_valuation", "after_last_valuation"}
    assert read_table(spark, f"{scratch}/late_valuations").filter("delay_days < 0").count() == 0
    pairs = read_table(spark, f"{scratch}/drift_causes").select("candidate_run").distinct().count()
    assert len([n for n in os.listdir(f"{scratch}/drift_causes_json") if "=" in n]) == pairs
