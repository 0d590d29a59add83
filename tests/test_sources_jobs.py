"""Source readers, report ingest and the materializing jobs, through fresh folders."""

import json
import os

import pytest
from pyspark.sql import functions as F

from foliolens.plans import jobs, performance, positions, trading
from foliolens.sources.tables import export_json, read_table, write_table


def report_frame(spark, docs):
    rows = [(i + 1, None, f"r{i}.json", d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "report_id bigint, received_at timestamp, file_path string, body string")


def model(name, **kw):
    entry = {"model_name": name, "materialization": "view", "execution_time": 1.5, "rows_produced": 10,
             "bytes_scanned": 100, "estimated_cost_usd": 0.0, "data_hash": "AB" * 16}
    entry.update(kw)
    return entry


def doc(models, **meta):
    m = {"pipeline": "p", "run_id": "r", "generated_at": "2023-01-02T03:04:05Z"}
    m.update(meta)
    return json.dumps({"metadata": m, "models": models, "summary": {}})


def test_write_table_round_trip_and_rerun(spark, data_dir, scratch):
    loc = f"{data_dir}/sf0.001"
    df = trading.monthly_cashflows(spark, loc)
    target = os.path.join(scratch, "monthly")
    write_table(df, target)
    write_table(df, target)  # a rerun replaces the table in full
    back = read_table(spark, target)
    assert back.count() == df.count()
    assert back.subtract(df).count() == 0
    assert os.path.exists(os.path.join(target, "_SUCCESS"))


def test_export_json_is_ordered_with_manifest(spark, data_dir, scratch):
    df = trading.monthly_cashflows(spark, f"{data_dir}/sf0.001")
    out = os.path.join(scratch, "export")
    keys = ["portfolio_id", "cashflow_month", "cashflow_type", "currency"]
    info = export_json(df, out, keys, "monthly_cashflows")
    assert info["row_count"] == df.count()
    lines = []
    for name in sorted(n for n in os.listdir(out) if n.startswith("part-")):
        with open(os.path.join(out, name)) as f:
            lines += [json.loads(x) for x in f if x.strip()]
    order = [tuple("" if r.get(k) is None else r.get(k) for k in keys) for r in lines]
    assert len(lines) == info["row_count"]
    assert order == sorted(order)
    manifest = spark.read.json(os.path.join(out, "_manifest")).collect()[0]
    assert (manifest.table_name, manifest.row_count) == ("monthly_cashflows", info["row_count"])


def test_jobs_write_their_outputs(spark, data_dir, scratch):
    loc = f"{data_dir}/sf0.001"
    cf = jobs.cashflow_job(spark, loc, scratch)
    assert read_table(spark, cf["portfolio_attributes"]).count() == trading.portfolio_attributes(spark, loc).count()
    tj = jobs.trade_job(spark, loc, scratch)
    assert spark.sql("select count(*) from execution_quality").collect()[0][0] == read_table(spark, tj["trade_metrics"]).count()
    pj = jobs.performance_job(spark, loc, scratch)
    assert any(n.startswith("year=") for n in os.listdir(pj["portfolio_performance"]))
    assert spark.table("executive_summary").count() == performance.executive_summary(spark, loc).count()
    pos = jobs.position_job(spark, loc, scratch)
    dates = [n for n in os.listdir(pos["position_snapshot"]) if n.startswith("position_date=")]
    assert dates
    files = sum(
        1 for d in dates for f in os.listdir(os.path.join(pos["position_snapshot"], d)) if f.endswith(".parquet")
    )
    # Range partitioning gives each task a narrow slice of dates, so no date is split over every task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert files <= len(dates) + 2 * tasks
    assert read_table(spark, pos["position_snapshot"]).count() == positions.position_snapshot(spark, loc).count()
    rr = jobs.run_report_job(spark, loc, scratch)
    runs = read_table(spark, rr["run_summary"]).count()
    assert len([n for n in os.listdir(rr["reports"]) if n.startswith("run_id=")]) == runs
    rc = jobs.run_compare_job(spark, loc, scratch)
    assert read_table(spark, rc["regressions"]).count() > 0


def test_partitioned_write_keeps_files_near_tasks_plus_partitions(spark, scratch):
    # Every one of the eight input partitions holds rows of every day.
    df = spark.range(8000).select(
        (F.col("id") % 50).alias("day"), F.col("id").alias("key")
    ).repartition(8, "key")

    def files(path):
        return sum(len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")])
                   for d in os.listdir(path) if d.startswith("day="))

    plain, ranged = os.path.join(scratch, "plain"), os.path.join(scratch, "ranged")
    df.write.partitionBy("day").parquet(plain)
    write_table(df, ranged, partition_by=["day"], cluster_by=["key"])
    assert files(plain) == 8 * 50
    assert files(ranged) <= 50 + 2 * 8
    assert read_table(spark, ranged).count() == 8000


def test_csv_export_reads_back_with_declared_schema(spark, data_dir, scratch):
    from collections import Counter

    from foliolens.sources.tables import read_source_csv, read_source_table

    trades = read_source_table(spark, f"{data_dir}/odd", "trades")
    path = os.path.join(scratch, "trades_csv")
    # The writer must keep blanks too: the trades hold blank-padded codes such as 'Sell '.
    (
        trades.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    back = read_source_csv(spark, path, "trades")
    assert back.schema == trades.schema
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, trades.collect()))


def test_number_series(spark):
    from foliolens.operators.reshape import number_series

    assert [r.generated_number for r in number_series(spark, 5).orderBy("generated_number").collect()] == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        number_series(spark, 0)
