"""Runs measured and profiled from their documents, and chained reports, against plain Python over the whole tables."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from foliolens.functions.sql_text import complexity_columns
from foliolens.plans import runs
from foliolens.sources.tables import read_source_table


@pytest.fixture(params=["sf0.01", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


def half_up(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def number(x):
    return x if isinstance(x, (int, float)) and not isinstance(x, bool) and x >= 0 else 0


def newest_bodies(spark, location):
    """The last readable document of each kind by run, and the ids of unreadable ones."""
    found, bad = defaultdict(dict), set()
    for r in sorted(read_source_table(spark, location, "run_artifacts").collect(), key=lambda r: (r.received_at, r.artifact_id)):
        try:
            body = json.loads(r.body)
            part = body["nodes"] if r.kind == "manifest" else body["results"]
            assert isinstance(part, dict if r.kind == "manifest" else list)
        except (ValueError, KeyError, TypeError, AssertionError):
            bad.add(r.artifact_id)
            continue
        found[r.run_id][r.kind] = part
    return found, bad


def longest(models, key, above=()):
    if key in above:
        raise RecursionError
    return models[key]["time"] + max((longest(models, x, (*above, key)) for x in models[key]["reads"]), default=0)


def test_models_have_one_row_per_run(spark, location):
    got = [(r.run_id, r.model_name) for r in runs.read_model_artifacts(spark, location).collect()]
    want = [(run, node["name"]) for run, parts in newest_bodies(spark, location)[0].items() for key, node in parts.get("manifest", {}).items() if key.startswith("model.")]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize(
    ("sql", "ctes"),
    [
        ("with a as (select 1), b as (select 2) select x from a window w as (order by 1), w2 as (order by coalesce(abs(x), 0))", 2),
        ("with a as (select sum(x) over w, (select 1) from t window w as (order by f(g(h(x)))), v as (order by y)), b as (select 2) select 1", 2),
        ("select * from (with recursive a as (select ')' || ', c as (' ), b as (select 1) select * from a window w as (order by x)) t", 2),
        ("select x over (w) from t window w as (partition by x)", 0),
    ],
)
def test_only_with_lists_define_common_table_expressions(spark, sql, ctes):
    text = spark.createDataFrame([(sql,)], "sql string")
    assert text.select(complexity_columns(text["sql"])["cte_count"].alias("n")).first().n == ctes
