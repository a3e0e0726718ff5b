"""Plan shapes that keep the jobs scalable: no Python, map-side combining, pruned scans."""

import pytest

from listinglake.plans import jobs, table_queries as tq

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PLAN_QUERIES = ["clean_listings", "decode_messages", "quarantine_bad_messages", "market_analytics",
                "listing_features", "price_trends", "price_anomalies", "pending_rows", "best_per_id",
                "suppress_known_alerts", "training_stats", "listing_price_changes", "encode_messages",
                "district_price_ranking", "withdrawn_listings", "alert_resolution_stats", "quarantine_summary"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(tq, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_best_row_per_id_combines_map_side(spark, sf001):
    plan = plan_of(tq.best_per_id(spark, sf001))
    assert "partial_max" in plan
    cleaned = tq.clean.clean_listings(tq.bronze(spark, sf001), keep_position=True)
    assert "partial_min_by" in plan_of(jobs.choose_new_rows(cleaned))


def test_anti_join_right_side_is_deduplicated(spark, sf001):
    plan = plan_of(tq.skip_ingested(spark, sf001))
    assert "LeftAnti" in plan and "HashAggregate" in plan


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns_and_push_the_gate(spark, sf001):
    plan = formatted_plan(tq.market_analytics(spark, sf001))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "description" not in read_schema and "location" not in read_schema
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThan(price,0.0)" in pushed and "GreaterThanOrEqual(data_quality_score,0.6)" in pushed
    features = formatted_plan(tq.listing_features(spark, sf001))
    assert "description" not in features and "location" not in features
