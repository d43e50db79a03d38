"""Physical plan shape of the attribution core: pruned scan, two pairing shuffles, broadcast catalog."""

import pytest

from spark_helpers import scale_dir
from offerlens.operators import attribution, cleaning, customers, profiling
from offerlens.plans import attribution as P
from offerlens.plans import customers as C
from offerlens.sources import schemas


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnelplan_of(spark, static_plans):
    plan = plan_of(P.funnel_by_type(spark, scale_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "offer completed,offer received,offer viewed" in plan


def test_scan_reads_only_needed_payload_fields(spark, static_plans):
    plan = plan_of(P.funnel_by_type(spark, scale_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "transcript" in line and "ReadSchema" in line]
    assert scan and "amount" not in scan[0] and "reward" not in scan[0]


def test_member_features_stay_on_the_jvm(spark, static_plans):
    plan = plan_of(C.customer_features(spark, scale_dir("sf0.01")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_events_meet_profiles_without_being_sorted(spark):
    log = spark.createDataFrame([("a", "transaction", 1, (None, None, 2.0, None)),
                                 ("b", "offer viewed", 2, ("o", None, None, None))], schemas.TRANSCRIPT)
    people = spark.createDataFrame([("a", "F", 118, 20170212, 5.0)], schemas.PROFILES)
    rows = cleaning.enrich_events(log, people, spark.createDataFrame([], schemas.PORTFOLIO))
    assert "ShuffledHashJoin" in plan_of(rows) and "SortMergeJoin [person" not in plan_of(rows)
    assert sorted((r.person, r.gender, r.age, r.amount) for r in rows.collect()) == [
        ("a", "F", None, 2.0), ("b", None, None, None)]


def test_keys_are_dealt_over_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 10)
    keys = spark.createDataFrame([(i % 90, None) for i in range(100)], "a int, b string")
    found = profiling.duplicate_keys(keys, ["a", "b"], "t")
    assert "hashpartitioning(a" in plan_of(found) and ", 10), REPARTITION_BY_NUM" in plan_of(found)
    assert found.first() == ("t", 100, 90, 10, 10)


def test_instances_are_paired_without_sorted_aggregates(spark):
    log = spark.createDataFrame(
        [("a", "offer received", 0, "o"), ("a", "offer received", 5, "o"), ("a", "offer viewed", 5, "o")],
        "person string, event string, time int, offer_id string")
    runs = attribution.instance_runs(attribution.stage_runs(log))
    assert "SortAggregate" not in plan_of(runs)
    assert sorted(tuple(r) for r in runs.collect()) == [("a", "o", 0, 1, 0.5, 5.0, None), ("a", "o", 1, 1, 5.0, None, None)]


def test_spend_is_added_up_before_it_meets_offer_measures(spark):
    log = spark.createDataFrame([("a", "transaction", 0.1, None)] * 3 + [("a", "offer completed", None, 2.0)],
                                "person string, event string, amount double, rewarded double")
    facts = customers.event_facts(log).collect()
    assert [(r.person, float(r.amount), r.is_txn, float(r.paid)) for r in facts] == [("a", 0.3, 3, 2.0)]


def test_offer_measures_are_added_up_where_pairing_left_them(spark, static_plans):
    plan = plan_of(C.customer_funnel(spark, scale_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_sweep_sorts_hours_and_hashes_none_of_them(spark, static_plans):
    plan = plan_of(P.spend_under_offers(spark, scale_dir("sf0.01")))
    after = plan.split("Union")[0]
    assert "Window" in after and not [x for x in after.splitlines() if "HashAggregate" in x and "hour" in x]
