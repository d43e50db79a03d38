"""Attribution, customer features and campaign economics on the hand-built campaign."""

import pytest

from fixtures import EXPECTED_INSTANCES, campaign
from offerlens.operators import attribution as A
from offerlens.operators import campaign as C
from offerlens.operators import customers as U
from offerlens.operators import economics as E
from offerlens.operators import preprocessing as M
from offerlens.operators.cleaning import flatten_events


@pytest.fixture(scope="module")
def golden(spark):
    portfolio, profiles, transcript = campaign(spark)
    flat = flatten_events(transcript)
    runs = A.attributed_runs_from_events(flat, portfolio).cache()
    features = U.build_customer_features(profiles, runs, flat).cache()
    return portfolio, profiles, transcript, flat, runs, features


def test_instances_match_hand_worked_table(golden):
    *_, runs, _ = golden
    got = {(r.person, r.occurrence): (r.offer_received_time, r.offer_viewed_time,
                                       r.offer_completed_time, r.offer_end_time,
                                       r.viewed_on_time, r.completed_on_time,
                                       r.completed_after_viewing)
           for r in A.expand_instances(runs).collect()}
    assert got == {k: tuple(None if v is None else float(v) if i < 4 else v
                            for i, v in enumerate(vals))
                   for k, vals in EXPECTED_INSTANCES.items()}


def test_funnel_by_type(golden):
    *_, runs, _ = golden
    got = {r.offer_type: (r.received, r.viewed, r.attributed)
           for r in C.funnel_by_type(runs).collect()}
    assert got == {"bogo": (5, 5, 2), "discount": (6, 3, 1), "informational": (2, 1, 0)}


def test_repeat_sends_audit_and_waste(golden):
    portfolio, _, transcript, _, runs, _ = golden
    r = C.repeat_sends(transcript).first()
    assert (r.total_sends, r.single_sends, r.repeated_sends) == (12, 6, 6)
    audit = {x.offer_type: x for x in C.attribution_audit(runs).collect()}
    assert (audit["all"].recorded, audit["all"].attributed, audit["all"].misattributed) == (8, 3, 5)
    waste = {x.offer_type: x for x in C.reward_waste(runs, transcript, portfolio).collect()}
    assert (waste["all"].paid, waste["all"].attributed, waste["all"].wasted) == (28.0, 12.0, 16.0)


def test_economics(golden):
    _, profiles, transcript, flat, runs, _ = golden
    summary = U.customer_summary(profiles, U.person_measures(runs, flat))
    totals = E.revenue_and_cost(summary, transcript)
    t = totals.first()
    assert (t.revenue, t.transactions, t.actual_cost, t.true_cost) == (85.0, 10, 28.0, 12.0)
    u = E.unit_economics(totals).first()
    assert u.avg_order_size == pytest.approx(8.5)
    assert u.actual_cpa == pytest.approx(2.8) and u.true_cpa == pytest.approx(1.2)
    roi = E.roi(totals).first()
    assert round(roi.actual_roi, 2) == 203.57 and round(roi.true_roi, 2) == 608.33


def test_feature_edge_cases(golden):
    *_, features = golden
    rows = {r.person: r for r in features.collect()}
    assert len(rows) == 12
    assert rows["p09"].avg_order_size == 0.12
    assert rows["p08"].informational_rr == 50.0
    assert rows["p12"].discount_cvr == 50.0
    p10 = rows["p10"]
    assert all(getattr(p10, c) == 0 for c in U.FEATURE_COLUMNS[5:])
    assert p10.age is None and rows["p04"].gender is None
    assert rows["p02"].became_member_on == "2014"


def test_customers_without_offers(golden):
    _, profiles, _, flat, _, _ = golden
    got = [(r.person, r.has_profile) for r in U.customers_without_offers(flat, profiles).collect()]
    assert got == [("p09", True)]


def test_imputation_and_drop(golden):
    *_, features = golden
    model = M.fit_impute(features)
    assert (model.age, model.income, model.gender) == (55.5, 64000.0, "F")
    assert M.deal_with_missing(features, "drop").count() == 10
    with pytest.raises(ValueError):
        M.deal_with_missing(features, "median")


def test_result_ignores_input_order_and_partitioning(spark, golden):
    portfolio, _, transcript, *_ = golden
    shuffled = transcript.repartition(5).orderBy("time", ascending=False)
    a = sorted(C.funnel_by_type(A.attributed_runs(shuffled, portfolio)).collect())
    b = sorted(C.funnel_by_type(A.attributed_runs(transcript.coalesce(1), portfolio)).collect())
    assert a == b


def test_reward_audit_keeps_completions_without_an_offer_apart(spark, golden):
    portfolio, _, transcript, *_ = golden
    odd = spark.createDataFrame([("p01", "offer completed", 40, (None, "unknown", None, 3.0)),
                                 ("p01", "offer completed", 41, (None, None, None, 7.0))], transcript.schema)
    log = transcript.unionByName(odd)
    rows = {r.offer_type: r for r in
            C.wasted_reward_audit(A.attributed_runs(log, portfolio), log, portfolio).collect()}
    assert rows[None].paid_reward == 3.0
    assert rows["all"].paid_reward == sum(r.paid_reward for t, r in rows.items() if t != "all") + 7.0
