"""Customer-level jobs: cleaned inputs, per-person measures, member features, economics.

The ``*_SQL`` constants restate the results in plain SQL over the raw tables
(``portfolio``, ``member_profiles``, ``transcript``); they build on the shared
instance CTEs of :mod:`offerlens.plans.attribution`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import attribution as A
from offerlens.operators import cleaning as K
from offerlens.operators import customers as U
from offerlens.operators import economics as E
from offerlens.plans.attribution import OFFER_INSTANCES_CTES, write_offer_instances_text
from offerlens.session import new_run_dir
from offerlens.sources import schemas
from offerlens.sources.tables import (read_campaign, read_delimited, read_profiles,
                                      read_transcript, write_delimited)


def _ratio2(num: str, den: str) -> str:
    """SQL for num / den rounded half to even at 2 decimals, 0 for a zero denominator."""
    return (f"CASE WHEN {den} = 0 THEN 0.0 "
            f"ELSE round_even(CAST({num} AS DOUBLE) / {den} * 100.0, 0) / 100.0 END")


def _rate2(num: str, den: str) -> str:
    """SQL for 100 x num / den rounded half to even at 2 decimals, 0 for a zero denominator."""
    return (f"CASE WHEN {den} = 0 THEN 0.0 "
            f"ELSE round_even(CAST({num} AS DOUBLE) / {den} * 100.0 * 100.0, 0) / 100.0 END")


def _n(cond: str | None = None) -> str:
    return "count(*)" if cond is None else f"sum(CASE WHEN {cond} THEN 1 ELSE 0 END)"


def _reward(cond: str) -> str:
    return f"CAST(coalesce(sum(CASE WHEN {cond} THEN reward END), 0) AS DOUBLE)"


# Per-person offer measures over the instance CTE.
PERSON_OFFERS_SQL = f""",
person_offers AS (
  SELECT person,
    {_n()} AS offers_received,
    {_n('viewed_on_time = 1')} AS offers_viewed,
    {_n('completed_after_viewing = 1')} AS offers_completed,
    {_n('completed_on_time = 1')} AS offers_completed_on_time,
    {_n("offer_type = 'bogo'")} AS bogo_received,
    {_n("offer_type = 'bogo' AND viewed_on_time = 1")} AS bogo_viewed,
    {_n("offer_type = 'bogo' AND completed_after_viewing = 1")} AS bogo_completed,
    {_n("offer_type = 'discount'")} AS discount_received,
    {_n("offer_type = 'discount' AND viewed_on_time = 1")} AS discount_viewed,
    {_n("offer_type = 'discount' AND completed_after_viewing = 1")} AS discount_completed,
    {_n("offer_type = 'informational'")} AS informational_received,
    {_n("offer_type = 'informational' AND viewed_on_time = 1")} AS informational_viewed,
    {_reward('completed_after_viewing = 1')} AS total_rewarded,
    {_reward("offer_type = 'bogo' AND completed_after_viewing = 1")} AS total_bogo,
    {_reward("offer_type = 'discount' AND completed_after_viewing = 1")} AS total_discount,
    {_n('completed_binary = 1 AND completed_after_viewing = 0')} AS wasted,
    {_n("completed_binary = 1 AND completed_after_viewing = 0 AND offer_type = 'bogo'")}
      AS wasted_bogo,
    {_n("completed_binary = 1 AND completed_after_viewing = 0 AND offer_type = 'discount'")}
      AS wasted_discount,
    {_reward('completed_binary = 1 AND completed_after_viewing = 0')} AS wasted_reward,
    {_reward("completed_binary = 1 AND completed_after_viewing = 0 AND offer_type = 'bogo'")}
      AS wasted_bogo_reward,
    {_reward("completed_binary = 1 AND completed_after_viewing = 0 AND offer_type = 'discount'")}
      AS wasted_discount_reward,
    {_n("offer_type = 'informational' AND viewed_on_time = 0")} AS informational_unviewed
  FROM instances GROUP BY person
),
spend AS (
  SELECT person,
    CAST(coalesce(sum(CASE WHEN event = 'transaction' THEN CAST(amount AS DECIMAL(18,2)) END), 0)
         AS DOUBLE) AS total_amount,
    CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS transactions_num,
    CAST(coalesce(sum(CASE WHEN event = 'offer completed' THEN CAST(rewarded AS DECIMAL(18,2)) END),
                  0) AS DOUBLE) AS paid_reward
  FROM flat GROUP BY person
)"""

_COUNTS = U.FUNNEL_COUNTS
_SUMMARY_SELECT = ",\n    ".join(
    ["m.id AS person", "m.gender",
     "CAST(CASE WHEN m.age = 118 THEN NULL ELSE m.age END AS DOUBLE) AS age",
     "CASE WHEN length(CAST(m.became_member_on AS VARCHAR)) = 8 THEN "
     "CAST(try_strptime(CAST(m.became_member_on AS VARCHAR), '%Y%m%d') AS DATE) END "
     "AS became_member_on",
     "m.income",
     "coalesce(s.total_amount, 0.0) AS total_amount",
     "coalesce(o.total_rewarded, 0.0) AS total_rewarded",
     "CAST(coalesce(s.transactions_num, 0) AS BIGINT) AS transactions_num"]
    + [f"CAST(coalesce(o.{c}, 0) AS BIGINT) AS {c}" for c in _COUNTS]
    + ["coalesce(o.total_bogo, 0.0) AS total_bogo",
       "coalesce(o.total_discount, 0.0) AS total_discount"])

CUSTOMER_SUMMARY_CTE = PERSON_OFFERS_SQL + f""",
summary AS (
  SELECT
    {_SUMMARY_SELECT}
  FROM member_profiles m
  LEFT JOIN person_offers o ON o.person = m.id
  LEFT JOIN spend s ON s.person = m.id
)"""

CUSTOMER_FEATURES_CTE = CUSTOMER_SUMMARY_CTE + f""",
features AS (
  SELECT person, gender, CAST(year(became_member_on) AS VARCHAR) AS became_member_on, age, income,
    total_amount, total_rewarded, total_bogo, total_discount, transactions_num,
    {", ".join(_COUNTS)},
    {_ratio2('total_amount', 'transactions_num')} AS avg_order_size,
    {_ratio2('total_rewarded', 'offers_completed')} AS avg_reward_size,
    {_ratio2('total_bogo', 'bogo_completed')} AS avg_bogo_size,
    {_ratio2('total_discount', 'discount_completed')} AS avg_discount_size,
    {_rate2('offers_viewed', 'offers_received')} AS offers_rr,
    {_rate2('bogo_viewed', 'bogo_received')} AS bogo_rr,
    {_rate2('discount_viewed', 'discount_received')} AS discount_rr,
    {_rate2('informational_viewed', 'informational_received')} AS informational_rr,
    {_rate2('offers_completed', 'offers_viewed')} AS offers_cvr,
    {_rate2('bogo_completed', 'bogo_viewed')} AS bogo_cvr,
    {_rate2('discount_completed', 'discount_viewed')} AS discount_cvr
  FROM summary
)"""

# Instance CTEs plus per-person measures, member summary and the 32 features.
CUSTOMER_FEATURES_CTES = OFFER_INSTANCES_CTES + CUSTOMER_FEATURES_CTE

READ_EVENT_LOG_SQL = """
SELECT person, event, time, coalesce(value."offer id", value.offer_id) AS offer_id,
       value.amount AS amount, value.reward AS rewarded
FROM transcript
"""

CLEAN_PROFILES_SQL = """
SELECT id AS person, gender, CASE WHEN age = 118 THEN NULL ELSE age END AS age,
       CASE WHEN length(CAST(became_member_on AS VARCHAR)) = 8 THEN
         CAST(try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') AS DATE) END
         AS became_member_on,
       income
FROM member_profiles
"""

ENRICHED_EVENTS_SQL = f"""
WITH flat AS ({READ_EVENT_LOG_SQL}), people AS ({CLEAN_PROFILES_SQL})
SELECT f.person, p.became_member_on, p.age, p.gender, p.income, f.time, f.offer_id,
       CASE WHEN f.event <> 'transaction' THEN c.duration END AS offer_duration,
       CASE WHEN f.event <> 'transaction' THEN c.reward END AS offer_reward,
       f.amount, f.rewarded,
       CASE WHEN f.event = 'offer completed' THEN 1 ELSE 0 END AS offer_completed,
       CASE WHEN f.event = 'offer received' THEN 1 ELSE 0 END AS offer_received,
       CASE WHEN f.event = 'offer viewed' THEN 1 ELSE 0 END AS offer_viewed,
       CASE WHEN f.event = 'transaction' THEN 1 ELSE 0 END AS "transaction",
       CASE WHEN f.event <> 'transaction' AND c.offer_type = 'bogo' THEN 1 ELSE 0 END AS bogo,
       CASE WHEN f.event <> 'transaction' AND c.offer_type = 'discount' THEN 1 ELSE 0 END
         AS discount,
       CASE WHEN f.event <> 'transaction' AND c.offer_type = 'informational' THEN 1 ELSE 0 END
         AS informational
FROM flat f LEFT JOIN people p ON p.person = f.person LEFT JOIN portfolio c ON c.id = f.offer_id
"""

# The most active person of the log (ties to the smallest id): the default
# subject of the timeline job, since that account is the hardest to trace by hand.
MOST_ACTIVE_PERSON_SUBQUERY = """
(SELECT person FROM transcript GROUP BY person ORDER BY count(*) DESC, person LIMIT 1)
"""

PERSON_TIMELINE_SQL = f"""
SELECT time, event, coalesce(value."offer id", value.offer_id) AS offer_id,
       value.amount AS amount, value.reward AS rewarded
FROM transcript WHERE person = {MOST_ACTIVE_PERSON_SUBQUERY}
"""

CUSTOMERS_WITHOUT_OFFERS_SQL = """
WITH flat AS (SELECT person, event, coalesce(value."offer id", value.offer_id) AS offer_id
              FROM transcript),
people AS (
  SELECT person,
    max(CASE WHEN event IN ('offer received', 'offer viewed', 'offer completed')
              AND offer_id IS NOT NULL THEN 1 ELSE 0 END) AS any_offer
  FROM flat GROUP BY person
)
SELECT person, person IN (SELECT id FROM member_profiles) AS has_profile
FROM people WHERE any_offer = 0
"""

PEOPLE_RECONCILIATION_SQL = """
WITH prof AS (SELECT id, count(*) AS n FROM member_profiles GROUP BY id),
log AS (
  SELECT person,
    max(CASE WHEN event IN ('offer received', 'offer viewed', 'offer completed')
              AND coalesce(value."offer id", value.offer_id) IS NOT NULL THEN 1 ELSE 0 END)
      AS any_offer
  FROM transcript GROUP BY person
),
j AS (SELECT prof.id, prof.n, log.person, log.any_offer
      FROM prof FULL OUTER JOIN log ON prof.id = log.person)
SELECT CAST(count(id) AS BIGINT) AS profiles,
       CAST(count(person) AS BIGINT) AS log_people,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND person IS NOT NULL) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS log_only,
       CAST(count(*) FILTER (WHERE person IS NULL) AS BIGINT) AS profile_only,
       CAST(count(*) FILTER (WHERE any_offer = 0) AS BIGINT) AS without_offers,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_profile_ids
FROM j
"""

CUSTOMER_FUNNEL_SQL = "WITH " + OFFER_INSTANCES_CTES + PERSON_OFFERS_SQL + """
SELECT person, CAST(offers_received AS BIGINT) AS offers_received,
       CAST(offers_viewed AS BIGINT) AS offers_viewed,
       CAST(offers_completed AS BIGINT) AS offers_completed,
       CAST(offers_completed_on_time AS BIGINT) AS offers_completed_on_time
FROM person_offers
"""

CUSTOMER_FUNNEL_BY_TYPE_SQL = "WITH " + OFFER_INSTANCES_CTES + PERSON_OFFERS_SQL + """
SELECT person, CAST(bogo_received AS BIGINT) AS bogo_received,
       CAST(bogo_viewed AS BIGINT) AS bogo_viewed, CAST(bogo_completed AS BIGINT) AS bogo_completed,
       CAST(discount_received AS BIGINT) AS discount_received,
       CAST(discount_viewed AS BIGINT) AS discount_viewed,
       CAST(discount_completed AS BIGINT) AS discount_completed,
       CAST(informational_received AS BIGINT) AS informational_received,
       CAST(informational_viewed AS BIGINT) AS informational_viewed
FROM person_offers
"""

ATTRIBUTED_REWARDS_SQL = "WITH " + OFFER_INSTANCES_CTES + PERSON_OFFERS_SQL + """
SELECT person, total_rewarded, total_bogo, total_discount FROM person_offers
"""

UNATTRIBUTED_REWARDS_SQL = "WITH " + OFFER_INSTANCES_CTES + PERSON_OFFERS_SQL + """
SELECT o.person, CAST(wasted AS BIGINT) AS wasted, CAST(wasted_bogo AS BIGINT) AS wasted_bogo,
       CAST(wasted_discount AS BIGINT) AS wasted_discount, wasted_reward, wasted_bogo_reward,
       wasted_discount_reward, CAST(informational_unviewed AS BIGINT) AS informational_unviewed,
       coalesce(s.paid_reward, 0.0) AS paid_reward
FROM person_offers o LEFT JOIN spend s ON s.person = o.person
"""

CUSTOMER_SPEND_SQL = "WITH " + OFFER_INSTANCES_CTES + PERSON_OFFERS_SQL + """
SELECT person, total_amount, transactions_num FROM spend
"""

CUSTOMER_SUMMARY_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + """
SELECT * FROM summary
"""

BUILD_CUSTOMER_FEATURES_SQL = "WITH " + CUSTOMER_FEATURES_CTES + """
SELECT * FROM features
"""

AVERAGE_SIZES_SQL = "WITH " + CUSTOMER_FEATURES_CTES + """
SELECT person, avg_order_size, avg_reward_size, avg_bogo_size, avg_discount_size FROM features
"""

ENGAGEMENT_RATES_SQL = "WITH " + CUSTOMER_FEATURES_CTES + """
SELECT person, offers_rr, bogo_rr, discount_rr, informational_rr, offers_cvr, bogo_cvr, discount_cvr
FROM features
"""

REVENUE_AND_COST_CTE = """,
totals AS (
  SELECT CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(sum(transactions_num) AS BIGINT) AS transactions,
         (SELECT CAST(coalesce(sum(CAST(value.reward AS DECIMAL(18,2))), 0) AS DOUBLE)
          FROM transcript) AS actual_cost,
         CAST(sum(CAST(total_rewarded AS DECIMAL(18,2))) AS DOUBLE) AS true_cost
  FROM summary
)"""

REVENUE_AND_COST_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + \
    REVENUE_AND_COST_CTE + "\nSELECT revenue, transactions, actual_cost, true_cost FROM totals"

_DIV = "CASE WHEN {d} = 0 THEN NULL ELSE {n} / {d} END"

UNIT_ECONOMICS_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + \
    REVENUE_AND_COST_CTE + f"""
SELECT {_DIV.format(n='actual_cost', d='transactions')} AS actual_cpa,
       {_DIV.format(n='true_cost', d='transactions')} AS true_cpa,
       {_DIV.format(n='revenue', d='transactions')} AS avg_order_size,
       {_DIV.format(n='revenue', d='transactions')} - {_DIV.format(n='actual_cost', d='transactions')}
         AS actual_revenue_per_order,
       {_DIV.format(n='revenue', d='transactions')} - {_DIV.format(n='true_cost', d='transactions')}
         AS true_revenue_per_order
FROM totals
"""

CAMPAIGN_ROI_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + \
    REVENUE_AND_COST_CTE + f"""
SELECT 100.0 * {_DIV.format(n='(revenue - actual_cost)', d='actual_cost')} AS actual_roi,
       100.0 * {_DIV.format(n='(revenue - true_cost)', d='true_cost')} AS true_roi
FROM totals
"""

CAMPAIGN_ECONOMICS_REPORT_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + \
    REVENUE_AND_COST_CTE + f"""
SELECT revenue, transactions, actual_cost, true_cost,
       {_DIV.format(n='actual_cost', d='transactions')} AS actual_cpa,
       {_DIV.format(n='true_cost', d='transactions')} AS true_cpa,
       {_DIV.format(n='revenue', d='transactions')} AS avg_order_size,
       {_DIV.format(n='revenue', d='transactions')} - {_DIV.format(n='actual_cost', d='transactions')}
         AS actual_revenue_per_order,
       {_DIV.format(n='revenue', d='transactions')} - {_DIV.format(n='true_cost', d='transactions')}
         AS true_revenue_per_order,
       100.0 * {_DIV.format(n='(revenue - actual_cost)', d='actual_cost')} AS actual_roi,
       100.0 * {_DIV.format(n='(revenue - true_cost)', d='true_cost')} AS true_roi
FROM totals
"""

CUSTOMER_REACH_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + """
SELECT CAST(count(*) FILTER (WHERE offers_received > 0) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE offers_received = 0) AS BIGINT) AS not_received,
       CAST(count(*) FILTER (WHERE offers_received > 0 AND offers_viewed > 0) AS BIGINT) AS viewed,
       CAST(count(*) FILTER (WHERE offers_received > 0 AND offers_viewed = 0) AS BIGINT)
         AS not_viewed,
       CAST(count(*) FILTER (WHERE offers_received > 0 AND offers_viewed > 0
                              AND offers_completed > 0) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE offers_received > 0 AND offers_viewed > 0
                              AND offers_completed = 0) AS BIGINT) AS not_completed
FROM summary
"""

REACH_RATES_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + """
SELECT 100.0 * (count(*) FILTER (WHERE offers_viewed > 0)) / count(*) AS viewed_pct,
       100.0 * (count(*) FILTER (WHERE offers_completed > 0)) / count(*) AS completed_pct
FROM summary
"""

FUNNEL_CORRECTION_SQL = "WITH " + OFFER_INSTANCES_CTES + CUSTOMER_SUMMARY_CTE + """
SELECT 'received' AS stage,
       (SELECT CAST(count(*) AS BIGINT) FROM transcript WHERE event = 'offer received') AS raw_events,
       (SELECT CAST(sum(offers_received) AS BIGINT) FROM summary) AS corrected
UNION ALL
SELECT 'viewed', (SELECT count(*) FROM transcript WHERE event = 'offer viewed'),
       (SELECT CAST(sum(offers_viewed) AS BIGINT) FROM summary)
UNION ALL
SELECT 'completed', (SELECT count(*) FROM transcript WHERE event = 'offer completed'),
       (SELECT CAST(sum(offers_completed) AS BIGINT) FROM summary)
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The event log with a flat payload and the two offer-id spellings merged."""
    return K.flatten_events(read_transcript(spark, folder))


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Member profiles with the key renamed, the join date parsed and age 118 as missing."""
    return K.clean_profiles(read_profiles(spark, folder))


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged event with profile and catalog fields and 0/1 indicators."""
    c = read_campaign(spark, folder)
    return K.enrich_events(c.transcript, c.profiles, c.portfolio)


def most_active_person(transcript: DataFrame) -> str | None:
    """The person with the most logged rows (ties to the smallest id)."""
    top = (transcript.groupBy("person").count()
           .orderBy(F.col("count").desc(), F.col("person")).limit(1).collect())
    return top[0]["person"] if top else None


def person_timeline(spark: SparkSession, folder: str, person: str | None = None,
                    offer_id: str | None = None) -> DataFrame:
    """One person's event history in time order, optionally for one offer.

    Without a person given, traces the most active account of the log.
    """
    transcript = read_transcript(spark, folder)
    who = person if person is not None else most_active_person(transcript)
    return K.person_timeline(transcript, who if who is not None else "", offer_id)


def customers_without_offers(spark: SparkSession, folder: str) -> DataFrame:
    """People of the log who never have an offer instance, and whether they have a profile."""
    return U.customers_without_offers(K.flatten_events(read_transcript(spark, folder)),
                                      read_profiles(spark, folder))


def people_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile people between the profile table and the event log."""
    from offerlens.operators.profiling import people_reconciliation as reconcile
    return reconcile(read_profiles(spark, folder), K.flatten_events(read_transcript(spark, folder)))


def _runs_and_events(spark: SparkSession, folder: str):
    c = read_campaign(spark, folder)
    flat = K.flatten_events(c.transcript)
    return c, A.attributed_runs_from_events(flat, c.portfolio), flat


def customer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per person with an instance: instances, on-time views, attributed and on-time completions."""
    c, runs, _ = _runs_and_events(spark, folder)
    return U.person_offer_measures(runs).select(
        "person", "offers_received", "offers_viewed", "offers_completed",
        "offers_completed_on_time")


def customer_funnel_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per person with an instance: received, viewed on time and attributed, per offer type."""
    c, runs, _ = _runs_and_events(spark, folder)
    return U.person_offer_measures(runs).select(
        "person", "bogo_received", "bogo_viewed", "bogo_completed", "discount_received",
        "discount_viewed", "discount_completed", "informational_received",
        "informational_viewed")


def attributed_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Per person with an instance: catalog reward earned on attributed completions."""
    c, runs, _ = _runs_and_events(spark, folder)
    return U.person_offer_measures(runs).select(
        "person", "total_rewarded", "total_bogo", "total_discount")


def unattributed_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Per person with an instance: unattributed completions, their value, and rewards paid."""
    c, runs, flat = _runs_and_events(spark, folder)
    return (U.person_measures(runs, flat).where(F.col("offers_received") > 0)
            .select("person", "wasted", "wasted_bogo", "wasted_discount", "wasted_reward",
                    "wasted_bogo_reward", "wasted_discount_reward", "informational_unviewed",
                    "paid_reward"))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per person of the log: money spent and number of transactions."""
    return U.customer_spend(K.flatten_events(read_transcript(spark, folder)))


def customer_summary_of(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    c, runs, flat = _runs_and_events(spark, folder)
    return U.customer_summary(c.profiles, U.person_measures(runs, flat)), c.transcript


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-column member summary, zero-filled."""
    return customer_summary_of(spark, folder)[0]


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-column member feature table, computed without writing anything."""
    return U.customer_features(customer_summary(spark, folder))


def average_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: average order size and average reward per attributed completion."""
    return customer_features(spark, folder).select("person", *U.AVERAGES)


def engagement_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: response and conversion rates in percent, overall and per offer type."""
    return customer_features(spark, folder).select("person", *U.RATES)


def write_customer_features_text(features: DataFrame, path: str) -> None:
    write_delimited(features, path)


def read_customer_features_text(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schemas.CUSTOMER_FEATURES)


def build_customer_features(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Raw inputs to the member feature table, saved with the offer instance table.

    Writes ``instances`` and ``customers`` as ;-separated text with a header
    beneath ``out_dir`` and returns the feature table read back from its file.
    """
    base = out_dir or new_run_dir(spark, "customer_features")
    c, runs, flat = _runs_and_events(spark, folder)
    write_offer_instances_text(A.expand_instances(runs), f"{base}/instances")
    features = U.customer_features(U.customer_summary(c.profiles, U.person_measures(runs, flat)))
    write_customer_features_text(features, f"{base}/customers")
    return read_customer_features_text(spark, f"{base}/customers")


def customer_table_round_trip(spark: SparkSession, folder: str,
                              out_dir: str | None = None) -> DataFrame:
    """Save member features as ;-separated text and read them back typed."""
    path = out_dir or new_run_dir(spark, "customer_table")
    write_customer_features_text(customer_features(spark, folder), path)
    return read_customer_features_text(spark, path)


def revenue_and_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Member revenue and transactions, actual (paid) and true (attributed) reward cost."""
    summary, transcript = customer_summary_of(spark, folder)
    return E.revenue_and_cost(summary, transcript)


def unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per acquisition, average order size and revenue per order on both cost bases."""
    return E.unit_economics(revenue_and_cost(spark, folder))


def campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Return on investment in percent on actual and true reward cost."""
    return E.roi(revenue_and_cost(spark, folder))


def campaign_economics_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row of campaign economics: totals, unit economics and ROI."""
    return E.economics_report(revenue_and_cost(spark, folder))


def customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Nested member counts through received, viewed and completed."""
    return E.customer_reach(customer_summary(spark, folder))


def reach_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of all members with an on-time view and with an attributed completion."""
    return E.reach_rates(customer_summary(spark, folder))


def funnel_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event counts beside the corrected member funnel."""
    summary, transcript = customer_summary_of(spark, folder)
    return E.funnel_correction(summary, transcript)
