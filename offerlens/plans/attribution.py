"""Attribution jobs: offer instances and the campaign reports built on them.

Each job reads the campaign tables from a folder of Parquet files and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over tables named ``portfolio``, ``member_profiles`` and ``transcript``,
so that the distributed plans can be checked against a simple
row-numbering formulation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import attribution as A
from offerlens.operators import campaign as C
from offerlens.operators import offer_spend
from offerlens.operators.cleaning import flatten_events
from offerlens.session import new_run_dir
from offerlens.sources import schemas
from offerlens.sources.tables import read_campaign, read_portfolio, read_transcript, \
    read_delimited, write_delimited

# Shared CTEs: the flattened log and the offer instance table, one row per
# (person, offer_id, occurrence), by numbering each event kind per person and offer.
OFFER_INSTANCES_CTES = """
flat AS (
  SELECT person, event, time,
         coalesce(value."offer id", value.offer_id) AS offer_id,
         value.amount AS amount, value.reward AS rewarded
  FROM transcript
),
numbered AS (
  SELECT person, offer_id, event,
         CASE WHEN time = 0 THEN 0.5 ELSE CAST(time AS DOUBLE) END AS hour,
         row_number() OVER (PARTITION BY person, offer_id, event ORDER BY time) - 1 AS occurrence
  FROM flat
  WHERE event IN ('offer received', 'offer viewed', 'offer completed') AND offer_id IS NOT NULL
),
stages AS (
  SELECT person, offer_id, occurrence,
         max(CASE WHEN event = 'offer received' THEN hour END) AS r,
         max(CASE WHEN event = 'offer viewed' THEN hour END) AS v,
         max(CASE WHEN event = 'offer completed' THEN hour END) AS c
  FROM numbered GROUP BY person, offer_id, occurrence
),
instances AS (
  SELECT s.person, s.offer_id, CAST(s.occurrence AS INTEGER) AS occurrence,
         s.r AS offer_received_time, s.v AS offer_viewed_time, s.c AS offer_completed_time,
         p.offer_type, p.difficulty, p.reward, p.duration, p.channels,
         coalesce(s.r, 0) + 24 * p.duration AS offer_end_time,
         CASE WHEN s.v IS NOT NULL THEN 1 ELSE 0 END AS viewed_binary,
         CASE WHEN s.v < coalesce(s.r, 0) + 24 * p.duration THEN 1 ELSE 0 END AS viewed_on_time,
         CASE WHEN s.c IS NOT NULL THEN 1 ELSE 0 END AS completed_binary,
         CASE WHEN s.c < coalesce(s.r, 0) + 24 * p.duration THEN 1 ELSE 0 END AS completed_on_time,
         CASE WHEN s.v < s.c AND s.c < coalesce(s.r, 0) + 24 * p.duration
              THEN 1 ELSE 0 END AS completed_after_viewing
  FROM stages s LEFT JOIN portfolio p ON s.offer_id = p.id
)
"""

BUILD_OFFER_INSTANCES_SQL = "WITH " + OFFER_INSTANCES_CTES + "SELECT * FROM instances"

EVENT_OCCURRENCES_SQL = "WITH " + OFFER_INSTANCES_CTES + """
SELECT person, offer_id, event,
       CAST(row_number() OVER (PARTITION BY person, offer_id, event ORDER BY time) - 1 AS INTEGER)
         AS occurrence,
       time
FROM flat
WHERE event IN ('offer received', 'offer viewed', 'offer completed') AND offer_id IS NOT NULL
"""

FUNNEL_BY_TYPE_SQL = "WITH " + OFFER_INSTANCES_CTES + """
SELECT offer_type, CAST(count(*) AS BIGINT) AS received,
       CAST(sum(viewed_on_time) AS BIGINT) AS viewed,
       CAST(sum(completed_after_viewing) AS BIGINT) AS attributed
FROM instances WHERE offer_type IS NOT NULL GROUP BY offer_type
"""

FUNNEL_BY_OFFER_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
per_offer AS (
  SELECT offer_id, count(*) AS received, sum(viewed_on_time) AS viewed,
         sum(completed_after_viewing) AS attributed,
         sum(CASE WHEN completed_binary = 1 AND completed_after_viewing = 0 THEN 1 ELSE 0 END)
           AS wasted
  FROM instances GROUP BY offer_id
)
SELECT p.id AS offer_id, p.offer_type,
       CAST(coalesce(received, 0) AS BIGINT) AS received,
       CAST(coalesce(viewed, 0) AS BIGINT) AS viewed,
       CAST(coalesce(attributed, 0) AS BIGINT) AS attributed,
       CAST(coalesce(wasted, 0) AS BIGINT) AS wasted,
       CASE WHEN coalesce(received, 0) = 0 THEN 0.0
            ELSE round_even(100.0 * viewed / received * 100, 0) / 100 END AS response_rate,
       CASE WHEN coalesce(viewed, 0) = 0 THEN 0.0
            ELSE round_even(100.0 * attributed / viewed * 100, 0) / 100 END AS conversion_rate,
       CAST(p.reward * coalesce(attributed, 0) AS DOUBLE) AS attributed_reward
FROM portfolio p LEFT JOIN per_offer o ON o.offer_id = p.id
"""

OFFER_RESPONSE_BY_CHANNEL_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
channels AS (
  SELECT DISTINCT id AS offer_id, channel
  FROM (SELECT id, unnest(channels) AS channel FROM portfolio) WHERE channel IS NOT NULL
), counts AS (
  SELECT channel, count(i.offer_id) AS received, coalesce(sum(viewed_on_time), 0) AS viewed,
         coalesce(sum(completed_after_viewing), 0) AS attributed
  FROM channels c LEFT JOIN instances i ON i.offer_id = c.offer_id GROUP BY channel
)
SELECT channel, CAST(received AS BIGINT) AS received, CAST(viewed AS BIGINT) AS viewed,
       CAST(attributed AS BIGINT) AS attributed,
       CASE WHEN received = 0 THEN 0.0 ELSE CAST(100.0 * viewed / received AS DOUBLE) END
         AS response_rate,
       CASE WHEN viewed = 0 THEN 0.0 ELSE CAST(100.0 * attributed / viewed AS DOUBLE) END
         AS conversion_rate
FROM counts
"""

REWARDS_BY_TYPE_SQL = "WITH " + OFFER_INSTANCES_CTES + """
SELECT offer_type, CAST(sum(reward) AS DOUBLE) AS total_reward
FROM instances WHERE completed_after_viewing = 1 AND offer_type IS NOT NULL
GROUP BY offer_type
"""

ORPHAN_INSTANCES_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
per_type AS (
  SELECT offer_type, count(*) AS instances,
         count(*) FILTER (WHERE offer_received_time IS NULL) AS orphans,
         count(*) FILTER (WHERE offer_received_time IS NULL AND offer_viewed_time IS NOT NULL)
           AS orphan_views,
         count(*) FILTER (WHERE offer_received_time IS NULL AND offer_completed_time IS NOT NULL)
           AS orphan_completions
  FROM instances GROUP BY offer_type
),
both_rows AS (
  SELECT * FROM per_type
  UNION ALL
  SELECT 'all', sum(instances), sum(orphans), sum(orphan_views), sum(orphan_completions)
  FROM per_type
)
SELECT offer_type, CAST(instances AS BIGINT) AS instances, CAST(orphans AS BIGINT) AS orphans,
       CAST(orphan_views AS BIGINT) AS orphan_views,
       CAST(orphan_completions AS BIGINT) AS orphan_completions,
       CASE WHEN instances = 0 THEN NULL ELSE orphans / instances END AS orphan_share
FROM both_rows
"""

ATTRIBUTION_AUDIT_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
per_type AS (
  SELECT offer_type, count(*) AS recorded, sum(completed_after_viewing) AS attributed
  FROM instances WHERE completed_binary = 1 GROUP BY offer_type
),
both_rows AS (
  SELECT * FROM per_type UNION ALL SELECT 'all', sum(recorded), sum(attributed) FROM per_type
)
SELECT offer_type, CAST(recorded AS BIGINT) AS recorded, CAST(attributed AS BIGINT) AS attributed,
       CAST(recorded - attributed AS BIGINT) AS misattributed,
       CASE WHEN recorded = 0 THEN NULL ELSE attributed / recorded END AS attributed_share
FROM both_rows
"""

REWARD_WASTE_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
paid AS (
  SELECT p.offer_type, CAST(coalesce(sum(CAST(f.rewarded AS DECIMAL(18,2))), 0) AS DOUBLE) AS paid
  FROM flat f LEFT JOIN portfolio p ON f.offer_id = p.id
  WHERE f.event = 'offer completed' GROUP BY p.offer_type
),
earned AS (
  SELECT offer_type, CAST(coalesce(sum(reward * completed_after_viewing), 0) AS DOUBLE) AS attributed
  FROM instances GROUP BY offer_type
),
per_type AS (
  SELECT paid.offer_type, paid.paid, coalesce(earned.attributed, 0.0) AS attributed
  FROM paid LEFT JOIN earned ON paid.offer_type IS NOT DISTINCT FROM earned.offer_type
),
both_rows AS (
  SELECT * FROM per_type UNION ALL SELECT 'all', sum(paid), sum(attributed) FROM per_type
)
SELECT offer_type, paid, attributed, paid - attributed AS wasted,
       CASE WHEN paid = 0 THEN NULL ELSE (paid - attributed) / paid END AS wasted_share
FROM both_rows
"""

WASTED_REWARD_AUDIT_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
paid AS (
  SELECT p.offer_type, CAST(coalesce(sum(CAST(f.rewarded AS DECIMAL(18,2))), 0) AS DOUBLE) AS paid
  FROM flat f LEFT JOIN portfolio p ON f.offer_id = p.id
  WHERE f.event = 'offer completed' AND f.offer_id IS NOT NULL GROUP BY p.offer_type
),
per_type AS (
  SELECT i.offer_type, sum(completed_binary) AS recorded, sum(completed_after_viewing) AS attributed,
         CAST(coalesce(sum(reward * completed_after_viewing), 0) AS DOUBLE) AS attributed_reward,
         sum(CASE WHEN i.offer_type = 'informational' AND viewed_on_time = 0 THEN 1 ELSE 0 END)
           AS informational_unviewed
  FROM instances i GROUP BY i.offer_type
),
typed AS (
  SELECT t.*, coalesce(paid.paid, 0.0) AS paid_reward
  FROM per_type t LEFT JOIN paid ON t.offer_type IS NOT DISTINCT FROM paid.offer_type
),
both_rows AS (
  SELECT offer_type, recorded, attributed, attributed_reward, informational_unviewed, paid_reward
  FROM typed
  UNION ALL
  SELECT 'all', sum(recorded), sum(attributed), sum(attributed_reward),
         sum(informational_unviewed),
         (SELECT CAST(coalesce(sum(CAST(rewarded AS DECIMAL(18,2))), 0) AS DOUBLE)
          FROM flat WHERE event = 'offer completed')
  FROM typed
)
SELECT offer_type, CAST(recorded AS BIGINT) AS recorded, CAST(attributed AS BIGINT) AS attributed,
       CAST(recorded - attributed AS BIGINT) AS wasted, paid_reward, attributed_reward,
       paid_reward - attributed_reward AS wasted_reward,
       CAST(informational_unviewed AS BIGINT) AS informational_unviewed
FROM both_rows
"""

SPEND_UNDER_OFFERS_SQL = "WITH " + OFFER_INSTANCES_CTES + """,
spent AS (
  SELECT row_number() OVER () AS id, person, CASE WHEN time = 0 THEN 0.5 ELSE time END AS hour,
         CAST(amount AS DECIMAL(18,2)) AS amount
  FROM flat WHERE event = 'transaction'
),
placed AS (
  SELECT DISTINCT s.id, s.person, s.amount, i.offer_type
  FROM spent s JOIN instances i ON s.person = i.person AND i.viewed_on_time = 1
       AND i.offer_viewed_time <= s.hour AND s.hour < i.offer_end_time
  UNION ALL
  SELECT id, person, amount, 'all' FROM spent
),
labelled AS (
  SELECT * FROM placed
  UNION ALL
  SELECT id, person, amount, 'none' FROM spent WHERE id NOT IN (SELECT id FROM placed WHERE offer_type <> 'all')
),
labels AS (
  SELECT DISTINCT offer_type FROM instances WHERE offer_type IS NOT NULL
  UNION ALL SELECT 'none' UNION ALL SELECT 'all'
)
SELECT offer_type, count(id) AS transactions, count(DISTINCT person) AS people,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue,
       CASE WHEN count(id) = 0 THEN 0.0 ELSE CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(id) END
         AS avg_order_size
FROM labels LEFT JOIN labelled USING (offer_type) GROUP BY offer_type
"""

REPEAT_SENDS_SQL = """
WITH sends AS (
  SELECT person, coalesce(value."offer id", value.offer_id) AS offer_id, count(*) AS n
  FROM transcript
  WHERE event = 'offer received' AND coalesce(value."offer id", value.offer_id) IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_sends,
       CAST(coalesce(sum(n) FILTER (WHERE n = 1), 0) AS BIGINT) AS single_sends,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS repeated_sends,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_pairs
FROM sends
"""


def attributed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed instance runs of the campaign stored in ``folder``."""
    return A.attributed_runs(read_transcript(spark, folder), read_portfolio(spark, folder))


def offer_instances(spark: SparkSession, folder: str) -> DataFrame:
    """The offer instance table, one row per (person, offer_id, occurrence)."""
    return A.expand_instances(attributed_runs(spark, folder))


def write_offer_instances(instances: DataFrame, path: str) -> None:
    """Persist the instance table as Parquet."""
    instances.write.mode("errorifexists").parquet(path)


def write_offer_instances_text(instances: DataFrame, path: str) -> None:
    """Persist the instance table as ;-separated text, channels as JSON text."""
    write_delimited(instances, path)


def read_offer_instances_text(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schemas.OFFER_INSTANCES)


def build_offer_instances(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Pair sends, views and completions into offer instances and write the table.

    The table is written to ``out_path`` (a new folder beneath the shared work
    folder by default) and read back, so later steps start from the stored copy.
    """
    path = out_path or new_run_dir(spark, "offer_instances")
    write_offer_instances(offer_instances(spark, folder), path)
    return spark.read.schema(schemas.OFFER_INSTANCES).parquet(path)


def event_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer event numbered among the same person's events of that kind and offer."""
    return A.event_occurrences(flatten_events(read_transcript(spark, folder)))


def funnel_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer type: offers sent, viewed before expiry, completed because they were viewed."""
    return C.funnel_by_type(attributed_runs(spark, folder))


def funnel_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog offer: funnel counts, response and conversion rate, attributed reward."""
    return C.funnel_by_offer(attributed_runs(spark, folder), read_portfolio(spark, folder))


def offer_response_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compare delivery channels: offers sent, viewed on time and completed because of it."""
    return C.response_by_channel(attributed_runs(spark, folder), read_portfolio(spark, folder))


def rewards_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog reward earned on attributed completions, per offer type."""
    return C.rewards_by_type(attributed_runs(spark, folder))


def orphan_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Instances whose view or completion has no matching send, per offer type and overall."""
    return C.orphan_instances(attributed_runs(spark, folder))


def attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded completions against attributed and misattributed ones."""
    return C.attribution_audit(attributed_runs(spark, folder))


def reward_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Reward money paid, split into attributed and wasted money, per offer type and overall."""
    c = read_campaign(spark, folder)
    runs = A.attributed_runs(c.transcript, c.portfolio)
    return C.reward_waste(runs, c.transcript, c.portfolio)


def wasted_reward_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Completions and reward money reconciled into attributed and wasted parts."""
    c = read_campaign(spark, folder)
    runs = A.attributed_runs(c.transcript, c.portfolio)
    return C.wasted_reward_audit(runs, c.transcript, c.portfolio)


def spend_under_offers(spark: SparkSession, folder: str) -> DataFrame:
    """What people spend while an offer they have seen is valid, per type, against spend under none."""
    c = read_campaign(spark, folder)
    return offer_spend.spend_under_offers(A.attributed_runs(c.transcript, c.portfolio), c.transcript, c.portfolio)


def repeat_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Offer sends split by whether the person received that offer once or repeatedly."""
    return C.repeat_sends(read_transcript(spark, folder))


def offer_instance_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The compact instance table: runs of identical instances with their count and flags.

    Each row stands for ``instances`` consecutive occurrences of one (person,
    offer) that share stage times, expiry and flags; expanding every row gives
    the offer instance table. Its size is bounded by distinct event hours per
    pair, not by the number of events.
    """
    return attributed_runs(spark, folder)
