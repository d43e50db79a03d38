"""Profiling jobs over the raw tables and the member feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import customers as U
from offerlens.operators import profiling as Q
from offerlens.operators.attribution import attributed_runs
from offerlens.operators.cleaning import flatten_events
from offerlens.plans.customers import CUSTOMER_FEATURES_CTES, customer_features, \
    customer_summary
from offerlens.plans.attribution import OFFER_INSTANCES_CTES
from offerlens.sources.tables import read_late_lines, read_portfolio, read_profiles, \
    read_transcript

DUPLICATE_KEYS_SQL = """
WITH p AS (SELECT id, count(*) AS n FROM portfolio GROUP BY id),
m AS (SELECT id, count(*) AS n FROM member_profiles GROUP BY id),
t AS (SELECT person, event, time, value, count(*) AS n FROM transcript
      GROUP BY person, event, time, value),
l AS (SELECT file_name, line_no, count(*) AS n FROM transcript_late GROUP BY file_name, line_no),
s AS (
  SELECT 'portfolio' AS table_name, n FROM p UNION ALL
  SELECT 'member_profiles', n FROM m UNION ALL
  SELECT 'transcript', n FROM t UNION ALL
  SELECT 'transcript_late', n FROM l
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM s GROUP BY table_name
"""

MISSINGNESS_SQL = """
WITH m AS (
  SELECT gender IS NULL AS g, (age IS NULL OR age = 118) AS a, became_member_on IS NULL AS b,
         income IS NULL AS i
  FROM member_profiles
),
s AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE g) AS mg, count(*) FILTER (WHERE a) AS ma,
         count(*) FILTER (WHERE b) AS mb, count(*) FILTER (WHERE i) AS mi,
         count(*) FILTER (WHERE g AND a AND i) AS mall
  FROM m
)
SELECT 'gender' AS column_name, CAST(mg AS BIGINT) AS missing, mg / rows AS missing_share,
       CAST(mall AS BIGINT) AS missing_with_all FROM s
UNION ALL SELECT 'age', ma, ma / rows, mall FROM s
UNION ALL SELECT 'became_member_on', mb, mb / rows, mall FROM s
UNION ALL SELECT 'income', mi, mi / rows, mall FROM s
"""

VALUE_RANGES_SQL = """
SELECT (SELECT min(time) FROM transcript) AS first_hour,
       (SELECT max(time) FROM transcript) AS last_hour,
       ((SELECT max(time) FROM transcript) - (SELECT min(time) FROM transcript)) / 24.0
         AS campaign_days,
       (SELECT min(CAST(try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') AS DATE))
        FROM member_profiles WHERE length(CAST(became_member_on AS VARCHAR)) = 8) AS first_join,
       (SELECT max(CAST(try_strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d') AS DATE))
        FROM member_profiles WHERE length(CAST(became_member_on AS VARCHAR)) = 8) AS last_join
"""

VALUE_COUNTS_SQL = "WITH " + OFFER_INSTANCES_CTES + """
SELECT 'event' AS field, event AS value, CAST(count(*) AS BIGINT) AS count
FROM transcript WHERE event IS NOT NULL GROUP BY event
UNION ALL
SELECT 'gender', gender, count(*) FROM member_profiles WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'offer_type', offer_type, count(*) FROM instances WHERE offer_type IS NOT NULL
GROUP BY offer_type
"""


def _describe_sql(columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM features")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_CUSTOMERS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + "\n" + _describe_sql(U.NUMERIC_FEATURES)


def _correlation_sql(columns: list[str]) -> str:
    names = sorted(columns)
    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            y, x = f"CAST({b} AS DOUBLE)", f"CAST({a} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CAST(regr_count({y}, {x}) AS BIGINT) AS n, "
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                f"AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / "
                f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS correlation FROM features")
    return "\nUNION ALL\n".join(parts)


FEATURE_CORRELATIONS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + "\n" + \
    _correlation_sql(U.NUMERIC_FEATURES)

HISTOGRAM_COLUMNS = ["became_member_on_days", "age", "income", "offers_rr", "bogo_rr",
                     "discount_rr", "informational_rr", "offers_cvr", "bogo_cvr", "discount_cvr"]


def _histogram_sql() -> str:
    cols = ", ".join(
        [f"CAST(CAST(s.became_member_on AS DATE) - DATE '1970-01-01' AS DOUBLE) "
         f"AS became_member_on_days"]
        + [f"CAST(f.{c} AS DOUBLE) AS {c}" for c in HISTOGRAM_COLUMNS[1:]])
    unions = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM wide WHERE {c} IS NOT NULL"
        for c in HISTOGRAM_COLUMNS)
    return f""",
wide AS (SELECT {cols} FROM features f JOIN summary s ON s.person = f.person),
long AS ({unions}),
bounds AS (SELECT column_name, min(value) AS lo, (max(value) - min(value)) / 10.0 AS w
           FROM long GROUP BY column_name),
binned AS (
  SELECT l.column_name,
         CASE WHEN b.w > 0 THEN least(greatest(floor((l.value - b.lo) / b.w), 0), 9) ELSE 0 END
           AS bin
  FROM long l JOIN bounds b USING (column_name)
),
counted AS (SELECT column_name, CAST(bin AS INTEGER) AS bin, count(*) AS n
            FROM binned GROUP BY 1, 2),
grid AS (SELECT column_name, lo, w, CAST(g.bin AS INTEGER) AS bin
         FROM bounds, range(10) AS g(bin))
SELECT g.column_name, g.bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counted c USING (column_name, bin)
"""


FEATURE_HISTOGRAMS_SQL = "WITH " + CUSTOMER_FEATURES_CTES + _histogram_sql()


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys occurring more than once in each table's natural key."""
    t = read_transcript(spark, folder)
    parts = [
        Q.duplicate_keys(read_portfolio(spark, folder), ["id"], "portfolio"),
        Q.duplicate_keys(read_profiles(spark, folder), ["id"], "member_profiles"),
        Q.duplicate_keys(t, ["person", "event", "time", "value"], "transcript"),
        Q.duplicate_keys(read_late_lines(spark, folder), ["file_name", "line_no"],
                         "transcript_late"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Types, row counts and non-null counts of every input column and payload field."""
    payload = [("value", f) for f in ("offer id", "offer_id", "amount", "reward")]
    parts = [
        Q.table_profile(read_portfolio(spark, folder), "portfolio"),
        Q.table_profile(read_profiles(spark, folder), "member_profiles"),
        Q.table_profile(read_transcript(spark, folder), "transcript", payload),
        Q.table_profile(read_late_lines(spark, folder), "transcript_late"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing counts and shares of profile columns; whether demographics go missing together."""
    return Q.missingness(read_profiles(spark, folder))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign length and the range of membership dates."""
    return Q.value_ranges(read_transcript(spark, folder), read_profiles(spark, folder))


def describe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles of every numeric member feature."""
    return Q.describe(customer_features(spark, folder), U.NUMERIC_FEATURES)


def approx_describe_customers(spark: SparkSession, folder: str,
                              accuracy: int = 10000) -> DataFrame:
    """Summary statistics with approximate quartiles, for very large member tables."""
    return Q.describe(customer_features(spark, folder), U.NUMERIC_FEATURES,
                      approx_accuracy=accuracy)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of event kinds, member genders and instance offer types."""
    runs = attributed_runs(read_transcript(spark, folder), read_portfolio(spark, folder))
    out = (Q.value_counts(read_transcript(spark, folder), "event", "event")
           .unionByName(Q.value_counts(read_profiles(spark, folder), "gender", "gender"))
           .unionByName(Q.value_counts(runs, "offer_type", "offer_type", weight="instances")))
    return out.orderBy("field", F.col("count").desc(), "value")


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins over join date, age, income and the seven engagement rates."""
    summary = customer_summary(spark, folder)
    wide = summary.select(
        F.datediff(F.col("became_member_on"), F.lit("1970-01-01").cast("date"))
        .alias("became_member_on_days"), "age", "income", *U.rate_columns())
    return Q.histogram(wide, HISTOGRAM_COLUMNS)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of numeric member features."""
    return Q.correlation_matrix(customer_features(spark, folder), U.NUMERIC_FEATURES)


def approx_distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per event kind and overall."""
    return Q.approx_distinct_people(flatten_events(read_transcript(spark, folder)))


def _table_profile_sql() -> str:
    from offerlens.sources.tables import TABLE_SCHEMAS
    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, "
                         f"CAST(count(*) AS BIGINT) AS rows, "
                         f"CAST(count(\"{f.name}\") AS BIGINT) AS non_null FROM {table}")
        if table == "transcript":
            for sub in schema["value"].dataType.fields:
                parts.append(f"SELECT 'transcript', 'value.{sub.name}', "
                             f"'{sub.dataType.simpleString()}', count(*), "
                             f"count(value.\"{sub.name}\") FROM transcript")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _table_profile_sql()
