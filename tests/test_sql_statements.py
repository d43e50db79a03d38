"""Every job with a SQL statement against that statement, run in DuckDB over the same files."""

import importlib

import pytest

from spark_helpers import assert_same_rows, duck_for, scale_dir

MODULES = ["attribution", "customers", "profiling", "segments"]

# Jobs checked on the small copy of the tables with nulls, repeated rows and keys.
ODD_CHECKED = {"build_offer_instances", "funnel_by_type", "reward_waste", "wasted_reward_audit",
               "orphan_instances", "event_occurrences", "build_customer_features",
               "campaign_economics_report", "people_reconciliation", "value_counts",
               "duplicate_keys", "table_profile", "segment_box_stats", "impute_demographics",
               "spend_under_offers"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"offerlens.plans.{m}")
        for const in dir(mod):
            if const.endswith("_SQL"):
                name = const[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_sql_sf001(spark, module, name):
    mod = importlib.import_module(f"offerlens.plans.{module}")
    folder = scale_dir("sf0.01")
    assert_same_rows(getattr(mod, name)(spark, folder), duck_for(folder),
                     getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [p for p in PAIRS if p[1] in ODD_CHECKED],
                         ids=[n for _, n in PAIRS if n in ODD_CHECKED])
def test_job_matches_sql_odd(spark, module, name):
    mod = importlib.import_module(f"offerlens.plans.{module}")
    folder = scale_dir("odd")
    assert_same_rows(getattr(mod, name)(spark, folder), duck_for(folder),
                     getattr(mod, name.upper() + "_SQL"))


def test_every_sql_statement_is_checked():
    assert len(PAIRS) >= 49
