"""Every critical check lists exactly the bad rows it is given. All rows are invented for the test."""

import datetime as dt

from leadline.plans.quality import (RowChecks, check_allowed_pairs, check_attribution_laws, check_grains, check_range,
                                    check_unique_conversion_ids)
from leadline.session import new_run_id, shared_path
from leadline.sources.sinks import persist_table

D = dt.date


def test_repeated_contract_ids(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,), (None,), (None,)], "conversion_id long")
    assert sorted(map(tuple, check_unique_conversion_ids(rows).collect()), key=str) == [(2, 2), (3, 3), (None, 2)]


def test_repeated_grain(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (2,), (4,)], "lead_id long")
    assert [tuple(r) for r in check_grains({"canonical_leads": rows}).collect()] == [("canonical_leads", 5, 1, 2)]


def test_inconsistent_matches(spark):
    rows = spark.createDataFrame([
        (1, "lead_id", "high", 7, 3), (2, "lead_id", "medium", 7, 3), (3, "unmatched", "none", None, None),
        (4, "unmatched", "none", 7, 3), (5, "email_temporal", "medium", None, None), (6, None, None, None, None),
    ], "conversion_id long, match_method string, match_quality string, matched_lead_id long, days_to_conversion long")
    assert {r.conversion_id for r in check_allowed_pairs(rows).collect()} == {2, 4, 5, 6}


def test_values_out_of_range(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1.0), (2, -1, 1, 0.5), (None, 1, 1, 1.5), (3, 1, -4, None)],
                                 "lead_count long, converted_lead_count long, conversion_count long, conversion_rate double")
    found = {r.column_name: r.bad_rows for r in check_range({"monthly_conversion_kpi": rows}).collect()}
    assert found == {"lead_count": 1, "converted_lead_count": 1, "conversion_count": 1, "conversion_rate": 2}


def test_broken_attribution_laws(spark):
    leads = spark.createDataFrame([(1, "a@example.com", D(2024, 1, 1)), (2, "b@example.com", D(2024, 6, 1))],
                                  "lead_id long, email_normalized string, created_date date")
    rows = spark.createDataFrame([
        (10, 1, "a@example.com", D(2024, 1, 5), 1, "lead_id", 4),      # right
        (11, 2, "b@example.com", D(2024, 1, 5), 2, "lead_id", -148),   # signed before the lead came
        (12, 1, "x@example.com", D(2024, 1, 5), 1, "lead_id", 4),      # another customer's lead
        (13, 9, "a@example.com", D(2024, 1, 5), 9, "lead_id", 4),      # no such lead
    ], "conversion_id long, lead_id long, email_normalized string, signed_date date, matched_lead_id long, "
       "match_method string, days_to_conversion long")
    assert {r.conversion_id for r in check_attribution_laws(rows, leads).collect()} == {11, 12, 13}


def test_rows_are_counted_as_they_are_written(spark):
    checks = RowChecks()

    def store(rows, schema, name):
        persist_table(checks.watch(spark.createDataFrame(rows, schema).repartition(3), name), shared_path(spark, "test-checks", new_run_id()))

    # Only method and quality count for match_pairs, not the lead or the lag.
    store([("lead_id", "high"), ("lead_id", "medium"), ("unmatched", "none"), ("none", "unmatched"), (None, None), ("email_temporal", "medium")],
          "match_method string, match_quality string", "attribute_conversions")
    store([(1, 0, -1, 0.5), (-1, -1, 0, 1.5), (1, 1, 1, None), (1, 1, 1, 1.0)],
          "lead_count long, converted_lead_count long, conversion_count long, conversion_rate double", "monthly_conversion_kpi")
    store([(0, 0, -1), (0, 0, 0)], "conversion_count long, active_contract_count long, pending_contract_count long", "lead_conversion_mart")
    assert sorted(checks.violations()) == [("match_pairs", "critical", 3), ("nonnegative_counts", "critical", 3), ("rate_range", "critical", 2)]
