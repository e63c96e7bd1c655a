"""Reference SQL for the data-quality checks."""

from leadline.plans.sql.core import ALL_CORE, with_ctes

ACCEPTED = "('active', 'cancelled', 'pending')"

CHECK_ACCEPTED_STATUS = with_ctes(*ALL_CORE, select=f"""
SELECT conversion_id, status_raw, status FROM dedup WHERE status IS NULL OR status NOT IN {ACCEPTED}""")

CHECK_PARSED_VALUES = with_ctes(*ALL_CORE, select="""
SELECT 'leads' AS table_name, 'created_at' AS column_name, lead_id AS record_id, created_at_raw AS raw_value
FROM stg_leads WHERE created_at_raw IS NOT NULL AND created_date IS NULL
UNION ALL
SELECT 'conversions', 'signed_date', conversion_id, signed_date_raw FROM stg_conversions
WHERE signed_date_raw IS NOT NULL AND signed_date IS NULL
UNION ALL
SELECT 'conversions', 'premium', conversion_id, premium_raw FROM stg_conversions
WHERE premium_raw IS NOT NULL AND premium IS NULL""")

CHECK_REQUIRED_IDS = """
SELECT 'leads' AS table_name, 'lead_id' AS column_name, count(*) FILTER (WHERE lead_id IS NULL) AS null_rows,
       count(*) AS total_rows FROM leads
UNION ALL
SELECT 'conversions', 'conversion_id', count(*) FILTER (WHERE conversion_id IS NULL), count(*) FROM conversions"""


def _grain(name, table, keys, ignore_null=False):
    where = " WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", ")) if ignore_null else ""
    return (f"SELECT '{name}' AS dataset, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT {keys} FROM {table}{where} GROUP BY {keys} HAVING count(*) > 1)) AS repeated_keys, "
            f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table}{where} GROUP BY {keys} HAVING count(*) > 1))"
            f"::BIGINT AS surplus_rows")


CHECK_GRAIN = with_ctes(*ALL_CORE, select="\nUNION ALL\n".join([
    _grain("canonical_leads", "canonical", "lead_id"),
    _grain("dedupe_conversions", "dedup", "conversion_id"),
    _grain("attribute_conversions", "attribution", "conversion_id"),
    _grain("lead_conversion_mart", "lead_mart", "lead_id"),
    _grain("monthly_conversion_kpi", "kpi_rated", "lead_month, vertical, source"),
    _grain("customer_mart", "customer", "customer_id", ignore_null=True),
]))

ALLOWED_PAIR = """((match_method = 'lead_id' AND match_quality = 'high' AND matched_lead_id IS NOT NULL AND days_to_conversion IS NOT NULL)
  OR (match_method = 'email_temporal' AND match_quality = 'medium' AND matched_lead_id IS NOT NULL AND days_to_conversion IS NOT NULL)
  OR (match_method = 'unmatched' AND match_quality = 'none' AND matched_lead_id IS NULL AND days_to_conversion IS NULL))"""

CHECK_MATCH_PAIRS = with_ctes(*ALL_CORE, select=f"""
SELECT conversion_id, match_method, match_quality, matched_lead_id FROM attribution
WHERE NOT coalesce({ALLOWED_PAIR}, false)""")


def _range(name, table, col, rate=False):
    bad = f"{col} IS NULL OR {col} < 0" + (f" OR {col} > 1" if rate else "")
    return f"SELECT '{name}' AS dataset, '{col}' AS column_name, count(*) FILTER (WHERE {bad}) AS bad_rows FROM {table}"


CHECK_MART_RANGES = with_ctes(*ALL_CORE, select="\nUNION ALL\n".join(
    [_range("lead_conversion_mart", "lead_mart", c) for c in ("conversion_count", "active_contract_count",
                                                             "pending_contract_count")]
    + [_range("monthly_conversion_kpi", "kpi_rated", c) for c in ("lead_count", "converted_lead_count",
                                                                  "conversion_count")]
    + [_range("monthly_conversion_kpi", "kpi_rated", "conversion_rate", rate=True)]
    + [_range("customer_mart", "customer", c) for c in ("lead_count", "conversion_count", "active_contract_count",
                                                        "pending_contract_count")]))

FLAG_NEGATIVE_PREMIUMS = with_ctes(*ALL_CORE, select="""
SELECT conversion_id, premium_raw, premium, status, coalesce(premium < 0, false) AS is_negative_premium FROM dedup""")

CHECK_ATTRIBUTION_LAWS = with_ctes(*ALL_CORE, select="""
SELECT conversion_id, violation FROM (
  SELECT a.conversion_id,
         CASE WHEN l.lead_id IS NULL THEN 'unknown_lead' END AS v1,
         CASE WHEN l.lead_id IS NOT NULL AND NOT coalesce(a.email_normalized = l.email_normalized, false) THEN 'email_mismatch' END AS v2,
         CASE WHEN l.lead_id IS NOT NULL AND NOT coalesce(l.created_date <= a.signed_date, false) THEN 'future_lead' END AS v3,
         CASE WHEN l.lead_id IS NOT NULL AND a.days_to_conversion IS DISTINCT FROM CAST(a.signed_date - l.created_date AS BIGINT)
              THEN 'lag_mismatch' END AS v4
  FROM attribution a LEFT JOIN canonical l ON a.matched_lead_id = l.lead_id
  WHERE a.matched_lead_id IS NOT NULL) UNPIVOT (violation FOR kind IN (v1, v2, v3, v4))""")


def _cnt(name, severity, source):
    return f"SELECT '{name}' AS check_name, '{severity}' AS severity, (SELECT count(*) FROM {source}) AS violations"


QUALITY_REPORT = with_ctes(*ALL_CORE, select="SELECT *, violations = 0 AS passed FROM (" + "\nUNION ALL\n".join([
    _cnt("status_accepted", "warning", f"dedup WHERE status IS NULL OR status NOT IN {ACCEPTED}"),
    _cnt("created_date_parsed", "warning", "stg_leads WHERE created_at_raw IS NOT NULL AND created_date IS NULL"),
    _cnt("signed_date_parsed", "warning", "dedup WHERE signed_date_raw IS NOT NULL AND signed_date IS NULL"),
    _cnt("premium_parsed", "warning", "dedup WHERE premium_raw IS NOT NULL AND premium IS NULL"),
    _cnt("lead_id_present", "warning", "stg_leads WHERE lead_id IS NULL"),
    _cnt("conversion_id_present", "warning", "stg_conversions WHERE conversion_id IS NULL"),
    _cnt("negative_premium", "warning", "dedup WHERE premium < 0"),
    _cnt("conversion_id_unique", "critical", "(SELECT conversion_id FROM dedup GROUP BY conversion_id HAVING count(*) > 1)"),
    _cnt("lead_id_unique", "critical", "(SELECT lead_id FROM canonical GROUP BY lead_id HAVING count(*) > 1)"),
    _cnt("attribution_grain", "critical",
         "(SELECT conversion_id FROM attribution GROUP BY conversion_id HAVING count(*) > 1)"),
    _cnt("match_pairs", "critical", f"attribution WHERE NOT coalesce({ALLOWED_PAIR}, false)"),
    _cnt("kpi_grain", "critical", "(SELECT 1 FROM kpi_rated GROUP BY lead_month, vertical, source HAVING count(*) > 1)"),
    _cnt("customer_grain", "critical",
         "(SELECT 1 FROM customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)"),
    _cnt("nonnegative_counts", "critical", """(
        SELECT 1 FROM lead_mart WHERE conversion_count < 0 OR active_contract_count < 0 OR pending_contract_count < 0
        UNION ALL SELECT 1 FROM kpi_rated WHERE lead_count < 0 OR converted_lead_count < 0 OR conversion_count < 0
        UNION ALL SELECT 1 FROM customer WHERE lead_count < 0 OR conversion_count < 0 OR active_contract_count < 0
                                           OR pending_contract_count < 0)"""),
    _cnt("rate_range", "critical", "kpi_rated WHERE conversion_rate IS NULL OR conversion_rate < 0 OR conversion_rate > 1"),
]) + ")")

QUERIES = {
    "check_accepted_status": CHECK_ACCEPTED_STATUS,
    "check_parsed_values": CHECK_PARSED_VALUES,
    "check_required_ids": CHECK_REQUIRED_IDS,
    "check_grain": CHECK_GRAIN,
    "check_match_pairs": CHECK_MATCH_PAIRS,
    "check_mart_ranges": CHECK_MART_RANGES,
    "flag_negative_premiums": FLAG_NEGATIVE_PREMIUMS,
    "check_attribution_laws": CHECK_ATTRIBUTION_LAWS,
    "quality_report": QUALITY_REPORT,
}
