"""Reference SQL for the reports, delivery monitors and point-in-time views."""

from leadline.plans.sql.core import ALL_CORE, STG_CONVERSIONS_CTE, norm, parse_date, rate, with_ctes

MONTH = "CAST(date_trunc('month', {c}) AS DATE)"

ATTRIBUTION_MIX_BY_MONTH = with_ctes(*ALL_CORE, select=f"""
SELECT signed_month, match_method, contracts, contracts / sum(contracts) OVER (PARTITION BY signed_month) AS share
FROM (SELECT {MONTH.format(c='signed_date')} AS signed_month, match_method, count(*) AS contracts
      FROM attribution GROUP BY ALL)""")

MATCHED_CTE = """matched AS (
  SELECT a.*, coalesce(l.vertical, 'unknown') AS lead_vertical, l.created_date AS lead_created
  FROM attribution a LEFT JOIN canonical l ON a.matched_lead_id = l.lead_id
  WHERE a.matched_lead_id IS NOT NULL AND a.status IN ('active', 'cancelled'))"""

CONVERSION_LAG_QUANTILES = with_ctes(*ALL_CORE, MATCHED_CTE, select="""
SELECT lead_vertical AS vertical, match_method, count(*) AS n, avg(days_to_conversion) AS mean_days,
       quantile_cont(days_to_conversion, 0.5) AS p50, quantile_cont(days_to_conversion, 0.9) AS p90,
       quantile_cont(days_to_conversion, 0.99) AS p99
FROM matched GROUP BY ALL""")

PREMIUM_BY_COHORT = with_ctes(*ALL_CORE, select=f"""
SELECT {MONTH.format(c='created_date')} AS lead_month, coalesce(vertical, 'unknown') AS vertical,
       count(*) AS lead_count, CAST(sum(active_contract_count) AS BIGINT) AS active_contracts,
       sum(total_active_premium) AS active_premium,
       CASE WHEN sum(active_contract_count) <> 0 THEN sum(total_active_premium) / sum(active_contract_count) END
         AS premium_per_active
FROM lead_mart GROUP BY ALL""")

TOP_SOURCES_BY_VERTICAL = with_ctes(*ALL_CORE, select="""
SELECT vertical, CAST(rk AS INTEGER) AS rank, source, lead_count, converted_lead_count, conversion_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY vertical ORDER BY conversion_rate DESC, lead_count DESC, source) AS rk
  FROM (SELECT coalesce(vertical, 'unknown') AS vertical, coalesce(source, 'unknown') AS source, count(*) AS lead_count,
               count(*) FILTER (WHERE has_conversion) AS converted_lead_count,
               count(*) FILTER (WHERE has_conversion) / count(*) AS conversion_rate
        FROM lead_mart GROUP BY ALL))
WHERE rk <= 3""")

LEAD_CONFLICT_SUMMARY = with_ctes(*ALL_CORE, select="\nUNION ALL\n".join(
    f"""SELECT '{a}' AS attribute, count(*) FILTER (WHERE {f}) AS conflicted_leads,
       count(*) FILTER (WHERE was_duplicated) AS duplicated_leads,
       CASE WHEN count(*) FILTER (WHERE was_duplicated) <> 0
            THEN count(*) FILTER (WHERE {f}) / count(*) FILTER (WHERE was_duplicated) END AS conflict_share
FROM canonical""" for a, f in [("email", "has_email_conflict"), ("vertical", "has_vertical_conflict"),
                               ("source", "has_source_conflict"), ("created_date", "has_created_date_conflict"),
                               ("region", "has_region_conflict"), ("any", "has_attribute_conflict")]))

FREQUENT_CUSTOMER_EMAILS = f"""
WITH l AS (SELECT {norm('email')} AS e, lead_id FROM leads),
per_email AS (SELECT e, count(*) AS lead_rows, count(DISTINCT lead_id) AS distinct_lead_ids FROM l
              WHERE e IS NOT NULL GROUP BY e),
c AS (SELECT {norm('email')} AS e, count(*) AS contract_rows FROM conversions GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lead_rows DESC, p.e) AS INTEGER) AS rank, p.e AS email_normalized, lead_rows,
       distinct_lead_ids, coalesce(contract_rows, 0) AS contract_rows,
       lead_rows / (SELECT count(*) FROM leads) AS lead_share
FROM per_email p LEFT JOIN c ON c.e = p.e
ORDER BY lead_rows DESC, p.e LIMIT 20"""

UNMATCHED_REASONS = with_ctes(*ALL_CORE, select="""
SELECT a.conversion_id,
       CASE WHEN a.conversion_id IS NULL THEN 'null_conversion_id'
            WHEN a.email_normalized IS NULL THEN 'no_email'
            WHEN a.signed_date IS NULL THEN 'no_signed_date'
            WHEN NOT EXISTS (SELECT 1 FROM canonical l WHERE l.email_normalized = a.email_normalized) THEN 'email_unknown'
            WHEN NOT EXISTS (SELECT 1 FROM canonical l WHERE l.email_normalized = a.email_normalized
                             AND l.created_date IS NOT NULL) THEN 'no_dated_lead'
            WHEN NOT EXISTS (SELECT 1 FROM canonical l WHERE l.email_normalized = a.email_normalized
                             AND l.created_date <= a.signed_date) THEN 'signed_before_lead'
            ELSE 'other' END AS reason
FROM attribution a WHERE a.match_method = 'unmatched'""")

STATUS_MIX_BY_MONTH = with_ctes(*ALL_CORE, select=f"""
SELECT {MONTH.format(c='signed_date')} AS signed_month, status, count(*) AS contracts, sum(premium) AS premium_total,
       count(*) FILTER (WHERE premium < 0) AS negative_premiums
FROM dedup GROUP BY ALL""")

KPI_ROLLUP = with_ctes(*ALL_CORE, select=f"""
SELECT level, lead_month, vertical, source, lead_count, converted_lead_count, conversion_count,
       {rate('converted_lead_count', 'lead_count')} AS conversion_rate FROM (
  SELECT 'cell' AS level, lead_month, vertical, source, lead_count, converted_lead_count, conversion_count FROM kpi
  UNION ALL
  SELECT 'vertical', lead_month, vertical, NULL, sum(lead_count)::BIGINT, sum(converted_lead_count)::BIGINT,
         sum(conversion_count)::BIGINT FROM kpi GROUP BY lead_month, vertical
  UNION ALL
  SELECT 'month', lead_month, NULL, NULL, sum(lead_count)::BIGINT, sum(converted_lead_count)::BIGINT,
         sum(conversion_count)::BIGINT FROM kpi GROUP BY lead_month
  UNION ALL
  SELECT 'total', NULL, NULL, NULL, sum(lead_count)::BIGINT, sum(converted_lead_count)::BIGINT,
         sum(conversion_count)::BIGINT FROM kpi)""")

TRAILING_CONVERSION_RATE = with_ctes(*ALL_CORE, """cells AS (
  SELECT coalesce(vertical, 'unknown') AS vertical, {m} AS lead_month, count(*) AS leads,
         count(*) FILTER (WHERE has_conversion) AS conv
  FROM lead_mart WHERE created_date IS NOT NULL GROUP BY ALL)""".format(m=MONTH.format(c='created_date')), select=f"""
SELECT c.vertical, c.lead_month, sum(p.leads)::BIGINT AS leads_3m, sum(p.conv)::BIGINT AS converted_3m,
       {rate('sum(p.conv)', 'sum(p.leads)')} AS rate_3m
FROM cells c JOIN cells p ON p.vertical = c.vertical AND p.lead_month <= c.lead_month
                          AND p.lead_month >= c.lead_month - INTERVAL 2 MONTH
GROUP BY c.vertical, c.lead_month""")

KPI_BY_REGION = with_ctes(*ALL_CORE, select=f"""
SELECT *, {rate('converted_lead_count', 'lead_count')} AS conversion_rate FROM (
  SELECT {MONTH.format(c='created_date')} AS lead_month, coalesce(region, 'unknown') AS region, count(*) AS lead_count,
         count(*) FILTER (WHERE has_conversion) AS converted_lead_count,
         CAST(sum(conversion_count) AS BIGINT) AS conversion_count
  FROM lead_mart GROUP BY ALL)""")

CONVERSION_COHORT_MATRIX = with_ctes(*ALL_CORE, MATCHED_CTE, select=f"""
SELECT m.lead_month, m.months_after, m.conversions, m.converting_leads, coalesce(c.cohort_leads, 0) AS cohort_leads
FROM (SELECT {MONTH.format(c='lead_created')} AS lead_month,
             CAST((year(signed_date) - year(lead_created)) * 12 + month(signed_date) - month(lead_created) AS INTEGER)
               AS months_after,
             count(*) AS conversions, count(DISTINCT matched_lead_id) AS converting_leads
      FROM matched GROUP BY ALL) m
LEFT JOIN (SELECT {MONTH.format(c='created_date')} AS lead_month, count(*) AS cohort_leads FROM canonical GROUP BY 1) c
  ON c.lead_month = m.lead_month""")


def _differs(c):
    return f"count(DISTINCT coalesce(CAST({c} AS VARCHAR), '\x01null')) > 1"


CONFLICTING_CONVERSION_DUPLICATES = with_ctes(STG_CONVERSIONS_CTE, select=f"""
SELECT conversion_id, count(*) AS rows,
       count(DISTINCT (lead_id, email_normalized, premium, signed_date, status)) AS versions,
       {_differs('lead_id')} AS differ_lead_id, {_differs('email_normalized')} AS differ_email,
       {_differs('premium')} AS differ_premium, {_differs('signed_date')} AS differ_signed_date,
       {_differs('status')} AS differ_status
FROM stg_conversions WHERE conversion_id IS NOT NULL GROUP BY conversion_id
HAVING count(DISTINCT (lead_id, email_normalized, premium, signed_date, status)) > 1""")

RECONCILE_DELIVERIES = """
WITH m AS (SELECT feed, file_name, count(*) AS deliveries,
                  CASE WHEN count(*) FILTER (WHERE declared_rows IS NULL) = 0 THEN sum(declared_rows) END AS declared_rows
           FROM feed_files GROUP BY ALL),
l AS (SELECT 'leads' AS feed, source_file AS file_name, count(*) AS landed_rows FROM leads GROUP BY ALL
      UNION ALL SELECT 'conversions', source_file, count(*) FROM conversions GROUP BY ALL),
j AS (SELECT coalesce(m.feed, l.feed) AS feed, coalesce(m.file_name, l.file_name) AS file_name,
             coalesce(m.deliveries, 0) AS deliveries, CAST(m.declared_rows AS BIGINT) AS declared_rows,
             coalesce(l.landed_rows, 0) AS landed_rows
      FROM m FULL OUTER JOIN l ON m.feed = l.feed AND m.file_name = l.file_name)
SELECT *, CASE WHEN deliveries = 0 THEN 'unannounced' WHEN landed_rows = 0 THEN 'missing'
               WHEN declared_rows IS NULL THEN 'unknown' WHEN landed_rows < declared_rows THEN 'short'
               WHEN landed_rows > declared_rows THEN 'excess' ELSE 'ok' END AS status
FROM j"""

RESENT_DELIVERIES = """
WITH r AS (SELECT feed, file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
                  max(delivered_at) AS last_delivered_at FROM feed_files GROUP BY ALL HAVING count(*) > 1),
l AS (SELECT 'leads' AS feed, source_file, count(*) AS landed_rows,
             count(DISTINCT (lead_id, email, vertical, source, created_at, region)) AS distinct_records
      FROM leads GROUP BY source_file
      UNION ALL
      SELECT 'conversions', source_file, count(*),
             count(DISTINCT (conversion_id, lead_id, email, premium, signed_date, status))
      FROM conversions GROUP BY source_file)
SELECT r.feed, r.file_name, r.deliveries, r.first_delivered_at, r.last_delivered_at,
       coalesce(l.landed_rows, 0) AS landed_rows, coalesce(l.distinct_records, 0) AS distinct_records
FROM r LEFT JOIN l ON l.feed = r.feed AND l.source_file = r.file_name"""

DELIVERY_VOLUME_BY_HOUR = """
SELECT feed, hour_start, count(*) AS rows, count(DISTINCT source_file) AS files FROM (
  SELECT 'leads' AS feed, date_trunc('hour', ingested_at) AS hour_start, source_file FROM leads
  UNION ALL SELECT 'conversions', date_trunc('hour', ingested_at), source_file FROM conversions)
GROUP BY ALL"""

LATE_ARRIVAL_MONITOR = f"""
SELECT feed, load_date, count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows,
       count(*) FILTER (WHERE business_date IS NULL) AS unparsed_rows, max(delay) AS max_delay_days FROM (
  SELECT feed, load_date, business_date, CAST(load_date - business_date AS BIGINT) AS delay FROM (
    SELECT 'leads' AS feed, CAST(ingested_at AS DATE) AS load_date, {parse_date('created_at')} AS business_date FROM leads
    UNION ALL
    SELECT 'conversions', CAST(ingested_at AS DATE), {parse_date('signed_date')} FROM conversions))
GROUP BY ALL"""

UNATTRIBUTED_PREMIUM_BY_MONTH = with_ctes(*ALL_CORE, select=f"""
SELECT {MONTH.format(c='signed_date')} AS signed_month, count(*) AS unmatched_contracts,
       count(*) FILTER (WHERE status = 'active') AS unmatched_active_contracts,
       sum(premium) FILTER (WHERE status = 'active') AS unmatched_active_premium
FROM attribution WHERE match_method = 'unmatched' GROUP BY ALL""")

ATTRIBUTION_WINDOW_SENSITIVITY = with_ctes(*ALL_CORE, select="""
SELECT b.max_days, count(a.conversion_id) FILTER (WHERE a.days_to_conversion <= b.max_days OR b.max_days IS NULL)
         AS fallback_matches,
       CASE WHEN count(a.conversion_id) > 0 THEN
         count(a.conversion_id) FILTER (WHERE a.days_to_conversion <= b.max_days OR b.max_days IS NULL)
         / count(a.conversion_id) END AS share
FROM (VALUES (7), (30), (90), (180), (365), (NULL)) b(max_days)
LEFT JOIN (SELECT * FROM attribution WHERE match_method = 'email_temporal') a ON true
GROUP BY b.max_days""")

QUERIES = {
    "attribution_window_sensitivity": ATTRIBUTION_WINDOW_SENSITIVITY,
    "unattributed_premium_by_month": UNATTRIBUTED_PREMIUM_BY_MONTH,
    "attribution_mix_by_month": ATTRIBUTION_MIX_BY_MONTH,
    "conversion_lag_quantiles": CONVERSION_LAG_QUANTILES,
    "premium_by_cohort": PREMIUM_BY_COHORT,
    "top_sources_by_vertical": TOP_SOURCES_BY_VERTICAL,
    "lead_conflict_summary": LEAD_CONFLICT_SUMMARY,
    "frequent_customer_emails": FREQUENT_CUSTOMER_EMAILS,
    "unmatched_reasons": UNMATCHED_REASONS,
    "status_mix_by_month": STATUS_MIX_BY_MONTH,
    "kpi_rollup": KPI_ROLLUP,
    "trailing_conversion_rate": TRAILING_CONVERSION_RATE,
    "kpi_by_region": KPI_BY_REGION,
    "conversion_cohort_matrix": CONVERSION_COHORT_MATRIX,
    "conflicting_conversion_duplicates": CONFLICTING_CONVERSION_DUPLICATES,
    "reconcile_deliveries": RECONCILE_DELIVERIES,
    "resent_deliveries": RESENT_DELIVERIES,
    "delivery_volume_by_hour": DELIVERY_VOLUME_BY_HOUR,
    "late_arrival_monitor": LATE_ARRIVAL_MONITOR,
}
