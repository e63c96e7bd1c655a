"""Reference SQL for the raw-input profiling datasets."""

from leadline.plans.sql.core import norm, parse_amount, parse_date

LEAD_COLS = "lead_id, email, vertical, source, created_at, region"
CONV_COLS = "conversion_id, lead_id, email, premium, signed_date, status"

PROFILE_SHAPE = """
SELECT 'leads' AS table_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count,
       'lead_id,email,vertical,source,created_at,region,source_file,ingested_at' AS column_names FROM leads
UNION ALL
SELECT 'conversions', count(*), CAST(8 AS INTEGER),
       'conversion_id,lead_id,email,premium,signed_date,status,source_file,ingested_at' FROM conversions"""


def _nulls(table, cols):
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
             f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM {table}" for c in cols]
    return "\nUNION ALL\n".join(parts)


PROFILE_NULLS = (_nulls("leads", LEAD_COLS.split(", ") + ["source_file", "ingested_at"]) + "\nUNION ALL\n"
                 + _nulls("conversions", CONV_COLS.split(", ") + ["source_file", "ingested_at"]))

DUPLICATE_ROW_COUNT = f"""
SELECT 'leads' AS table_name, (SELECT count(*) FROM leads) - (SELECT count(*) FROM (SELECT DISTINCT {LEAD_COLS} FROM leads)) AS surplus_rows,
       (SELECT count(*) FROM (SELECT {LEAD_COLS} FROM leads GROUP BY ALL HAVING count(*) > 1)) AS copied_records
UNION ALL
SELECT 'conversions', (SELECT count(*) FROM conversions) - (SELECT count(*) FROM (SELECT DISTINCT {CONV_COLS} FROM conversions)),
       (SELECT count(*) FROM (SELECT {CONV_COLS} FROM conversions GROUP BY ALL HAVING count(*) > 1))"""


def _dup_keys(table, key):
    return (f"SELECT '{table}' AS table_name, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS surplus_rows, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys, "
            f"(SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_key_rows")


DUPLICATE_KEY_COUNT = _dup_keys("leads", "lead_id") + "\nUNION ALL\n" + _dup_keys("conversions", "conversion_id")

DUPLICATE_LEAD_ROWS = f"""
SELECT {LEAD_COLS}, count(*) OVER (PARTITION BY lead_id) AS id_rows FROM leads
WHERE lead_id IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING count(*) > 1)"""

DUPLICATE_CONVERSION_ROWS = f"""
SELECT {CONV_COLS}, count(*) OVER (PARTITION BY conversion_id) AS id_rows FROM conversions
WHERE conversion_id IN (SELECT conversion_id FROM conversions WHERE conversion_id IS NOT NULL
                        GROUP BY conversion_id HAVING count(*) > 1)"""

VALUE_FREQUENCIES = """
SELECT 'leads' AS table_name, 'vertical' AS column_name, vertical AS value, count(*) AS row_count FROM leads GROUP BY vertical
UNION ALL SELECT 'leads', 'source', source, count(*) FROM leads GROUP BY source
UNION ALL SELECT 'leads', 'region', region, count(*) FROM leads GROUP BY region
UNION ALL SELECT 'conversions', 'status', status, count(*) FROM conversions GROUP BY status
UNION ALL SELECT 'conversions', 'premium', premium, count(*) FROM conversions GROUP BY premium"""


def _shape(x):
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'YYYY-MM-DD' "
            f"WHEN regexp_full_match({x}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN 'DD.MM.YYYY' "
            f"WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'MM/DD/YYYY' ELSE 'OTHER' END")


DATE_FORMAT_CENSUS = f"""
SELECT 'leads' AS table_name, 'created_at' AS column_name, {_shape('created_at')} AS date_shape, count(*) AS row_count
FROM leads GROUP BY ALL
UNION ALL
SELECT 'conversions', 'signed_date', {_shape('signed_date')}, count(*) FROM conversions GROUP BY ALL"""

EMAIL_NORMALIZATION_IMPACT = f"""
SELECT 'leads' AS table_name, count(DISTINCT email) AS distinct_raw, count(DISTINCT {norm('email')}) AS distinct_normalized,
       count(DISTINCT email) - count(DISTINCT {norm('email')}) AS merged FROM leads
UNION ALL
SELECT 'conversions', count(DISTINCT email), count(DISTINCT {norm('email')}),
       count(DISTINCT email) - count(DISTINCT {norm('email')}) FROM conversions"""

FOREIGN_KEY_COVERAGE = """
SELECT count(*) FILTER (WHERE c.lead_id IS NULL) AS missing,
       count(*) FILTER (WHERE c.lead_id IS NOT NULL AND c.lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)) AS orphan,
       count(*) FILTER (WHERE c.lead_id IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL)) AS valid,
       count(*) AS total
FROM conversions c"""

ORPHANS_CTE = f"""orphans AS (
  SELECT {CONV_COLS}, CASE WHEN lead_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason FROM conversions c
  WHERE c.lead_id IS NULL OR NOT EXISTS (SELECT 1 FROM leads l WHERE l.lead_id = c.lead_id))"""

ORPHAN_CONVERSIONS = f"WITH {ORPHANS_CTE} SELECT * FROM orphans"

ORPHAN_EMAIL_COVERAGE = f"""WITH {ORPHANS_CTE}
SELECT conversion_id, lead_id, {norm('email')} AS email_normalized,
       EXISTS (SELECT 1 FROM leads l WHERE {norm('l.email')} = {norm('o.email')}) AS email_in_leads
FROM orphans o"""

UNPARSED_DATE_COUNT = f"""
SELECT 'leads' AS table_name, 'created_at' AS column_name,
       count(*) FILTER (WHERE ({parse_date('created_at')}) IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE created_at IS NULL) AS null_rows, count(*) AS total_rows FROM leads
UNION ALL
SELECT 'conversions', 'signed_date', count(*) FILTER (WHERE ({parse_date('signed_date')}) IS NULL),
       count(*) FILTER (WHERE signed_date IS NULL), count(*) FROM conversions"""

LEAD_POINTS_CTE = f"""lead_points AS (
  SELECT lead_id, created_at, {norm('email')} AS email_n, {parse_date('created_at')} AS created_d FROM leads)"""

ORPHAN_PRIOR_CTE = f"""orphan_points AS (
  SELECT conversion_id, {norm('email')} AS email_normalized, {parse_date('signed_date')} AS signed_date FROM orphans),
prior AS (
  SELECT o.conversion_id, o.email_normalized, o.signed_date,
         (SELECT count(*) FROM lead_points l WHERE l.email_n = o.email_normalized AND l.created_d <= o.signed_date) AS prior_leads,
         (SELECT count(*) FROM lead_points l WHERE l.email_n = o.email_normalized) AS same_email_leads
  FROM orphan_points o)"""

ORPHAN_PRIOR_LEAD_COUNTS = f"WITH {ORPHANS_CTE}, {LEAD_POINTS_CTE}, {ORPHAN_PRIOR_CTE} SELECT * FROM prior"

UNRESOLVED_ORPHAN_CANDIDATES = f"""WITH {ORPHANS_CTE}, {LEAD_POINTS_CTE}, {ORPHAN_PRIOR_CTE}
SELECT p.conversion_id, p.signed_date, l.lead_id, l.created_at, l.created_d AS created_date
FROM prior p JOIN lead_points l ON l.email_n = p.email_normalized WHERE p.prior_leads = 0"""

PAIRS_CTE = f"""pairs AS (
  SELECT c.conversion_id, c.lead_id, {norm('c.email')} AS conversion_email, {norm('l.email')} AS lead_email
  FROM conversions c JOIN leads l ON c.lead_id = l.lead_id)"""

EMAIL_AGREEMENT_COUNTS = f"""WITH {PAIRS_CTE}
SELECT v.agree AS emails_agree,
       (SELECT count(*) FROM pairs WHERE coalesce(conversion_email = lead_email, false) = v.agree) AS pairs
FROM (VALUES (true), (false)) v(agree)"""

EMAIL_MISMATCH_PAIRS = f"""WITH {PAIRS_CTE}
SELECT conversion_id, lead_id, conversion_email, lead_email FROM pairs
WHERE NOT coalesce(conversion_email = lead_email, false)"""

FANOUT_CTE = """lead_counts AS (SELECT lead_id, count(*) AS n FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id),
fanout AS (
  SELECT c.conversion_id, count(*) AS conversion_rows, max(lc.n) AS lead_rows_max, CAST(sum(lc.n) AS BIGINT) AS joined_rows
  FROM conversions c JOIN lead_counts lc ON c.lead_id = lc.lead_id GROUP BY c.conversion_id HAVING sum(lc.n) > 1)"""

JOIN_FANOUT = f"WITH {FANOUT_CTE} SELECT * FROM fanout"

FANOUT_DETAILS = f"""WITH {FANOUT_CTE},
conv_rows AS (
  SELECT f.conversion_id AS fanout_id, c.* FROM conversions c JOIN fanout f ON c.conversion_id IS NOT DISTINCT FROM f.conversion_id)
SELECT fanout_id, 'conversion' AS side, lead_id, email, signed_date AS date_raw FROM conv_rows
UNION ALL
SELECT t.fanout_id, 'lead', l.lead_id, l.email, l.created_at
FROM (SELECT DISTINCT fanout_id, lead_id FROM conv_rows WHERE lead_id IS NOT NULL) t JOIN leads l ON l.lead_id = t.lead_id"""

PREMIUM_SUMMARY = f"""WITH p AS (SELECT {parse_amount('premium')} AS v FROM conversions)
SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM p WHERE v IS NOT NULL"""

NEGATIVE_PREMIUMS = f"""
SELECT conversion_id, premium AS premium_raw, {parse_amount('premium')} AS premium, status AS status_raw
FROM conversions WHERE {parse_amount('premium')} < 0"""

DATE_RANGES = f"""
SELECT 'leads' AS table_name, 'created_at' AS column_name, min({parse_date('created_at')}) AS min_date,
       max({parse_date('created_at')}) AS max_date FROM leads
UNION ALL
SELECT 'conversions', 'signed_date', min({parse_date('signed_date')}), max({parse_date('signed_date')}) FROM conversions"""

QUERIES = {
    "profile_shape": PROFILE_SHAPE,
    "profile_nulls": PROFILE_NULLS,
    "duplicate_row_count": DUPLICATE_ROW_COUNT,
    "duplicate_key_count": DUPLICATE_KEY_COUNT,
    "duplicate_lead_rows": DUPLICATE_LEAD_ROWS,
    "duplicate_conversion_rows": DUPLICATE_CONVERSION_ROWS,
    "value_frequencies": VALUE_FREQUENCIES,
    "date_format_census": DATE_FORMAT_CENSUS,
    "email_normalization_impact": EMAIL_NORMALIZATION_IMPACT,
    "foreign_key_coverage": FOREIGN_KEY_COVERAGE,
    "orphan_conversions": ORPHAN_CONVERSIONS,
    "orphan_email_coverage": ORPHAN_EMAIL_COVERAGE,
    "unparsed_date_count": UNPARSED_DATE_COUNT,
    "orphan_prior_lead_counts": ORPHAN_PRIOR_LEAD_COUNTS,
    "unresolved_orphan_candidates": UNRESOLVED_ORPHAN_CANDIDATES,
    "email_agreement_counts": EMAIL_AGREEMENT_COUNTS,
    "email_mismatch_pairs": EMAIL_MISMATCH_PAIRS,
    "join_fanout": JOIN_FANOUT,
    "fanout_details": FANOUT_DETAILS,
    "premium_summary": PREMIUM_SUMMARY,
    "negative_premiums": NEGATIVE_PREMIUMS,
    "date_ranges": DATE_RANGES,
}
