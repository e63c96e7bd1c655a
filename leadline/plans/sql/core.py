"""Reference SQL for staging, deduplication, attribution and the monthly KPI.

Attribution reads the merged leads as the table ``canonical`` and the KPI the
lead mart as ``lead_mart``; reports may also read the customer mart as
``customer``.  Those three datasets are tested on hand-worked rows.
"""

# Building blocks, each a named common table expression.

TRIM = r"regexp_replace({x}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def trim(x: str) -> str:
    return TRIM.format(x=x)


def norm(x: str) -> str:
    return f"lower({trim(x)})"


def parse_date(x: str) -> str:
    t = trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d.%m.%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END")


def parse_amount(x: str) -> str:
    t = f"replace({trim(x)}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def rate(num: str, den: str) -> str:
    """Ratio of two non-negative integers rounded to 4 places, halves up, exactly."""
    return f"CASE WHEN {den} <> 0 THEN ((2 * {num} * 10000 + {den}) // (2 * {den})) / 10000.0 END"


STG_LEADS_CTE = f"""stg_leads AS (
  SELECT lead_id,
         email AS email_raw, {norm('email')} AS email_normalized,
         vertical AS vertical_raw, {norm('vertical')} AS vertical,
         source AS source_raw, {norm('source')} AS source,
         created_at AS created_at_raw, {parse_date('created_at')} AS created_date,
         region AS region_raw, {trim('region')} AS region
  FROM leads)"""

STG_CONVERSIONS_CTE = f"""stg_conversions AS (
  SELECT conversion_id, lead_id,
         email AS email_raw, {norm('email')} AS email_normalized,
         premium AS premium_raw, {parse_amount('premium')} AS premium,
         signed_date AS signed_date_raw, {parse_date('signed_date')} AS signed_date,
         status AS status_raw, {norm('status')} AS status
  FROM conversions)"""


DEDUP_CTE = """ranked_conversions AS (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY lead_id NULLS LAST, email_raw NULLS LAST,
             premium_raw NULLS LAST, signed_date_raw NULLS LAST, status_raw NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY conversion_id) AS source_record_count
  FROM stg_conversions),
dedup AS (
  SELECT conversion_id, lead_id, email_raw, email_normalized, premium_raw, premium, signed_date_raw, signed_date,
         status_raw, status, source_record_count, source_record_count > 1 AS was_duplicated
  FROM ranked_conversions WHERE rn = 1)"""

ATTRIBUTION_CTE = """eligible AS (
  SELECT lead_id, email_normalized, created_date FROM canonical
  WHERE lead_id IS NOT NULL AND email_normalized IS NOT NULL AND created_date IS NOT NULL),
latest_per_day AS (
  SELECT email_normalized, created_date, max(lead_id) AS lead_id FROM eligible GROUP BY ALL),
attribution_raw AS (
  SELECT c.*, d.lead_id AS direct_id, d.created_date AS direct_created,
         f.lead_id AS fallback_id, f.created_date AS fallback_created
  FROM dedup c
  LEFT JOIN eligible d
    ON c.lead_id = d.lead_id AND c.email_normalized = d.email_normalized AND d.created_date <= c.signed_date
  ASOF LEFT JOIN latest_per_day f
    ON c.email_normalized = f.email_normalized AND c.signed_date >= f.created_date),
attribution AS (
  SELECT conversion_id, lead_id, email_raw, email_normalized, premium_raw, premium, signed_date_raw, signed_date,
         status_raw, status, source_record_count, was_duplicated,
         CASE WHEN conversion_id IS NULL THEN NULL ELSE coalesce(direct_id, fallback_id) END AS matched_lead_id,
         CASE WHEN conversion_id IS NULL THEN 'unmatched' WHEN direct_id IS NOT NULL THEN 'lead_id'
              WHEN fallback_id IS NOT NULL THEN 'email_temporal' ELSE 'unmatched' END AS match_method,
         CASE WHEN conversion_id IS NULL THEN 'none' WHEN direct_id IS NOT NULL THEN 'high'
              WHEN fallback_id IS NOT NULL THEN 'medium' ELSE 'none' END AS match_quality,
         CASE WHEN conversion_id IS NULL THEN NULL
              ELSE CAST(signed_date - coalesce(direct_created, fallback_created) AS BIGINT) END AS days_to_conversion
  FROM attribution_raw)"""

KPI_CTE = f"""kpi AS (
  SELECT CAST(date_trunc('month', created_date) AS DATE) AS lead_month,
         coalesce(vertical, 'unknown') AS vertical, coalesce(source, 'unknown') AS source,
         count(*) AS lead_count,
         count(*) FILTER (WHERE has_conversion) AS converted_lead_count,
         CAST(sum(conversion_count) AS BIGINT) AS conversion_count
  FROM lead_mart GROUP BY ALL),
kpi_rated AS (
  SELECT *, {rate('converted_lead_count', 'lead_count')} AS conversion_rate FROM kpi)"""

def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


ALL_CORE = (STG_LEADS_CTE, STG_CONVERSIONS_CTE, DEDUP_CTE, ATTRIBUTION_CTE, KPI_CTE)

STAGE_LEADS = with_ctes(STG_LEADS_CTE, select="SELECT * FROM stg_leads")
STAGE_CONVERSIONS = with_ctes(STG_CONVERSIONS_CTE, select="SELECT * FROM stg_conversions")
DEDUPE_CONVERSIONS = with_ctes(STG_CONVERSIONS_CTE, DEDUP_CTE, select="SELECT * FROM dedup")
ATTRIBUTE_CONVERSIONS = with_ctes(STG_CONVERSIONS_CTE, DEDUP_CTE, ATTRIBUTION_CTE, select="SELECT * FROM attribution")
MONTHLY_CONVERSION_KPI = with_ctes(
    KPI_CTE, select="SELECT * FROM kpi_rated ORDER BY lead_month NULLS LAST, vertical, source")
UNIQUE_CONVERSION_CHECK = with_ctes(STG_CONVERSIONS_CTE, DEDUP_CTE, select="""
SELECT conversion_id, count(*) AS record_count FROM dedup GROUP BY conversion_id HAVING count(*) > 1""")

QUERIES = {
    "stage_leads": STAGE_LEADS,
    "stage_conversions": STAGE_CONVERSIONS,
    "dedupe_conversions": DEDUPE_CONVERSIONS,
    "attribute_conversions": ATTRIBUTE_CONVERSIONS,
    "monthly_conversion_kpi": MONTHLY_CONVERSION_KPI,
    "unique_conversion_check": UNIQUE_CONVERSION_CHECK,
}
