"""Fixed schemas of the raw inputs.

Ids are ``bigint`` and everything typed by people is text, including the
premium: nothing is inferred, so a junk value can never change a column type.
"""

from pyspark.sql import types as T

# The six columns a source system exports; the rest is delivery metadata.
LEAD_SOURCE_COLUMNS = ("lead_id", "email", "vertical", "source", "created_at", "region")
CONVERSION_SOURCE_COLUMNS = ("conversion_id", "lead_id", "email", "premium", "signed_date", "status")

DELIVERY_FIELDS = [
    T.StructField("source_file", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
]

LEADS_SOURCE_SCHEMA = T.StructType([
    T.StructField("lead_id", T.LongType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("vertical", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("created_at", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
])

CONVERSIONS_SOURCE_SCHEMA = T.StructType([
    T.StructField("conversion_id", T.LongType(), True),
    T.StructField("lead_id", T.LongType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("premium", T.StringType(), True),
    T.StructField("signed_date", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
])

LEADS_SCHEMA = T.StructType(LEADS_SOURCE_SCHEMA.fields + DELIVERY_FIELDS)
CONVERSIONS_SCHEMA = T.StructType(CONVERSIONS_SOURCE_SCHEMA.fields + DELIVERY_FIELDS)

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("declared_rows", T.LongType(), True),
    T.StructField("checksum", T.StringType(), True),
])

SCHEMAS = {"leads": LEADS_SCHEMA, "conversions": CONVERSIONS_SCHEMA, "feed_files": FEED_FILES_SCHEMA}
SOURCE_SCHEMAS = {"leads": LEADS_SOURCE_SCHEMA, "conversions": CONVERSIONS_SOURCE_SCHEMA}
SOURCE_COLUMNS = {"leads": LEAD_SOURCE_COLUMNS, "conversions": CONVERSION_SOURCE_COLUMNS}
KEYS = {"leads": "lead_id", "conversions": "conversion_id"}
