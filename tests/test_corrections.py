"""A corrected file takes the place of the old one; the raw layer keeps both."""

from pyspark.sql import functions as F

from leadline.plans.corrections import add_revision, latest_revisions
from leadline.plans.history import changed_cells

ROWS = "lead_id long, source string, source_file string"


def test_the_last_revision_counts(spark):
    raw = spark.createDataFrame([(1, "web", "a"), (1, "web", "a"), (2, "web", "a"), (2, "web", "b")], ROWS)
    first = add_revision(raw, spark.createDataFrame([(1, "mail", "a"), (3, "new", "c")], ROWS))
    expected = [(1, "mail", "a"), (2, "web", "b"), (3, "new", "c")]
    assert first.count() == 6 and sorted(map(tuple, latest_revisions(first).collect())) == expected
    again = add_revision(first, spark.createDataFrame([(1, "mail", "a")], ROWS))
    assert again.where(F.col("source_file") == "a").select("revision").distinct().count() == 3
    assert sorted(map(tuple, latest_revisions(again).collect())) == expected


def test_changed_cells(spark):
    schema = ("lead_month date, vertical string, source string, lead_count long, converted_lead_count long, conversion_count long, "
              "conversion_rate double")
    before = spark.createDataFrame([(None, "car", "web", 4, 1, 1, 0.25), (None, "car", "mail", 2, 0, 0, 0.0), (None, "home", "web", 1, 1, 1, 1.0)], schema)
    after = spark.createDataFrame([(None, "car", "web", 4, 1, 2, 0.25), (None, "car", "mail", 2, 0, 0, 0.0), (None, "home", "mail", 1, 0, 0, 0.0)], schema)
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in changed_cells(before, after).collect()}
    assert found == {("car", "web"): (4, 4, 1, 1, 1, 2, 0.25, 0.25), ("home", "web"): (1, 0, 1, 0, 1, 0, 1.0, None),
                     ("home", "mail"): (0, 1, 0, 0, 0, 0, None, 0.0)}
