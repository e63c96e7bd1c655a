"""CSV exports: good records enter the marts, malformed ones are listed with their text."""

import os
import tempfile

from pyspark.sql import functions as F

from leadline import jobs
from leadline.sources.publish import read_current

HEADERS = {"leads": "lead_id,email,vertical,source,created_at,region", "conversions": "conversion_id,lead_id,email,premium,signed_date,status"}


def export(feed, files):
    """Made-up export files, each with its header."""
    folder = tempfile.mkdtemp(prefix="leadline-csv-")
    for name, records in files.items():
        os.mkdir(f"{folder}/source_file={name}")
        with open(f"{folder}/source_file={name}/part.csv", "w", newline="") as file:
            file.write("\n".join([HEADERS[feed], *records]) + "\n")
    return folder


def test_malformed_records_are_set_aside(spark):
    good = ['1,a@x.org,car,web,2024-01-01,North', '2,b@x.org,car,web,soon,"North, ""upper""\nhalf"', ',c@x.org,car,web,2024-01-01,']
    bad = {"fields": ['3,a@x.org,car,web,2024-01-01', '4,a@x.org,"two\nlines",web,2024-01-01,North,x', '5', '6,"a,b",car,web,2024-01-01'],
           "id": ['X7,a@x.org,car,web,2024-01-01,North', '99999999999999999999,a@x.org,car,"w\neb",2024-01-01,', '1.5,,,,,']}
    leads = export("leads", {"one.csv": good[:2] + bad["fields"] + good[2:], "two.csv": bad["id"]})
    contracts = export("conversions", {"c.csv": ['10,1,a@x.org,5,2024-01-05,active', '11,L1,a@x.org,5,2024-01-05,active',
                                                 '12,,b@x.org,x,never,active', '13,1,a@x.org,5,2024-01-05']})
    found = jobs.csv_intake_with_rejects(spark, leads, contracts)
    assert found.columns == ["feed", "source_file", "reason", "record"]
    expected = [("leads", "one.csv" if reason == "fields" else "two.csv", reason, record) for reason in bad for record in bad[reason]]
    expected += [("conversions", "c.csv", "id", '11,L1,a@x.org,5,2024-01-05,active'), ("conversions", "c.csv", "fields", '13,1,a@x.org,5,2024-01-05')]
    assert sorted(map(tuple, found.collect())) == sorted(expected)

    root = jobs.shared_path(spark, "tables", jobs.STATE_LAYOUT, jobs._state_key(leads))
    mart = {r.lead_id: r for r in read_current(spark, root, "lead_conversion_mart").collect()}
    assert mart.keys() == {1, 2, None} and mart[1].conversion_count == 1 and mart[2].region == 'North, "upper"\nhalf'
    assert read_current(spark, root, "monthly_conversion_kpi").agg(F.sum("lead_count")).first()[0] == 3
    assert read_current(spark, root, "rejected_records").count() == len(expected)
