"""Streaming and incremental jobs, after processing every landed row, equal their batch counterparts."""

import pytest

from leadline import jobs
from tests.helpers import _close, normalized_rows

PAIRS = [
    ("streaming_attribution", "attribute_conversions"),
    ("intraday_kpi_refresh", "monthly_conversion_kpi"),
    ("incremental_canonical_leads", "canonical_leads"),
    ("incremental_customer_mart", "customer_mart"),
    ("streaming_conversion_dedupe", "dedupe_conversions"),
    ("delivery_volume_by_hour_stream", "delivery_volume_by_hour"),
    ("late_arrival_monitor_stream", "late_arrival_monitor"),
]


@pytest.mark.parametrize("streaming,batch", PAIRS)
def test_stream_equals_batch(spark, data_root, streaming, batch):
    path = f"{data_root}/sf0.001"
    got = getattr(jobs, streaming)(spark, path)
    want = getattr(jobs, batch)(spark, path)
    a = normalized_rows([tuple(r) for r in got.select(*want.columns).collect()])
    b = normalized_rows([tuple(r) for r in want.collect()])
    assert len(a) == len(b)
    assert all(_close(x, y) for x, y in zip(a, b))
