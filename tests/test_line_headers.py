"""Order lines and headers that arrive as two streams."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkfold.sources.schemas import schema_of
from sparkfold.streaming.line_headers import join_arrived, lines_with_headers, order_line_header_stream_job
from sparkfold.streaming.streams_sql import ORDER_LINE_HEADER_STREAM_SQL
from tests.oracle import assert_same_rows

# Made-up arrivals: order 1 has its lines first, a repeated line and three revisions; order 2 has
# its header first; order 3 never gets one; line 31 has no price.
LINES = [(11, 1, 5.0), (12, 1, 6.0), (11, 1, 5.0), (21, 2, 7.0), (31, 3, None), (22, 2, None)]
HEADERS = [(1, 2, 5), (1, 1, 1), (1, 3, 6), (2, 1, 1), (2, 1, 1)]


@pytest.mark.parametrize("arrivals", [
    [("l", 0, 6), ("h", 0, 5)],
    [("h", 0, 5), ("l", 0, 6)],
    [("l", 0, 2), ("h", 1, 2), ("l", 2, 6), ("h", 2, 5), ("h", 0, 1)],
], ids=["lines first", "headers first", "mixed"])
def test_order_of_arrival_does_not_matter(spark, tmp_path, arrivals):
    def arrive(table, rows):
        spark.createDataFrame([tuple(row.get(f.name) for f in schema_of(table).fields) for row in rows],
                              schema_of(table)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")

    lines = [dict(line_id=i, order_id=o, order_qty=1, unit_price=p) for i, o, p in LINES]
    headers = [dict(order_id=o, revision=r, status=s, order_date=dt.datetime(2020, 1, r)) for o, r, s in HEADERS]
    for table in ("order_lines", "order_headers"):
        arrive(table, [])
    for kind, first, last in arrivals:
        # Every arrival is a run of its own, so the stream also restarts from its checkpoint.
        arrive(*(("order_lines", lines[first:last]) if kind == "l" else ("order_headers", headers[first:last])))
        join_arrived(spark, f"{tmp_path}/order_lines", f"{tmp_path}/order_headers",
                     f"{tmp_path}/joined", f"{tmp_path}/checkpoint")
    got = lines_with_headers(spark, f"{tmp_path}/joined").collect()
    assert {r.line_id: (r.unit_price, r.revision, r.status) for r in got} == {
        11: (5.0, 3, 6), 12: (6.0, 3, 6), 21: (7.0, 1, 1), 22: (None, 1, 1)}
    assert len(got) == 4


def test_whole_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(order_line_header_stream_job(spark, folder), folder, ORDER_LINE_HEADER_STREAM_SQL)
