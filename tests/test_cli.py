"""The command line lists and finds every job."""

from __future__ import annotations

import contextlib
import io

from farebox.__main__ import discover_jobs, main


def test_jobs_are_discovered():
    jobs = discover_jobs()
    for name in ("top_boroughs", "trip_report_run", "stream_ingest_trips_restartable", "zone_flow_pagerank"):
        assert name in jobs


def test_list_prints_one_line_per_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["list"]) == 0
    lines = buf.getvalue().strip().splitlines()
    assert len(lines) == len(discover_jobs())
    assert any(line.startswith("solo_trip_share: ") for line in lines)
