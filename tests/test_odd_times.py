"""Reports over events whose time is outside the calendar."""

from tests.builders import EVENING, event
from tunelake.plans import audits, reports, star
from tunelake.schemas import LISTEN_EVENTS


def test_reports_survive_times_out_of_range(spark):
    # times made up for the test: the largest long, and one ordinary event
    rows = [event(ts=2**63 - 1, page="Cancel Confirm"), event(ts=-(2**63)), event()]
    names = LISTEN_EVENTS.fieldNames()
    file = "log_data/2026/11/2026-11-16-events-00.json"
    events = spark.createDataFrame([tuple((r | {"source_file": file})[c] for c in names) for r in rows], LISTEN_EVENTS)
    assert [r.events for r in reports.page_views_by_day(events).collect()] == [1]
    assert [r.events for r in reports.auth_traffic_by_day(events).collect()] == [1]
    inventory = audits.feed_file_inventory(events).first()
    assert inventory.first_event == inventory.last_event and inventory.first_event.timestamp() * 1000 == EVENING
    for report in (audits.late_arrival_report(events), reports.churned_users(events, star.clean_plays(events))):
        report.collect()
