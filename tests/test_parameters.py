from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from tillwise.parameters import ReportingRun, parse_flow_version


@pytest.mark.parametrize(("given", "version"), [(0, 0), ("0", 0), (" 12 ", 12)])
def test_flow_version_accepts_non_negative_integers(given, version):
    assert parse_flow_version(given) == version


@pytest.mark.parametrize("given", [None, "", "  ", "-1", -1, "1.5", 1.0, "v2", True])
def test_invalid_flow_version_is_rejected(given):
    with pytest.raises(ValueError, match="flow version"):
        parse_flow_version(given)


@pytest.mark.parametrize("stamp", [1754006400, " 1754006400 "])
@pytest.mark.parametrize("as_of", [date(2025, 6, 30), " 2025-06-30 "])
def test_explicit_date_and_timestamp_are_used(as_of, stamp):
    assert ReportingRun.resolve(as_of, stamp) == ReportingRun(
        date(2025, 6, 30), datetime(2025, 8, 1, tzinfo=UTC)
    )


@pytest.mark.parametrize("stamp", [None, "", " ", 0, "0", "soon", "-5"])
def test_missing_or_invalid_timestamp_defaults_to_now_in_whole_seconds(stamp):
    resolved = ReportingRun.resolve(stamp=stamp).stamp
    assert resolved.microsecond == 0
    assert abs(datetime.now(UTC) - resolved) < timedelta(seconds=5)


@pytest.mark.parametrize("as_of", [None, "", "  "])
def test_blank_date_defaults_to_run_date_in_taipei(as_of):
    run = ReportingRun.resolve(as_of)
    assert run.as_of == run.stamp.astimezone(ZoneInfo("Asia/Taipei")).date()


def test_default_date_depends_on_time_zone():
    east_date, west_date = (
        ReportingRun.resolve(zone=zone).as_of
        for zone in ("Pacific/Kiritimati", "Pacific/Pago_Pago")
    )
    assert east_date > west_date


def test_malformed_date_is_rejected():
    with pytest.raises(ValueError):
        ReportingRun.resolve("30/06/2025")
