"""Parsing of run parameters, which a scheduler passes as strings that may be blank."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

BUSINESS_ZONE = "Asia/Taipei"


def _parse_non_negative_int(value: object) -> int | None:
    text = str(value).strip()
    return int(text) if text.isdecimal() else None


def parse_flow_version(value: int | str | None) -> int:
    """Parse the flow version as an integer. There is no default, as a wrong version would reprocess every feed."""
    version = _parse_non_negative_int(value)
    if version is None:
        raise ValueError(
            f"the flow version must be a non-negative integer, not {value!r}"
        )
    return version


@dataclass(frozen=True)
class ReportingRun:
    """The as-of date for recency calculations and the timestamp shared by all tables in a reporting run."""

    as_of: date
    stamp: datetime

    @classmethod
    def resolve(
        cls,
        as_of: date | str | None = None,
        stamp: int | str | None = None,
        zone: str = BUSINESS_ZONE,
    ) -> ReportingRun:
        """Resolve both values once, so all tables stay consistent even if the run crosses midnight.

        A blank ``as_of`` defaults to today in ``zone``. ``stamp`` is in epoch seconds; a blank, zero or
        non-numeric value defaults to the current time.
        """
        now = datetime.now(UTC).replace(microsecond=0)
        as_of_text = str(as_of or "").strip()
        epoch_seconds = _parse_non_negative_int(stamp)
        return cls(
            as_of=(
                date.fromisoformat(as_of_text)
                if as_of_text
                else now.astimezone(ZoneInfo(zone)).date()
            ),
            stamp=datetime.fromtimestamp(epoch_seconds, UTC) if epoch_seconds else now,
        )


# Default reporting cutoffs for the built-in jobs when no other date is given:
# the end of the ledger and the end of the feeds' first six months.
LEDGER_CLOSE = ReportingRun(date(2025, 6, 30), datetime(2025, 8, 1, tzinfo=UTC))
FEEDS_CLOSE = ReportingRun(date(2025, 12, 31), datetime(2026, 1, 6, tzinfo=UTC))
