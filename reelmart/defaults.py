"""Default dates for job parameters."""

from datetime import UTC, date, datetime

# Ingestion start date for accounts without a watermark.
START_DATE = date(2026, 3, 6)

# Last day of the decoded history.
END_DATE = date(2026, 4, 30)

# Splits the history into initial and incremental loads, or into training and scoring sets.
CUTOFF = date(2026, 4, 17)

# Start of the last seven days of the history.
LAST_WEEK_START = date(2026, 4, 24)

# First run date in the recorded API calls.
RUN_DAY = date(2026, 5, 8)


def run_day(is_live: bool) -> date:
    """Return the last day to fetch: today in UTC for live runs, otherwise `RUN_DAY`."""
    return datetime.now(UTC).date() if is_live else RUN_DAY


def lookback_days(is_live: bool) -> int:
    """Return the number of days to refetch.

    Live runs refetch the previous run's day, which was incomplete at the time. Recorded API calls
    do not include lookback windows.
    """
    return 1 if is_live else 0
