"""Date ranges covered by the generated tables and assumed by the SQL queries."""

import inspect
from datetime import date
from functools import partial

from airtally import cli
from airtally.periods import Period

HISTORY = Period.of("2025-06-11", "2026-06-12")
CLOSED_MONTH = Period.of("2026-05-01", "2026-06-01")

_DATE_ARGUMENTS = {
    "period": HISTORY,
    "month": CLOSED_MONTH,
    "first": Period(HISTORY.start, CLOSED_MONTH.end),
    "second": Period(CLOSED_MONTH.end, HISTORY.end).with_lookback(2),
    "run_dates": (date(2026, 4, 30), date(2026, 5, 1), date(2026, 6, 11)),
    "check_date": HISTORY.last_day,
    "since": CLOSED_MONTH.end,
    "published_at": CLOSED_MONTH.end,
    "as_of": HISTORY.end,
}


def _bind_date_arguments(query):
    query_params = inspect.signature(query).parameters
    return partial(
        query,
        **{
            name: value
            for name, value in _DATE_ARGUMENTS.items()
            if name in query_params
        }
    )


QUERIES = {name: _bind_date_arguments(query) for name, query in cli.QUERIES.items()}
