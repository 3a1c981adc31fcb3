"""Small synthetic feeds with hand-computed results, covering boundaries, rounding and quarantine counts."""

from decimal import Decimal

from airtally.periods import Period, instant

CUSTOMER_ROWS = [
    ("c1", "  ada o'NEIL-obi ", " Ada@Example.COM ", None, "2023-01-01 00:00:00"),
    ("c2", "old name", "old@example.com", "Ghana", "2023-02-01 00:00:00"),
    ("c2", "BOLA ade", "Bola@example.com", "  ", "2023-03-01 00:00:00"),
    ("c3", "chi eze", None, "Kenya", "2024-03-25 00:00:00"),
]
BILLING_ROWS = [
    ("t1", "c1", "1.00", "NGN", "2024-01-01 00:00:00"),
    ("t2", "c1", "9.99", "ngn", "2024-02-10 10:00:00"),
    ("t2", "c1", "1.01", "ngn", "2024-02-10 11:00:00"),
    ("t3", "c2", None, "Naira", "2024-01-15 00:00:00"),
    ("t4", "c2", "300.00", None, "2024-03-31 23:59:59"),
    ("t4", "c2", "300.00", None, "2024-03-31 23:59:59"),
    ("t4", "c2", "350.00", None, "2024-04-01 00:00:00"),
    ("t5", "c9", "50.00", "NGN", "2024-03-01 00:00:00"),
]
SESSION_ROWS = [
    ("s1", "c1", "2024-01-02 00:00:00", "2024-01-02 00:00:59", "10.00"),
    ("s2", "c1", "2024-01-03 00:00:00", "2024-01-03 00:00:59.5", None),
    ("s3", "c1", "2024-01-04 00:00:00", "2024-01-04 00:04:59", "0.01"),
    ("s4", "c1", "2024-01-05 00:00:00", "2024-01-05 00:05:00", "0.01"),
    ("s5", "c2", "2024-02-01 00:10:00", "2024-02-01 00:05:00", "5.00"),
    ("s5", "c2", "2024-02-01 00:10:00", "2024-02-01 00:05:00", "5.00"),
    ("s6", "c2", "2024-02-02 00:00:00", "2024-02-02 00:00:00", "1.00"),
]

FIRST_QUARTER = Period.of("2024-01-01", "2024-04-01")
# Loading this window moves t4 from March to April.
MONTH_BOUNDARY_PERIOD = Period.of("2024-03-30", "2024-04-02")


def _parse_decimals(text: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, text.split()))


# Customer columns, then: revenue, transactions, MB, mean duration (s), sessions, ARPU, three duration buckets, MB per session.
FIRST_QUARTER_ANALYTICS = [
    ("c1", "Ada O'Neil-Obi", "ada@example.com", "Nigeria", instant("2023-01-01"))
    + _parse_decimals("2.01 2 10.02 179.50 4 1.01 1 2 1 2.51"),
    ("c2", "Bola Ade", "bola@example.com", "Nigeria", instant("2023-03-01"))
    + _parse_decimals("300.00 2 6.00 0.00 2 150.00 2 0 0 3.00"),
    ("c3", "Chi Eze", None, "Kenya", instant("2024-03-25"))
    + _parse_decimals("0 0 0 0 0 0 0 0 0 0"),
]
