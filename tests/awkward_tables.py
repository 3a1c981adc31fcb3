"""Generate small raw tables dense in edge cases: ties, boundary values, nulls, unusual IDs and a heavily skewed key.

All values are synthetic. The unparseable timestamps and malformed lines are intentional.
"""

import random
from datetime import datetime, timedelta, timezone

from airtally.periods import instant

# Timestamps at which a rule's result changes: period, month and day boundaries, and 30-day offsets.
BOUNDARY_TIMESTAMPS = [
    instant(day)
    for day in (
        "2025-06-11 2025-07-01 2025-07-11 2025-07-31 2025-08-10 2025-11-02 2026-03-08 2026-04-13 2026-04-27 2026-04-28"
        " 2026-04-29 2026-05-01 2026-05-02 2026-05-13 2026-05-30 2026-06-01 2026-06-07 2026-06-09 2026-06-11 2026-06-12"
    ).split()
]
OFFSETS_SECONDS = [
    0,
    0,
    0,
    0.000001,
    -0.000001,
    0.5,
    1,
    -1,
    299,
    300,
    300.000001,
    -150,
    3450,
    3600,
    -3600,
    6 * 3600,
    86399,
]
DURATIONS_SECONDS = [
    0,
    -5,
    0.4,
    0.5,
    1,
    59,
    59.499999,
    59.5,
    60,
    150,
    299,
    299.5,
    300,
    3599,
    3600,
    7200,
    9000,
    200000,
]
DELAYS_SECONDS = [
    0,
    1,
    -60,
    900,
    6 * 3600,
    6 * 3600 + 1,
    48 * 3600,
    48 * 3600 + 0.000001,
    5 * 86400,
    40 * 86400,
]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2026",
    "2026-05-01",
    "2026-05-01 10:00",
    "2026-5-1 10:00:00",
    "01/05/2026 10:00:00",
    "0000-00-00 00:00:00",
    "2026-02-30 10:00:00",
    "2026-05-01 24:00:00",
    "2026-05-01 10:00:60",
    "2026-05-01 10:00:00.1234567",
    "2026-05-01 10:00:00+0100",
    "2026-05-01 10:00:00 UTC",
    "\t2026-05-01 10:00:00",
    "2026-05-01 10:00:00\n",
]
CUSTOMER_IDS = [
    *map(str, range(1, 26)),
    "",
    " ",
    "01",
    "1 ",
    "007",
    "7  ",
    "é",
    "ｚ",
    "\U0001d7d8",
    None,
]
MEASURES = [
    None,
    "0.00",
    "0.01",
    "-0.01",
    "1.00",
    "2.01",
    "-2.01",
    "5.00",
    "5.00",
    "500.00",
    "999.99",
    "123456789.12",
]
NAMES = [
    None,
    "",
    "  ",
    " ada OBI ",
    "d'URO-vek 2ND",
    "\tÉmile ṣọlá",
    'a "b", c\\',
    "two\nlines",
    "x_y.z",
    "z" * 5000,
]
EMAILS = [
    None,
    "",
    "none",
    " U1@Mail.Example ",
    "É@mail.example",
    *(f"u{n}@mail.example" for n in range(200)),
]
COUNTRIES = [None, "", "  ", "Nigeria", " Ghana ", "GHANA", "Unknown", "all"]
CHANGE_TYPES = ["insert", "update", "update", "delete", "DELETE"]
CSV_FIELDS = [
    "",
    '""',
    "x",
    '"a,b"',
    '"say ""hi"""',
    " padded ",
    "back\\slash",
    '""""',
    "é",
]
CSV_MEASURES = [
    "",
    "1",
    "-2.005",
    "+0.005",
    " 3.5 ",
    '"4.25"',
    ".5",
    "7.",
    "9999999999999999.994",
]
MALFORMED_LINES = [
    "",
    "a,b,1,d",
    "a,b,1,d,1,f",
    'a,b,1,d,"1',
    'a"b,c,1,d,1',
    '"a"b,c,1,d,1',
    'a,b,"",d,""',
    ",,1e3,,1e3",
]


class _EdgeCaseGenerator(random.Random):
    def moment(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSETS_SECONDS)
        )

    def later(self, timestamp: datetime, offsets_seconds: list[float]) -> datetime:
        return timestamp + timedelta(seconds=self.choice(offsets_seconds))

    def time_text(self, timestamp: datetime) -> str | None:
        if self.random() < 0.1:
            return self.choice(
                [
                    None,
                    "1970-01-01 00:00:00",
                    "2026-09-01 00:00:00",
                    *INVALID_TIMESTAMPS,
                ]
            )
        offset_hours = self.choice([None, None, None, 0, 1, -5, 13.75, -12])
        local_time = (
            timestamp.replace(tzinfo=None)
            if offset_hours is None
            else timestamp.astimezone(timezone(timedelta(hours=offset_hours)))
        )
        text = local_time.isoformat(self.choice(" T")).replace("+00:00", "Z")
        return self.choice(["{}"] * 6 + [" {}", "{}  "]).format(text)

    def customer(self) -> str | None:
        return "1" if self.random() < 1 / 3 else self.choice(CUSTOMER_IDS)

    def record_id(self) -> str | None:
        return (
            self.choice(["hot", "hot", None, ""])
            if self.random() < 0.15
            else str(self.randrange(600))
        )

    def profile(self) -> tuple:
        if self.random() < 0.3:
            return "Same Name", None, "Kenya", "2025-01-01 00:00:00"
        return (
            self.choice(NAMES),
            self.choice(EMAILS),
            self.choice(COUNTRIES),
            self.time_text(self.moment()),
        )

    def transaction(self) -> tuple:
        event_time = self.moment()
        payment_fields = (
            self.choice(MEASURES),
            self.choice([None, "NGN", "₦"]),
            self.time_text(event_time),
        )
        return (
            self.record_id(),
            self.customer(),
            *payment_fields,
            self.later(event_time, DELAYS_SECONDS),
        )

    def session(self) -> tuple:
        start = self.moment()
        timestamps = self.time_text(start), self.time_text(
            self.later(start, DURATIONS_SECONDS)
        )
        return (
            self.record_id(),
            self.customer(),
            *timestamps,
            self.choice(MEASURES),
            self.later(start, DELAYS_SECONDS),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Add exact duplicates and duplicates with one field taken from another row, to exercise every tie-breaker."""
        duplicates = self.sample(rows, len(rows) // 10)
        for row in self.sample(rows, len(rows) // 3):
            field_index = self.randrange(1, len(row))
            duplicates.append(
                (
                    *row[:field_index],
                    self.choice(rows)[field_index],
                    *row[field_index + 1 :],
                )
            )
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def file_lines(self, file_id: int) -> list[tuple]:
        feed = self.choice(
            ["billing_transactions", "network_sessions", "customers", "unheard_of"]
        )
        field_choices = [CSV_FIELDS, CSV_FIELDS, CSV_MEASURES, CSV_FIELDS, CSV_MEASURES]
        lines = [
            ",".join(map(self.choice, field_choices)) for _ in range(self.randrange(6))
        ]
        if self.random() < 0.4:
            overflow_line = "a,b,9999999999999999.995,d,-10000000000000000"
            lines.insert(
                self.randrange(len(lines) + 1),
                self.choice([*MALFORMED_LINES, overflow_line]),
            )
        return [
            (file_id, line_number, feed, text)
            for line_number, text in enumerate(['any "header', *lines], 1)
        ]

    def load_run(self, run_id: int) -> tuple:
        end = self.moment()
        start = end - timedelta(days=self.choice([0, 1, 1, 30, -3]))
        lookback_start = self.moment() if self.random() < 0.1 else None
        return (
            run_id,
            "manual",
            self.later(end, DELAYS_SECONDS),
            start,
            end,
            lookback_start,
            self.choice([0, 0, 2, 7]),
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    registered_ids = generator.sample(CUSTOMER_IDS, 25) + [None, "1", "never active"]
    changes = [
        (
            change_id,
            generator.choice(CHANGE_TYPES),
            generator.customer(),
            *generator.profile(),
            generator.moment(),
        )
        for change_id in range(150)
    ]
    return {
        "src_billing_transactions": generator.with_copies(
            [generator.transaction() for _ in range(500)]
        ),
        "src_billing_reextract": generator.with_copies(
            [generator.transaction() for _ in range(300)]
        ),
        "src_network_sessions": generator.with_copies(
            [generator.session() for _ in range(600)]
        ),
        "src_customers": generator.with_copies(
            [
                (customer_id, *generator.profile(), generator.moment())
                for customer_id in registered_ids * 2
            ]
        ),
        "src_customer_updates": changes + generator.sample(changes, 15),
        "feed_file_lines": [
            line for file_id in range(80) for line in generator.file_lines(file_id)
        ],
        "load_runs": [generator.load_run(run_id) for run_id in range(50)],
    }
