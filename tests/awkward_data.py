"""Small edge-case tables for tests. All rows, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, time, timedelta

from tests.support import (
    day,
    request,
    make_subscription,
    make_title,
    make_upload_rows,
    view,
)

CUSTOMERS = [None, 0, -5, -(2**63), 2**63 - 1, *range(1, 14)]
DEVICES = [None, "", " ", "00:00:00:00:00:00", "AA", "aa", "AA ", "x" * 3000]
TIMES = [
    time.min,
    time.max,
    time(0, 30),
    time(1, 30),
    time(22, 30),
    time(22, 30, 30),
    time(23, 59),
]
INVALID_DATES = [
    None,
    "",
    "n/a",
    "05/04/2020",
    "2020-02-30",
    "2020-4-5",
    "2020-04",
    "\t2020-04-05",
]
DATE_FORMATS = ["{}", "{} 21:03:44", "{}T23:59:59-11:00", "  {} ", "{}7"]

TITLES = [
    make_title(1, 1, 90.0, "Veloria"),
    make_title(1, 0, 120.5, "Norvath"),
    make_title(2, 1, None, " ĐƠRANIA "),
    make_title(2, 1, float("nan"), "đơrania"),
    make_title(2, 1, 601.0, "ALL"),
    make_title(3, 1, 600.0, ""),
    make_title(2**40, 1, 1.0, None),
    make_title(4, 0, 30.0, name='a "quoted", back\\slashed\nname '),
    make_title(4, 0, 30.0, name=""),
    make_title(5, None),
    make_title(6, 2),
    make_title(None, 1),
]

# DST starts at midnight on 2020-03-08 in the session time zone, and a bitmask block starts on
# 2020-04-16. The other ranges span the boundaries of the history, the study window and the year.
_RANGE_STARTS = [
    "2019-04-28",
    "2019-05-27",
    "2019-12-27",
    "2020-03-04",
    "2020-03-29",
    "2020-04-12",
    "2020-04-22",
    "2020-05-27",
    "2020-06-24",
]
DAYS = [
    day(start) + timedelta(offset) for start in _RANGE_STARTS for offset in range(10)
]

UPLOADS = [
    *make_upload_rows(
        "views.csv",
        "views_a",
        [
            "901,1,movie,2020-02-10 10:00:00",
            '"902","1","","2020-04-05 23:59:59.999999"',
            ",1,,2020-02-11 10:00:00",
            ",,,",
            "",
            "903,1,movie",
            "903,1,movie,2020-04-05 10:00:00,retry",
            '903,1,"movie,2020-04-05 10:00:00',
            "903;1;movie;2020-04-05 10:00:00",
            "+903,1,movie,2020-04-05 10:00:00",
            " 903,1,movie,2020-04-05 10:00:00",
            "9223372036854775808,1,movie,2020-04-05 10:00:00",
            "903,1,movie,2020-04-05T10:00:00",
            "903,1,movie,2020-04-05 24:00:00",
            "903,1,movie,2020-04-05 10:00:00.1234567",
        ],
    )
    * 2,
    *make_upload_rows(
        "requests.csv",
        "key_requests",
        ["904,2020-02-12,AA", "1,n/a,", "0,2020-02-13,AA"],
    ),
    *make_upload_rows(
        "subscriptions.csv",
        "subscriptions",
        [
            "904,60,-1.5,",
            "13,89,0,2020-01-01",
            "12,60,1e3,2020-01-01",
            "12,60,1.,2020-01-01",
            "12,2147483648,1,2020-01-01",
            "12,60,1,2020-02-30",
            "12,60,1,2020-01-01\n",
        ],
    ),
    *make_upload_rows(
        "titles_b.csv",
        "titles",
        ["1,first,,,,,,,,1", '1," ""Đêm"", a\\",,2001.0,,,,,,0'],
    ),
    *make_upload_rows(
        "titles_c.csv", "titles", ["7,older,,,,,,,,1", ",no id,,,,,,,,1", "8,short"]
    ),
    *make_upload_rows(
        "titles_a.csv", "titles", [f'7,"{"a, " * 9000}",,,,,,,,'], on="2020-07-07"
    ),
    *make_upload_rows("other.csv", "invoices", ["1,2,3"]),
    *make_upload_rows("header_only.csv", "views_b", []),
]

EVENTS = [
    ("Kite festival", day("2020-05-09"), day("2020-05-11")),
    ("Kite festival", day("2020-05-09"), day("2020-05-11")),
    ("kite festival ", day("2020-05-10"), day("2020-05-10")),
    ("Đêm", date(1, 2, 1), date(9999, 12, 31)),
    ("", day("2020-05-12"), day("2020-05-12")),
    ("Reversed", day("2020-05-15"), day("2020-05-05")),
    ("Open", day("2020-05-01"), None),
    ("Just after", day("2020-07-03"), day("2020-07-04")),
    ("Long after", day("2021-07-03"), day("2021-07-04")),
    (None, day("2020-04-01"), day("2020-05-30")),
]

PLANS = [
    ("cut", 1, day("2019-01-01"), 10),
    ("cut", 3, day("2020-04-15"), 5),
    ("cut", 2, day("2020-04-15"), 7),
    ("cut", 4, day("2020-03-05"), 0),
    ("late", 1, day("2020-06-30"), 2**62),
    ("never", 1, day("2021-01-01"), 3),
]


def make_edge_case_tables():
    """Generate rows for every input table, with low-cardinality values so edge cases overlap."""
    rng = random.Random(7)

    def sample_load_date(event_date):
        return event_date + timedelta(rng.choice([0, 0, 0, 0, 1, 1, 2, 40, -1]))

    def generate_views(count):
        for event_date in rng.choices(DAYS, k=count):
            content_id = rng.choice([None, 99, 1, 1, 2, 2, 3, 2**40, 4, 5, 6])
            content_type = rng.choice([None, "", " Movie ", "movie", "all"])
            viewed_at = datetime.combine(event_date, rng.choice(TIMES))
            yield rng.choice(
                CUSTOMERS
            ), content_id, content_type, viewed_at, sample_load_date(event_date)

    def generate_requests(count):
        for event_date in rng.choices(DAYS, k=count):
            customer_id = rng.choice(CUSTOMERS)
            shares_devices = customer_id in CUSTOMERS[:8]
            device_id = rng.choice(
                DEVICES if shares_devices else [None, "", f"d{customer_id}"]
            )
            yield customer_id, rng.choice(DATE_FORMATS).format(
                event_date
            ), device_id, sample_load_date(event_date)

    return {
        "views_a": [
            *generate_views(900),
            *(view(100 + n, 1 + n % 3, "2020-05-10 20:00") for n in range(60)),
            view(None, 1, "2020-05-12 12:00"),
            view(1, 1, None, "2020-04-05"),
            view(1, 1, "1969-12-31 23:59:59", "2020-04-05"),
            view(1, 3, "9999-12-31 23:59:59", "2020-04-05"),
        ],
        "views_b": [*generate_views(200)] * 2,
        "key_requests": [
            *generate_requests(700),
            *(request(1, "AA", date_str, "2020-04-05") for date_str in INVALID_DATES),
            request(50, None, None, "2020-04-05"),
            request(51, "d51", "1960-01-01", "2020-04-05"),
        ],
        "subscriptions": [
            *(
                (customer_id, rng.choice([60, 89, 154, 7, None]), 0.0, rng.choice(DAYS))
                for customer_id in rng.choices(CUSTOMERS[:13], k=70)
            ),
            *[make_subscription(9, 148, None), make_subscription(10, 149, "2021-01-01")]
            * 2,
            make_subscription(11, None),
            make_subscription(12, 7),
            make_subscription(77, 150, "2018-01-01"),
        ],
        "titles": TITLES,
        "upload_lines": UPLOADS,
        "event_calendar": EVENTS,
        "holding_plans": PLANS,
    }
