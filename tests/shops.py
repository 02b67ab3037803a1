"""Small synthetic shop datasets covering the edge cases the schemas allow."""

import random
from datetime import timedelta

from tests.support import at, make_event, export, line

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Fourteen synthetic lines whose results can be verified by hand. The header is padded on purpose.
WORKED_EXAMPLE = """\
InvoiceNo, StockCode ,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,MUG,2,1/3/2011 9:00,2.50,101,France
1001,B2,"FRAME 7"" OAK, DARK",1,1/3/2011 9:00,10.00,101,France
1002,A1,MUG,4,1/15/2011 14:30,2.50,102,Germany
1003,C3,CAFÉ SIGN,6,2/1/2011 18:00,5.00,103,France
1004,A1,MUG RED,8,2/10/2011 8:15,2.50,104,Spain
1005,B2,"FRAME 7"" OAK, DARK",3,2/20/2011 16:45,10.00,104,Spain
1006,D4,,10,2/25/2011 11:00,4.00,105,Germany
c1007,C3,CAFÉ SIGN,4,3/1/2011 12:00,5.00,105,
1008,E5,PIN,1,3/2/2011 10:00,0.01,106,France
1009,F6,CABINET,1,3/3/2011 10:00,900.00,106,France
C1010,A1,MUG,-2,3/4/2011 10:00,2.50,101,France
C1011,A1,MUG,-1,3/4/2011 11:00,2.50,,France
1012,A1,MUG,0,3/5/2011 10:00,2.50,102,Germany
1013,A1,MUG,3,3/5/2011 11:00,0.00,102,Germany
"""

# Synthetic edge-case values.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "MUG ",
    "mug",
    'A "B", C',
    "back\\",
    "two\nlines",
    "a\r\nb",
    "NA",
    "杯",
    "😀",
]
EDGE_CASE_VALUES = {
    "invoice_no": [None, "nan", "", "C7", "c7", " C7", "A7"],
    "stock_code": [None, "", "a1", "A1 "],
    "description": [None, *EDGE_CASE_TEXTS],
    "quantity": [None, 0, -3, 10**12],
    "invoice_date": [
        None,
        at("2024-03-10 02:30"),
        at("2024-11-03 01:30"),
        at("2024-03-01 00:00"),
        at("2024-02-29 23:59:59.999999"),
        at("1969-12-31 23:59:59.5"),
    ],
    "unit_price": [
        None,
        0.0,
        -1.5,
        float("nan"),
        float("inf"),
        0.00001,
        1.00005,
        2.34565,
        1e9,
    ],
    "customer_id": [None, "", " ", "\t9 ", "9\xa0", "\u200310", "t9", "T9", "～", "😀"],
    "country": [None, "", "FRANCE", "France ", "Côte, Republic of"],
}


def _random_line(rng: random.Random, start_date: str, days: int) -> dict:
    customer = 7 if rng.random() < 1 / 3 else rng.randrange(1, 120)
    visit = rng.randrange(1 + customer % 5)
    timestamp = at(start_date) + timedelta(
        hours=(customer * 131 + visit * 977) % (days * 24)
    )
    record = line(
        invoice_no=f"{'C' if rng.random() < 0.04 else ''}{customer % 110}-{visit}",
        stock_code=f"A{rng.randrange(14)}",
        quantity=rng.choice([1, 1, 2, 6]),
        invoice_date=timestamp,
        unit_price=rng.choice([0.1, 0.2, 0.3, 2.5, 2.5, 10.0]),
        customer_id=str(customer),
        country=["France", "France", "Spain", "Malta"][customer % 4],
    )
    for column, values in EDGE_CASE_VALUES.items():
        if rng.random() < 0.05:
            record[column] = rng.choice(values)
    return record


def _random_event(rng: random.Random, event_id: int) -> dict:
    stages = ["visit", "browse", "cart", "checkout", "paid"] * 3
    stages += [" Cart ", "PAID", "\tcart", "chec\u212aout", "help", "", None]
    event = make_event(
        event_id,
        rng.choice(stages),
        "2024-03-10 00:00",
        visitor_id=rng.choice([1, 1, 1, None, *rng.sample(range(2, 50), 6)]),
        customer_id=rng.choice(
            [None, None, "", " ", " 7", "T9", str(rng.randrange(140))]
        ),
        country=rng.choice(["France", "france", "Spain", None]),
    )
    offset = timedelta(
        minutes=15 * rng.randrange(30), microseconds=rng.choice([0, 0, 0, 1])
    )
    event["occurred_at"] = (
        None if rng.random() < 0.03 else event["occurred_at"] + offset
    )
    return event


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    records = records + rng.choices(records, k=len(records) // 10)
    return rng.sample(records, len(records))


def make_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates and edge-case values.

    The data is skewed: one customer has about a third of the invoice lines.
    """
    rng = random.Random(seed)
    history = [_random_line(rng, "2023-09-01", 430) for _ in range(700)]
    history += [line(customer_id="undated", invoice_date=None, country="Andorra")]
    feed = [
        _random_line(rng, "2024-10-20", 60)
        | {"line_id": index, "sent_at": at("2024-11-05") + timedelta(hours=4 * index)}
        for index in range(250)
    ]
    feed += [
        line(line_id=300 + index, sent_at=at("2024-12-21 10:00"), **overrides)
        for index, overrides in enumerate(
            [
                {"customer_id": "undated", "invoice_date": at("2024-12-20 10:00")},
                {"customer_id": "newcomer", "invoice_date": at("2024-12-20 09:59:59")},
                {"customer_id": "undated newcomer", "invoice_date": None},
            ]
        )
    ]
    return {
        "invoice_lines": _with_duplicates(rng, history),
        "invoice_feed": _with_duplicates(rng, feed),
        "funnel_events": _with_duplicates(
            rng, [_random_event(rng, n) for n in range(900)]
        ),
        "invoice_files": [
            export(1, WORKED_EXAMPLE),
            export(2, ""),
            export(3, "no,header\n1,2"),
        ],
    }


def make_one_sale_shop() -> dict[str, list[dict]]:
    """Build a dataset with a single row in each table."""
    return {
        "invoice_lines": [line()],
        "invoice_feed": [line(line_id=1, sent_at=at("2024-01-10 10:05"))],
        "funnel_events": [make_event(1, "cart", "2024-01-10 09:00", customer_id="101")],
        "invoice_files": [
            export(1, f"{HEADER}\n1,A1,MUG,1,1/10/2024 10:00,2.5,101,France")
        ],
    }


def make_undated_shop() -> dict[str, list[dict]]:
    """Build an invoice history with null dates and prices that round to zero, plus a dated feed."""
    history = [
        line(customer_id=str(n), invoice_date=None, unit_price=1e-5) for n in range(3)
    ]
    return {
        "invoice_lines": history,
        "invoice_feed": [
            line(line_id=1, sent_at=at("2024-01-10 10:05"), unit_price=1e-5)
        ],
        "invoice_files": [export(1, f"{HEADER}\n1,A1,MUG,1,,2.5,101,France")],
    }
