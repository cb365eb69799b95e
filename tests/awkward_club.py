"""Generate a small synthetic club dataset full of edge cases.

Values are sampled from short lists so that key collisions, duplicates and near-matches are common.
"""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

from tallyhouse.schemas import PAID, PURCHASE_HEADERS, UNPAID

PAYER_NAMES = [
    ("Anna", "Adler"),
    ("anna", "Adler"),
    ("Anna", "Adler "),
    ("Jörg", "von Groß"),
    ("Kim", "Ost-West"),
    ("Lou", "Neu"),
    ("Ｚoe", "Zwei"),
    ("🎾", "Ball"),
    ("7", "007"),
    ("7.0", "7"),
    ("", ""),
    (None, "Ohne"),
]
TIMES = [
    "31.08.2024 23:00",
    "1.9.2024 1:0",
    "01.09.2024 03:01",
    "31.10.2024 12:00",
    "06.12.2024 10:00",
    "31.03.2024 02:30",
    "29.02.2024 00:00",
    "01.01.1500 10:00",
    "31.12.2099 23:59",
]
BAD_TIMES = [
    "29.02.2023 10:00",
    "01.01.2024 24:00",
    "01.01.2024 10:00\n",
    "1.1.24 1:00",
    "",
    None,
]
PRODUCTS = ["Bier", "bier", "Tee; Kanne", 'Pils "Ecke"', "Äpfel, 2", "1.50", "1.5"]
QUANTITIES = ["1", "2", "2.0", " +2 ", "-1.9", "0"]
BAD_QUANTITIES = ["1,5", "x", "2147483648", "1e2", "2.", "\t2", None]
PRICES = ["2,50", "2.5", "2.50", "60,005", "-2,505", " 99 ", "0"]
BAD_PRICES = ["1.234,50", "NaN", ",5", "10000000000000000", "٣", None]
PAID_STATUSES = [UNPAID, UNPAID, UNPAID, PAID]
BAD_PAID_STATUSES = ["Storniert", UNPAID.lower(), f"{UNPAID} ", None]
NOTES = [
    "",
    "12",
    "012.0",
    "a;b",
    'say "hi"',
    "two\r\nlines",
    "back\\slash",
    " NA ",
    "2 €",
]
POSTCODES = ["01067", "01067", " 01067.0 "]
BAD_POSTCODES = ["1067", "01067.0.0", "", None]
EMAILS = ["a@example.org", " A@Example.org", "ä@example.org", "Ä@example.org", "", None]
IBANS = [
    "XX28100000000732688735",
    "xx28 1000 0000 0732 6887 35",
    "XX29100000000732688735",
    " ",
]
GROUPS = [["member"], ["guest"]]
EDGE_CASE_GROUPS = [
    ["company"],
    ["member", "company"],
    ["guest", None],
    [None],
    ["Member"],
    [],
    None,
]
PLAYERS = [
    "Anna Adler; Gast",
    "Anna   Adler ;Gast;Lou Neu",
    "Jörg\N{NO-BREAK SPACE}von Groß;",
    "Kim Ost- West;  Anna Adler",
    "Lou Neu;Gast",
]
BAD_PLAYERS = [
    "Anna Adler",
    " Anna Adler;Gast",
    "Anna ;Gast",
    "Anna\t;Gast",
    ";",
    "",
    None,
]
CLOCK_TIMES = [
    "0:0 Uhr",
    "00:30 Uhr",
    "18:00 Uhr",
    "19:00 Uhr",
    "23:00 Uhr",
    "23:59 Uhr",
]
BAD_CLOCK_TIMES = ["24:00 Uhr", "18:60 Uhr", "18:00", "18:00  Uhr", None]
DAYS = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 3, 31), date(2025, 2, 1)]
INVOICE_NUMBERS = [
    "2024-3",
    "2024-007",
    "2024-7-S",
    "2023-2",
    "2024-1048577",
    "2024-1099511627779",
]
BAD_INVOICE_NUMBERS = [
    " 2024-9",
    "R-1",
    "2024-",
    "2024-0",
    "2024-1000000000000000000",
    None,
]
ITEM_TITLES = [
    "am 31.08.2024",
    "06.12.2024 und 01.09.2024",
    "x29.02.20245",
    "30.02.2024 31.10.2024",
]


class EdgeCaseClubGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        purchases = self._with_repeats([self._purchase() for _ in range(400)])
        bookings = self._with_repeats([self._booking() for _ in range(150)])
        return {
            "purchases": purchases,
            "purchase_ledger": [
                self._altered(row) for row in self._some(purchases, 150)
            ],
            "court_bookings": bookings,
            "booking_ledger": self._some(bookings, 30),
            "roster": self._with_repeats(
                [self._person(name) for name in PAYER_NAMES + PAYER_NAMES[:3]]
            ),
            "contacts": [
                self._contact(*pair)
                for pair in enumerate(PAYER_NAMES[1:] + PAYER_NAMES[4:7])
            ],
            "contact_feed": self._with_repeats(
                [self._fetch(record_id) for record_id in range(25)]
            ),
            "issued_invoices": [self._invoice(invoice_id) for invoice_id in range(120)],
            "export_files": self._files(purchases[:40]),
            "match_reviews": [self._review(review_id) for review_id in range(30)],
            "price_list": [self._list_price() for _ in range(12)],
            "service_replies": [self._reply(index) for index in range(90)],
        }

    def _pick(self, common_values: list, edge_cases: list | tuple = (None,)):
        return self.random.choice(
            edge_cases if self.random.random() < 0.1 else common_values
        )

    def _some(self, rows: list, count: int) -> list:
        return self.random.choices(rows, k=count)

    def _with_repeats(self, rows: list) -> list:
        return rows + self._some(rows, len(rows) // 3)

    def _purchase(self) -> tuple:
        return (
            *self.random.choice(PAYER_NAMES),
            self._pick(TIMES, BAD_TIMES),
            self._pick(PRODUCTS),
            self._pick(QUANTITIES, BAD_QUANTITIES),
            self._pick(PRICES, BAD_PRICES),
            self._pick(PAID_STATUSES, BAD_PAID_STATUSES),
            self._pick([None], NOTES),
        )

    def _altered(self, row: tuple) -> tuple:
        replacement = self._purchase()
        return tuple(
            self._pick([old], [new]) for old, new in zip(row, replacement, strict=True)
        )

    def _booking(self) -> tuple:
        return (
            self._pick(DAYS),
            self._pick(CLOCK_TIMES, BAD_CLOCK_TIMES),
            self._pick(CLOCK_TIMES, BAD_CLOCK_TIMES),
            self._pick(PLAYERS, BAD_PLAYERS),
            self._pick(["60 Min", "60", "60.0"]),
            self._pick(PRICES, BAD_PRICES),
            self._pick(PAID_STATUSES, BAD_PAID_STATUSES),
            self._pick(["Platz 1", "Platz 2"]),
        )

    def _person(self, name: tuple) -> tuple:
        return (
            *name,
            self._pick(["Männlich", "Weiblich", "männlich"]),
            self._pick(POSTCODES, BAD_POSTCODES),
            self._pick(["000 / 12-34", "0001234"]),
            self._pick(["0100/ 55\t1"]),
            self.random.choice(EMAILS),
            self._pick(["Weg 1", " Weg 1", "weg 1"]),
            self._pick(["Ort", ""]),
            self._pick(["Lastschrift", "Rechnung", "Bar"]),
            self._pick(IBANS),
            self._pick(["TESTXX00"]),
            self._pick(["M-1", "M-2", ""]),
        )

    def _contact(self, contact_id: int, name: tuple) -> tuple:
        return (
            contact_id,
            *name,
            self._pick(["Herr", "Frau"]),
            self._pick(["Weg 1", "Weg 2 "]),
            self._pick(POSTCODES, BAD_POSTCODES),
            self._pick(["Ort"]),
            self.random.choice(EMAILS),
            self._pick(IBANS),
            self._pick([1, 1, 2, 0]),
            self._pick(GROUPS, EDGE_CASE_GROUPS),
        )

    def _fetch(self, record_id: int) -> tuple:
        first_name, last_name = self.random.choice(PAYER_NAMES)
        groups = self.random.choice(GROUPS + EDGE_CASE_GROUPS)
        payload = json.dumps(
            {
                "firstName": first_name,
                "familyName": last_name,
                "zip": self._pick([*POSTCODES, 1067]),
                "methodOfPayment": self._pick([1, 2]),
                "unknown": {"nested": [1]},
                "contactDetailsGroups": groups
                and [group and f"a/b/{group}" for group in groups],
            }
        )
        bad_payloads = [
            payload[:-3],
            payload + "x",
            f"[{payload}]",
            "{'firstName': 'A'}",
            "{}",
            "",
            None,
        ]
        return (
            record_id,
            self.random.randrange(18),
            datetime(2024, 12, self.random.randint(7, 8)),
            self.random.choice([payload] * 14 + bad_payloads),
        )

    def _invoice(self, invoice_id: int) -> tuple:
        items = [self._pick([self._item()]) for _ in range(self.random.randrange(4))]
        return (
            invoice_id,
            self._pick([*INVOICE_NUMBERS, f"2024-{invoice_id}"], BAD_INVOICE_NUMBERS),
            self._pick(DAYS),
            self._pick(list(range(8))),
            self._pick([Decimal("2.50"), Decimal("5.00")]),
            self._pick(["revenue"], ["credit", None]),
            "debit",
            self._pick([items]),
        )

    def _item(self) -> dict:
        return {
            "title": self._pick(ITEM_TITLES),
            "quantity": self._pick([1, 2]),
            "unit_price": self._pick([Decimal("2.50"), Decimal("-1.25")]),
            "billing_account": self._pick(
                ["drinks", "drinks", "guests", "dues", "all"]
            ),
        }

    def _files(self, purchases: list[tuple]) -> list[tuple]:
        contents = [
            self._file_text(purchases).encode("latin-1", "ignore") for _ in range(12)
        ]
        header_only = ";".join(PURCHASE_HEADERS).encode("latin-1")
        utf8_content = self._file_text(purchases).encode()
        contents += [*contents[:4], b"", b"\r\n\n", header_only, utf8_content]
        return [
            (
                file_id,
                "NS"[file_id % 2],
                "a.csv",
                datetime(2024, 7, 1 + file_id * 5 % 3),
                content,
            )
            for file_id, content in enumerate(contents)
        ]

    def _file_text(self, purchases: list[tuple]) -> str:
        headers = [*PURCHASE_HEADERS, "Kasse"]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            self.random.sample(headers, self._pick([9], [8])),
            extrasaction="ignore",
            delimiter=";",
            lineterminator=self.random.choice(["\n", "\r\n"]),
            quoting=self._pick([csv.QUOTE_MINIMAL], [csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for row in self._some(purchases, 30):
            status = {"Gezahlt": self._pick(PAID_STATUSES, BAD_PAID_STATUSES)}
            writer.writerow(dict(zip(headers, (*row, "1"), strict=True)) | status)
            buffer.write(self._pick([""], ["\n", "too;few\n", ";" * 12 + "\n"]))
        return buffer.getvalue()

    def _review(self, review_id: int) -> tuple:
        return (
            review_id,
            datetime(2024, self.random.randint(5, 8), 1),
            *self.random.choice(PAYER_NAMES),
            self.random.randrange(18),
            self._pick([True, False]),
        )

    def _list_price(self) -> tuple:
        price = self.random.choice([Decimal("2.50"), Decimal("1.25")])
        return self.random.choice(PRODUCTS[:3]), self.random.choice(DAYS), price

    def _reply(self, index: int) -> tuple:
        return (
            900_000_000 + index,
            self.random.choice(["contact", "invoice"]),
            *self.random.choice(PAYER_NAMES),
            self._pick([201, 201, 409, 422, 429, 503]),
            self._pick(["no", "", "two\nlines"]),
        )
