"""Generate a small edge-case recording with hot keys, ties, boundary values and malformed text.

All invoices, addresses, contact numbers and corrupted lines are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.schemas import ADDRESS, INVOICE_FIELDS
from tillflow.sources.recording import RECORDED_COLUMNS

HOT_NUMBER = "0000000000"
HOT_STORE = "STR6162"
HOT_CARD = "CARD-HOT"
STORE_IDS = ["str6162", "STR6162 ", "", "Café", "S1", "S2"]
ITEM_CODES = [
    "007",
    "7",
    "A",
    "a",
    "é",
    "\U0001f9fe",
    "ﬁ",
    *(f"I{n}" for n in range(12)),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1_741_000_000,
    253_370_764_799_999,
    253_370_764_800_000,
    2**62,
]
INVALID_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "12",
    '"text"',
    "till jammed",
    '{"InvoiceNumber":"N1","Cre',
]
TYPE_MISMATCH_OVERRIDES = [
    {"TotalAmount": "12.5"},
    {"NumberOfItems": 2**31},
    {"CreatedTime": 1.5},
    {"CGST": True},
    {"DeliveryAddress": "somewhere"},
    {"DeliveryAddress": [{"City": "Listed"}]},
    {"InvoiceLineItems": {"ItemCode": "A", "Stray": 1}},
    {"InvoiceLineItems": [{"ItemCode": "A", "ItemQty": 0.5, "ItemPrice": [1]}, None]},
]
VALID_OVERRIDES = [
    {"CouponCode": "SPRING"},
    {"CouponCode": None},
    {"storeId": "S9"},
    {"Device": {"Build": 7}},
    {"InvoiceNumber": 41},
    {"DeliveryAddress": {"City": "Marsh", "Landmark": None}},
    {
        "InvoiceLineItems": [
            {"ItemCode": 7, "Discount": 1},
            {"Discount": 2, "ItemPrice": 3},
        ]
    },
]
TEXT_FRAGMENTS = [
    *["the"] * 12,
    *[
        "The",
        "THE",
        "till",
        "Till\n",
        "till\r\n",
        "till\r",
        "till\n\n",
        "\ntill",
        "a\tb",
        "x1",
        "",
    ],
    *[
        "café",
        "it's",
        "two\nlines",
        "no" + chr(0xA0),
        "end" + chr(0x85),
        chr(0x130) + "n",
    ],
    *[
        "end" + chr(0x2028),
        "end" + chr(0x2029),
        chr(0x212A) + "elvin",
        chr(0xFEFF) + "mark",
    ],
]


def utc_datetime(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=UTC)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.made: list[dict] = []

    def pick(self, *choices):
        return self.random.choice(choices)

    def skewed(self, hot_key, other_keys):
        """Return ``hot_key`` a third of the time, otherwise another key or occasionally null."""
        sample = self.random.random()
        return (
            hot_key
            if sample < 1 / 3
            else None if sample > 0.93 else self.pick(*other_keys)
        )

    def near(self, *base_times: datetime) -> datetime:
        """Return a nearby time on a five-minute grid, so ties and exact boundaries are common."""
        jitter = timedelta(milliseconds=self.pick(0, 0, 0, 0, 1, -1))
        return (
            self.pick(*base_times)
            + timedelta(minutes=5 * self.random.randint(-30, 30))
            + jitter
        )

    def amount(self) -> float | None:
        return self.pick(
            None, 0.0, -0.0, -40.25, 1000.0, 999.99, 9e6, *[90.0, 110.5, 100.1] * 12
        )

    def address(self) -> dict | None:
        contact = self.pick(None, "", "000", *(f"55501{n:02d}" for n in range(90)))
        street = self.pick(
            None, "1 Mill Lane", "1 Mill Lane", '2 "Oak"\nRow \U0001f3e0 ":-0.0,'
        )
        city = self.pick(None, "Marsh", "Marsh")
        state = self.pick(None, "N", "S")
        address = dict(
            zip(ADDRESS.names, [street, city, state, "01", contact], strict=True)
        )
        return self.pick(None, None, dict.fromkeys(ADDRESS.names), address, address)

    def item(self) -> dict | None:
        price = self.pick(None, 10.0, 10.0, 10.004, 9.5, 12.0)
        quantity = self.pick(None, -1, 0, 1, 2, 2)
        total_value = (
            self.pick(None, 5.0) if None in (price, quantity) else price * quantity
        )
        line_item = {
            "ItemCode": self.skewed("A", ITEM_CODES),
            "ItemDescription": self.pick(None, "rake"),
            "ItemPrice": price,
            "ItemQty": quantity,
            "TotalValue": total_value,
        }
        return self.pick(None, *[line_item] * 12)

    def invoice(self, base_time: datetime) -> dict:
        if self.made and self.random.random() < 0.4:
            return self.pick(
                self.made[0], self.pick(*self.made), self.pick(*self.made[-9:])
            )
        items = [self.item() for _ in range(self.pick(0, 1, 2, 3, 4, 7))]
        created_ms = int(self.near(base_time).timestamp() * 1000 + 0.5)
        values = [
            self.skewed(HOT_NUMBER, ["", "41", *(f"N{n}" for n in range(300))]),
            self.pick(*EDGE_CASE_TIMESTAMPS, *[created_ms] * 60),
            self.skewed(HOT_STORE, STORE_IDS),
            self.pick(None, "P1", "P1", "P1", "P2"),
            self.pick(None, "", "C1"),
            self.pick(None, "GUEST"),
            self.skewed(HOT_CARD, ["", *(f"CARD-{n}" for n in range(70))]),
            self.amount(),
            self.pick(None, 9, *[len(items)] * 5),
            self.pick(None, "CARD", "card", "CASH"),
            *(self.amount() for _ in range(4)),
            self.pick(None, "HOME", "HOME", "home", "COUNTER"),
            self.address(),
            self.pick(None, *[items] * 9),
        ]
        self.made.append(dict(zip(INVOICE_FIELDS, values, strict=True)))
        return self.made[-1]

    def text(self, base_time: datetime) -> str:
        """Return an invoice as JSON with randomized formatting, occasionally malformed."""
        sample = self.random.random()
        if sample < 0.08:
            return self.pick(*INVALID_LINES)
        overrides = (
            self.pick(*TYPE_MISMATCH_OVERRIDES)
            if sample < 0.16
            else self.pick(*VALID_OVERRIDES) if sample < 0.3 else {}
        )
        fields = list((self.invoice(base_time) | overrides).items())
        self.random.shuffle(fields)
        payload = {
            name: (
                self.pick(0.0, -0.0, 0)
                if isinstance(value, float) and value == 0
                else value
            )
            for name, value in fields
            if value is not None or self.pick(True, False)
        }
        separators = self.pick((",", ":"), (" , ", " : "))
        return json.dumps(
            payload, ensure_ascii=self.pick(True, False), separators=separators
        )

    def text_files(self) -> list[tuple]:
        def generate_text() -> str:
            parts = (
                self.pick(*TEXT_FRAGMENTS) for _ in range(self.pick(0, 1, 40, 200))
            )
            return (
                "".join(part + self.pick(" ", " ", ".", ". ") for part in parts)
                + "last"
            )

        days = utc_datetime(3, 3), utc_datetime(3, 6), utc_datetime(3, 9, 12)
        files = [(self.near(*days), generate_text()) for _ in range(20)]
        files += [
            (utc_datetime(3, 6), chr(0xFEFF) + "first"),
            (utc_datetime(3, 11), "12 ."),
            files[0],
        ]
        return [(-1 - n, *file) for n, file in enumerate(reversed(files))]

    def bronze_invoices(self) -> list[tuple]:
        days = (
            utc_datetime(1, 20),
            utc_datetime(2, 3),
            utc_datetime(2, 17),
            utc_datetime(2, 24),
        )
        timestamps = (self.near(*days) for _ in range(400))
        return [
            (-1 - n, ts, *self.invoice(ts).values()) for n, ts in enumerate(timestamps)
        ]

    def invoice_file_lines(self) -> list[tuple]:
        timestamps = [
            utc_datetime(3, 17),
            utc_datetime(3, 8, 12),
            utc_datetime(3, 9),
            utc_datetime(3, 10),
            *[utc_datetime(3, 13)] * 2,
        ]
        timestamps.append(utc_datetime(3, 13, 12))
        lines = [
            (-1 - n, line_no, ts, self.text(ts))
            for n, ts in enumerate(timestamps)
            for line_no in range(1, 45)
        ]
        redelivered_lines = [
            (-40, line_no, utc_datetime(3, 20), text)
            for n, line_no, _, text in lines
            if n == -2
        ]
        bom_line = (
            -50,
            2,
            utc_datetime(3, 4),
            chr(0xFEFF) + '{"InvoiceNumber":"N2","CESS":"","Mark":1}',
        )
        return [*lines, *redelivered_lines, (-50, 1, utc_datetime(3, 4), " "), bom_line]

    def topic_messages(self) -> list[tuple]:
        rows = []
        for partition, count, offset in (
            (100, 180, 2**31 - 9),
            (101, 110, 0),
            (102, 15, 7),
        ):
            for n in range(count):
                is_early = n < count / 2 and partition != 102
                ts = self.near(
                    utc_datetime(3, 8, 12) if is_early else utc_datetime(3, 13)
                )
                offset += self.pick(1, 1, 1, 2, 400_000)
                key = self.skewed(HOT_STORE, STORE_IDS)
                value = self.pick(None, b"\xfe\x00junk", *[self.text(ts).encode()] * 30)
                topic = self.pick("Invoices", "till_heartbeats", *["invoices"] * 14)
                key = None if key is None else key.encode()
                rows.append((key, value, topic, partition, offset, ts, self.pick(0, 1)))
        return rows

    def bronze_messages(self) -> list[tuple]:
        def generate_row() -> tuple:
            ts = self.near(utc_datetime(3, 1), utc_datetime(4, 1))
            value = self.pick(
                None, dict.fromkeys(INVOICE_FIELDS), *[self.invoice(ts)] * 8
            )
            return (
                self.skewed(HOT_STORE, STORE_IDS),
                value,
                self.pick("invoices", "old"),
                ts,
            )

        rows = [generate_row() for _ in range(120)]
        return rows + rows[:25] + [(*rows[0][:2], "zeta", rows[0][3])]

    def stores(self) -> list[tuple]:
        return [
            ("S1", "Marsh", "N", "kiosk"),
            ("", None, None, None),
            ("S8", "Marsh", "S", None),
        ]

    def item_prices(self) -> list[tuple]:
        price_changes = [
            (utc_datetime(1, 20), 10.0),
            (utc_datetime(2, 3), None),
            (utc_datetime(2, 17), 12.0),
        ]
        return [
            (item_code, *change)
            for item_code in ITEM_CODES[::2]
            for change in price_changes
        ]

    def erasure_requests(self) -> list[tuple]:
        cards = [HOT_CARD, HOT_CARD, "CARD-1", "card-2", "CARD-3 ", "", None]
        return [(-1 - n, card, utc_datetime(3, 9)) for n, card in enumerate(cards)]


def _lowercase_keys(value):
    if isinstance(value, dict):
        return {key.lower(): _lowercase_keys(child) for key, child in value.items()}
    return (
        [_lowercase_keys(child) for child in value]
        if isinstance(value, list)
        else value
    )


def write_recording(
    output_dir: Path, base_dir: Path, seed: int = 1, keep_base_rows: bool = True
) -> str:
    """Write edge-case rows using the base recording's schemas, including its rows by default."""
    generator = _EdgeCaseGenerator(seed)
    for name in RECORDED_COLUMNS:
        base_table = pq.read_table(base_dir / f"{name}.parquet")
        columns = base_table.column_names
        rows = [
            dict(zip(columns, row, strict=True)) for row in getattr(generator, name)()
        ]
        generated_table = pa.Table.from_pylist(_lowercase_keys(rows), base_table.schema)
        table = (
            pa.concat_tables([generated_table, base_table])
            if keep_base_rows
            else generated_table
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_recording(output_dir: Path, base_dir: Path) -> str:
    """Write empty tables with the schemas of the recording in ``base_dir``."""
    for name in RECORDED_COLUMNS:
        schema = pq.read_schema(base_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
