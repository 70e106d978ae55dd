"""Builders for small shop datasets used in tests. All data is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.sources.tables import SCHEMAS
from tillwise.sources.uploads import LAYOUTS

Rows = Sequence[Mapping[str, object]]

# Synthetic raw values with deliberately inconsistent or malformed formatting.
DIRTY_DATES = (
    *(
        "2020-03-04",
        "04/03/2020",
        "29-02-2020",
        "  2024-12-31 ",
        "01/01/2015",
        "2026-01-01",
    ),
    *(
        "31/02/2020",
        "29-02-2021",
        "4/3/2020",
        "2020-03-04 10:00",
        "2020-03-04\t",
        "20200304",
    ),
    *(
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
        "२०२०-०३-०४",
        "",
        " ",
        None,
    ),
)
DIRTY_AMOUNTS = (
    *(
        "1014.10",
        "₹1,25,000.50",
        "Rs. 499",
        "INR 12.00",
        "7 INR",
        "-₹250",
        "+3.005",
        "-3.005",
    ),
    *(
        "0",
        "0.004",
        "999999999999999.995",
        "1234567890123456",
        "1e3",
        "NaN",
        "(12.00)",
        "5.",
    ),
    *(
        ".5",
        "rs. 4",
        "₹\u00a0499",
        "४९९",
        "on request",
        "12\t",
        "10.01",
        "10.02",
        "",
        None,
    ),
)
DIRTY_LABELS = (
    *(
        "HIGH",
        "high",
        "  Next   day ",
        "hi",
        "exprès",
        "High\t",
        "next\u00a0day",
        "std",
        "NORMAL",
    ),
    *("urgnt", "   ", "", None),
)
BROKEN_LINES = (
    *(
        "",
        "   ",
        "\t",
        "TOTAL,3 rows",
        '17,"cut off, he',
        "1,2,3,4,5,6,7,8",
        ",,",
        ",,,,",
        "#REF",
    ),
    *(
        '18,2020-03-04,"1,200',
        "19,2020-03-04,a\\b",
        "order_id,date_raw,amount_raw",
        "," * 30_000,
    ),
)


def write_shop(output_dir: Path, **tables: Rows) -> str:
    """Write all shop tables as Parquet. Omitted tables are empty and omitted fields are null."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name, schema_ddl in SCHEMAS.items():
            conn.execute(
                f"CREATE TABLE {name} ({schema_ddl.replace('timestamp', 'timestamptz')})"
            )
            schema = conn.table(name).to_arrow_table().schema
            arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet", row_group_size=500
            )
    return str(output_dir)


def line(order_id: int, order_date: date, **fields: object) -> dict[str, object]:
    """Build an order line with ``loaded_at`` defaulting to noon UTC on the order date."""
    loaded_at = datetime.combine(order_date, time(12), UTC)
    return {
        "order_id": order_id,
        "order_date": order_date,
        "loaded_at": loaded_at,
        **fields,
    }


def month(offset: int, start_year: int = 2015) -> date:
    """Return the first day of the month ``offset`` months after January of ``start_year``."""
    return date(start_year + offset // 12, offset % 12 + 1, 1)


def make_monthly_tables(
    values_by_brand: Mapping[str, Iterable[int | None]],
) -> dict[str, Rows]:
    """Build tables with one product per brand, using each monthly value as quantity and gross."""
    products, lines = [], []
    for product_id, (brand, values) in enumerate(values_by_brand.items()):
        products.append({"product_id": product_id, "brand": brand, "category": "Toys"})
        for t, value in enumerate(values):
            if value is not None:
                fields = {
                    "product_id": product_id,
                    "quantity": value,
                    "gross": Decimal(value),
                }
                lines.append(line(len(lines), month(t), **fields))
                lines.append(
                    line(len(lines), month(t + 1) - timedelta(1), product_id=product_id)
                )
    return {"products": products, "order_lines": lines}


def make_edge_case_tables(
    start_date: date, days: int, orders: int, seed: int = 0
) -> dict[str, Rows]:
    """Generate ``days`` days of shop data with nulls, duplicates, ties, orphan rows and hot keys."""
    rng = random.Random(seed)
    products = _generate_products(rng)
    accounts = _generate_accounts(rng)
    dates = [start_date, start_date + timedelta(days - 1)]
    dates += [start_date + timedelta(rng.randrange(days)) for _ in range(orders - 2)]
    lines = _generate_order_lines(rng, dates)
    return {
        "order_lines": lines,
        "order_headers": _generate_order_headers(rng, lines),
        "products": products,
        "customer_accounts": accounts,
        "states": [
            {
                "state_id": state_id,
                "state_name": f"State {state_id}",
                "region_name": region,
            }
            for state_id, region in enumerate(("South", "West", "North", "South"))
        ],
        "promotions": _generate_promotions(start_date, days),
        "label_aliases": [
            {"raw_label": raw, "clean_label": clean}
            for raw, clean in (("HI", "HIGH"), ("EXPRÈS", "HI"), ("NEXT DAY", "HIGH"))
        ],
        "order_extracts": _generate_extracts(rng),
        "csv_lines": _generate_csv_lines(rng),
        "demand_plans": _generate_plans(rng, dates),
    }


def _generate_products(rng: random.Random) -> Rows:
    categories = "Phones", "Décor", "é", None
    launch_dates = None, date(2018, 5, 20), date(2023, 3, 31), date(2030, 1, 1)
    return [
        {
            "product_id": product_id,
            "category": "Unpriced" if product_id == 1 else rng.choice(categories),
            "brand": rng.choice(("Avo", "AVO", "Avo ", "Bela", "Cimo", "", None)),
            "list_price": rng.choice(
                (Decimal("9.99"), Decimal(250), Decimal(18000), None)
            ),
            "weight_g": rng.choice((5, 400, 9000, None)),
            "launch_date": rng.choice(launch_dates),
        }
        for product_id in range(-1, 24)
    ]


def _generate_accounts(rng: random.Random) -> Rows:
    return [
        {
            "customer_id": customer_id,
            "segment": rng.choice(("Household", "Wholesale", "Small Business", None)),
            "state_id": rng.choice((0, 1, 2, 3, 99, None)),
        }
        for customer_id in range(-3, 90)
    ]


def _generate_order_lines(rng: random.Random, dates: Sequence[date]) -> Rows:
    amounts = (
        "0",
        "-40.5",
        "0.01",
        "499.99",
        "500",
        "500",
        "19999.99",
        "20000",
        "4100000",
        None,
    )
    lines = []
    for i, order_date in enumerate(dates):
        customer_id = rng.choice(
            (7, 7, None, 2**62, *(rng.randrange(-3, 95) for _ in range(4)))
        )
        for _ in range(rng.choice((1, 1, 2, 4))):
            product_id = rng.choice(
                (0, 0, 0, None, *(rng.randrange(26) for _ in range(6)))
            )
            gross = rng.choice(
                (*amounts, *(f"{rng.uniform(1, 900):.2f}" for _ in range(20)))
            )
            discount = rng.choice(
                ("0", "0", "0.05", "0.1", "0.33", "-0.05", "1", "1.5", None)
            )
            fields = {
                "customer_id": rng.choice((*[customer_id] * 9, 8)),
                "product_id": product_id,
                "discount": discount and Decimal(discount),
                "returned": rng.choice((False, False, True, None)),
            }
            if product_id != 1:
                fields["quantity"] = rng.choice((1, 1, 2, 2, 3, 0, -2, 500, None))
                fields["gross"] = gross and Decimal(gross)
                fields["ship_date"] = rng.choice(
                    (None, order_date + timedelta(rng.randrange(-1, 9)))
                )
            row = line(rng.choice((*[i * 37 - 100] * 5, 5)), order_date, **fields)
            row["loaded_at"] += timedelta(days=rng.choice((*[0] * 12, 1, 400)))
            lines += [row] * rng.choice((*[1] * 15, 2, 5))
    return lines


def _generate_order_headers(rng: random.Random, lines: Rows) -> Rows:
    load_times = {row["order_id"]: row["loaded_at"] for row in lines}
    load_times[10**12] = datetime(2021, 12, 31, 23, 30, tzinfo=UTC)
    revenue = dict.fromkeys(load_times, Decimal(0))
    for row in lines:
        revenue[row["order_id"]] += (row.get("gross") or 0) * (
            1 - (row["discount"] or 0)
        )
    delays = 0, 300, -300, 86_400, -86_400, 86_401, -86_401, 9_000_000
    return [
        {
            "order_id": order_id,
            "placed_at": loaded_at,
            "loaded_at": loaded_at + timedelta(seconds=rng.choice(delays)),
            "sales_channel": rng.choice(("app", "web", None)),
            "payment_raw": rng.choice(DIRTY_LABELS),
            "delivery_fee": rng.choice(
                (None, Decimal(0), Decimal("0.01"), Decimal("0.02"))
            ),
            "order_total": rng.choice((None, *[round(revenue[order_id], 2)] * 5)),
        }
        for order_id, loaded_at in load_times.items()
        if order_id % 11
    ]


def _generate_promotions(start_date: date, days: int) -> Rows:
    day_offsets = {
        "Before all": (-90, -60),
        "Opening": (-3, 4),
        "Long": (30, 70),
        "inner b": (40, 45),
        "Inner a": (40, 42),
        "Right after": (71, 71),
        "Reversed": (100, 90),
        "After a reversed one": (105, 106),
        "Open ended": (days - 5, 2_000_000),
        "After all": (days + 3, days + 9),
    }
    return [
        {
            "promo_name": name,
            "start_date": start_date + timedelta(a),
            "end_date": start_date + timedelta(b),
        }
        for name, (a, b) in day_offsets.items()
    ]


def _generate_raw_record(rng: random.Random) -> dict[str, object]:
    return {
        "order_id": rng.choice((None, 1, *(rng.randrange(150) for _ in range(4)))),
        "revision": rng.choice((1, 1, 2, 3, None)),
        "date_raw": rng.choice(DIRTY_DATES),
        "amount_raw": rng.choice(DIRTY_AMOUNTS),
        "priority_raw": rng.choice(DIRTY_LABELS),
        "note": rng.choice((None, "", ' 5" wide, a\\b ', "ज़ोमिता " * 900)),
    }


def _generate_extracts(rng: random.Random) -> Rows:
    rows = []
    for extract_id in range(300):
        received_at = datetime(2023, 11, 15, tzinfo=UTC) + timedelta(
            days=20 * rng.randrange(-4, 4)
        )
        record = {
            "extract_id": extract_id,
            "received_at": received_at,
            **_generate_raw_record(rng),
        }
        rows += [record] * rng.choice((1, 1, 1, 1, 3))
    return rows


def _generate_csv_lines(rng: random.Random) -> Rows:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    rows = []
    layout_by_file = {
        "a.csv": 1,
        "007": 1,
        "": 2,
        "_süd/50% b=c+d.csv": 2,
        "e.part1": 3,
        "future.csv": 9,
    }
    for file_name, layout in layout_by_file.items():
        columns = LAYOUTS.get(layout, LAYOUTS[1])
        records = [_generate_raw_record(rng) for _ in range(60)]
        records += [
            {**_generate_raw_record(rng), "order_id": raw_id}
            for raw_id in ("x1", " 4", "-4", "9" * 19)
        ]
        raw_lines = [
            ",".join(format_field(record[name]) for name in columns)
            for record in records
        ]
        raw_lines += [raw_lines[0], *BROKEN_LINES]
        rng.shuffle(raw_lines)
        for line_no, raw_line in enumerate([",".join(columns), *raw_lines], 1):
            metadata = {"file_name": file_name, "line_no": line_no, "layout": layout}
            rows.append({**metadata, "raw_line": raw_line})
    rng.shuffle(rows)
    return rows


def _generate_plans(rng: random.Random, dates: Sequence[date]) -> Rows:
    target_months = [day.replace(day=1) for day in dates[:12]] + [date(2031, 1, 1)]
    return [
        {
            "plan_id": plan_id,
            "product_id": rng.choice((0, 1, 2, 3, 77)),
            "planner": rng.choice(("supplier", "Supplier", "buying desk")),
            "origin_month": rng.choice((date(2018, 1, 1), date(2018, 2, 1))),
            "target_month": rng.choice(target_months),
            "planned_units": rng.choice(
                (None, Decimal(0), Decimal("2.5"), Decimal(40))
            ),
        }
        for plan_id in range(300)
    ]
