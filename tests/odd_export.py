"""Generate a small export covering the edge cases the schemas allow. All people and malformed files are synthetic.

Values have low cardinality so that ties, duplicates, nulls and late-arriving records occur in every combination.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from martwright.entities import CUSTOMERS, SALES
from tests.support import (
    EXPORTED_TABLES,
    Record,
    make_arrow_table,
    csv_text,
    customer,
    sale,
)

# The second run falls in New York's daylight saving time gap; the third falls exactly on the retention cutoff.
RUN_TIMES = [
    datetime(2024, 10, 1, 6, 0, 0, 250),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 13, 12),
    datetime(2025, 3, 20, 11, 30),
    datetime(2025, 3, 20, 11, 55),
]

FILE_NAMES = [
    "{}_1.csv",
    "{}_2.csv",
    "{}_logged.csv",
    "_{}.csv",
    ".{}%5F.csv",
    "%5F{}.csv",
    "{} 10:30.csv",
    "{}+50% [a,b] {{x}}*?#é=1.csv",
    "{}%20\\.csv",
    "{}.CSV",
    "old/{}.csv",
    "day=1/{}.csv",
    "{}.csv.tmp",
]

MALFORMED_LINES = [
    " ",
    "1,2,3",
    "1,1,1,1,2025-02-30,1,1,,,",
    "1,1,1,1,2025-1-2,1e3,1,,,",
    "1,1,1,1,,99999999.995,1,,,",
    "9223372036854775808,1,1,1,,1,1,,,",
    "1,+1,1,1,,1,1,,,",
    "1,1,1,1,,1,1,,,2025-01-01 24:00:00",
    '7,"Ada, Jr.","O""Neil",NULL,"2024-01-01","NULL",',
    '7,"Ada"x,Stone,,2024-01-01,,',
    '7,"Ada,Stone,,2024-01-01,,',
]


def random_sale(rng: Random, keys: int = 150) -> Record:
    choice = rng.choice
    return sale(
        choice([None, 1, 1, *[rng.randrange(-2, keys)] * 9]),
        choice([None, *range(1, 8), *range(1, 8), 9000]),
        customer_id=choice([None, 1, 1, 1, *[rng.randrange(30)] * 8]),
        product_id=choice([None, *range(10, 17)]),
        store_id=choice([None, *[20] * 8, 21]),
        sale_date=choice(
            [
                None,
                date(1970, 1, 1),
                *[date(2024, 12, 31), date(2025, 1, 1), date(2025, 3, 1)] * 4,
            ]
        ),
        amount=choice([None, -7, -5, 0, 5, "5.01", 80, "99999999.99"]),
        discount_applied=choice([None, -1, 0, *[5, "0.01", "999.99"] * 4]),
        region=choice(
            [None, "Europe", "Europe", "europe ", "Asia", "\uff5e", "\U0001f30d"]
        ),
        data_source=choice([None, "pos", "partner_feed", "null"]),
        file_name=choice(["sales_logged.csv", "customers_logged.csv", "lost.csv"]),
        load_time=choice(RUN_TIMES),
    )


def random_customer(rng: Random, keys: int = 25) -> Record:
    choice = rng.choice
    email = choice(["{}@x.invalid", " {}@X.INVALID "]).format(rng.randrange(150))
    return customer(
        choice([None, 1, *[rng.randrange(-1, keys)] * 9]),
        choice([None, *[-30, 0, 23.5, 24, 3000] * 2]),
        first_name=choice([None, "ada", " ", "null", "d'ANNA-lee  élan", "жАННА"]),
        last_name=choice(["Stone", "stone", " \U0001f33fb"]),
        email=choice([None, "", "no at sign", *[email] * 7]),
        registration_date=choice([None, *[date(2024, 1, 31), date(2025, 2, 1)] * 5]),
        country=choice([None, "Freedonia", "Sylvania"]),
        file_name=choice(["customers_logged.csv", "once.csv"]),
        load_time=choice(RUN_TIMES[1:]),
    )


def random_csv_text(rng: Random, file_name: str) -> str:
    entity, make_record = (
        (SALES, random_sale)
        if "sales" in file_name.lower()
        else (CUSTOMERS, random_customer)
    )
    lines: list = [make_record(rng, 40) for _ in range(rng.choice([0, 8, 20, 20]))]
    lines += rng.choice([[], [], [""], [], [rng.choice(MALFORMED_LINES)]])
    rng.shuffle(lines)
    text = csv_text(entity, *lines)
    without_header = text.partition("\n")[2]
    return rng.choice(
        [
            text,
            text,
            text.replace("\n", "\r\n"),
            f"\ufeff{text}",
            text[:-1],
            without_header,
        ]
    )


def write_edge_case_export(output_dir: Path, seed: int = 1) -> Path:
    rng = Random(seed)
    names = [
        template.format(entity_name)
        for template in FILE_NAMES
        for entity_name in ("sales", "customers")
    ]
    names += ["Customers_SALES.csv", "x.csv"]
    files = [
        (name, random_csv_text(rng, name)) for name in names + rng.sample(names, 12)
    ]
    files += [
        ("sales_empty.csv", ""),
        ("customers_empty.csv", ""),
        ("sales_copy.csv", files[0][1]),
        ("sales_blank_first.csv", "\n" + csv_text(SALES, sale(1))),
        ("sales_damaged.csv", csv_text(SALES, sale(1), *MALFORMED_LINES)),
        (
            "customers_quoted.csv",
            csv_text(CUSTOMERS, MALFORMED_LINES[-3], '8,"",a"b,x\ry,,,'),
        ),
        ("customers_turned.csv", " , ".join(reversed(CUSTOMERS.columns)).upper()),
        files[1],
        *[
            (name, csv_text(SALES, sale(777)))
            for name in ("", "old", "../sales.csv", "./sales.csv", "sales_1.csv/x")
        ],
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "file_name": name,
            "landed_at": datetime(2025, 4, 29) + timedelta(days=rng.randrange(4)),
            "csv_text": text,
        }
        for upload_id, (name, text) in enumerate(files)
    ]
    logged_files = [
        "sales_logged.csv",
        "sales_logged.csv",
        "customers_logged.csv",
        "once.csv",
        "gone.csv",
    ]
    load_log = [
        {"file_name": name, "load_time": rng.choice(RUN_TIMES[:2])}
        for name in logged_files
    ]
    role_regions = [("EUROPE", "Europe")] * 2
    role_regions += [
        ("EUROPE", None),
        (None, "Asia"),
        ("ACCOUNTADMIN", "Asia"),
        ("it's {x}", "Asia"),
    ]
    grants = [
        {"role_name": role, "allowed_region": region} for role, region in role_regions
    ]
    sales = [random_sale(rng) for _ in range(1500)]
    customers = [random_customer(rng) for _ in range(120)]
    return write_export(
        output_dir,
        sales + sales[:100],
        customers + customers[:10],
        uploads,
        load_log,
        grants,
    )


def write_export(output_dir: Path, *tables: list[Record]) -> Path:
    for spec, rows in zip(EXPORTED_TABLES, tables, strict=True):
        pq.write_table(
            make_arrow_table(spec, rows), output_dir / f"{spec.name}.parquet"
        )
    return output_dir
