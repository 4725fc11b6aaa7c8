"""Small source tables for tests. All values are synthetic, including the deliberately corrupted text."""

import random
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tablewash.jobs.ingest import LAYOFFS_CSV, RETAIL_CSV
from tablewash.sources.tables import TABLES

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
ACUTE = "\N{COMBINING ACUTE ACCENT}"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def add_file(folder: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_source(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table in TABLES:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def make_layoff(src_id: int, **overrides) -> dict:
    return {
        "src_id": src_id,
        "company": "Acme",
        "location": "Oslo",
        "industry": "Travel",
        "total_laid_off": 100,
        "percentage_laid_off": "0.1",
        "date_text": "3/6/2023",
        "stage": "Seed",
        "country": "Norway",
        "funds_raised_millions": 50,
        "loaded_at": datetime(2023, 3, 7),
        **overrides,
    }


def make_sale(transaction_id: int | None, **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "date_text": "2023-01-05",
        "customer_id": "C1",
        "gender": "Female",
        "age": 30,
        "product_category": "Toys",
        "quantity": 2,
        "price_per_unit": Decimal("10.00"),
        "total_amount": Decimal("20.00"),
        "loaded_at": datetime(2023, 1, 6),
        **overrides,
    }


_LOAD_TIMES = [
    datetime(2023, 3, 13, 23, 59, 59, 999999) + timedelta(microseconds=offset)
    for offset in (0, 1, 10**13)
]
_LAYOFF_VALUES = {
    "company": [
        *(
            "Acme",
            "ACME",
            "Ácme",
            f"A{ACUTE}cme",
            " Acme",
            "Acme\t",
            "Acm",
            "Acne",
            "Acme Cargo",
            "Acme  Cargo Line",
        ),
        *(
            "Ada",
            "adá",
            f"A{ACUTE}daro",
            " Ada",
            "Straße",
            "STRASSE",
            "Ørsted",
            "orsted",
            "O'Neil",
            "O’Neil",
        ),
        *(
            'Say "Hi", Inc.',
            "株式会社",
            "Ёлка",
            "ЕЛКА",
            "a\\b",
            "${x}",
            "Note " * 300,
            "",
            " ",
            None,
        ),
    ],
    "location": [
        "Oslo",
        "OSLO",
        "Oslo ",
        "Köln",
        "KÃ¶ln",
        " KÃƒÂ¶ln",
        "MalmÃ¶",
        "Lâ€™Isle",
        "Ã",
        "Łódź",
        "lodz",
        "",
        None,
    ],
    "industry": [
        "Travel",
        "travel",
        "Retail ",
        "Crypto",
        "CRYPTOGRAPHY",
        "Crýpto X",
        " Crypto",
        "",
        " ",
        None,
        None,
    ],
    "total_laid_off": [100, 7, 0, -1, INT_MAX, INT_MIN, None, None],
    "percentage_laid_off": ["0.1", "0.10", "n/a", "N/A", "0", "-1.5", "", None, None],
    "date_text": [
        *(
            "3/6/2023",
            "03/06/2023",
            "11/16/2022",
            "2/29/2024",
            "2/29/2023",
            "13/1/2023",
            "3/6/23",
            "2023-03-06",
        ),
        *(
            " 3/6/2023",
            "3/6/2023\n",
            "3/6/2023 (est.)",
            "1/1/0000",
            "1/1/1500",
            "٣/٦/٢٠٢٣",
            "",
            None,
        ),
    ],
    "event_date": [date(2023, 3, 6), date(2022, 11, 16), date(2020, 1, 1), None],
    "stage": ["Seed", "seed", " Seed", "", None],
    "country": [
        "Norway",
        "NORWAY",
        "Norway.",
        "Norway..",
        "Norway. ",
        "Norway .",
        "Perú",
        ".",
        "",
        None,
    ],
    "funds_raised_millions": [50, 500, 0, -3, INT_MAX, None],
    "loaded_at": _LOAD_TIMES,
}
_AMOUNTS = [
    *map(
        Decimal,
        (
            "10.00",
            "20.00",
            "20.01",
            "20.02",
            "1.00",
            "1.01",
            "0",
            "-20.00",
            "9999999999.99",
        ),
    ),
    None,
]
_RETAIL_VALUES = {
    "transaction_id": [*range(60), 2**63 - 1, None, None, None],
    "date_text": [
        *(
            "2023-01-05",
            "2023-1-5",
            "2024-02-29",
            "2023-02-29",
            "0000-00-00",
            "23-01-05",
            "2023/01/05",
        ),
        *("2023-01-05 00:00:00", "", None),
    ],
    "customer_id": [
        "WALK-IN",
        "WALK-IN",
        "walk-in",
        "C1",
        "c1",
        "C1 ",
        *(f"K{n}" for n in range(20)),
        "",
        None,
    ],
    "gender": ["Female", "FEMALE", "Male", "Male ", "", None],
    "age": [17, 18, 25, 26, 44, 45, 59, 60, -1, INT_MAX, INT_MIN, None],
    "product_category": ["Toys", "toys", "Décor", "Decor", "", None],
    "quantity": [1, 2, 0, -2, None],
    "price_per_unit": _AMOUNTS,
    "total_amount": _AMOUNTS,
    "loaded_at": _LOAD_TIMES,
}
_TEXT_FIELDS = [
    "Acme",
    " Acme ",
    "",
    '""',
    "NULL",
    '"NULL"',
    "null",
    '"a,b"',
    '"say ""hi"""',
    '","',
    "Köln",
    "a\\b",
]
_NUMBER_FIELDS = [
    "5",
    "-5",
    "007",
    '"12"',
    "",
    '""',
    "NULL",
    "-0",
    "2147483647",
    "0" * 45 + "1",
]
_MALFORMED_FIELDS = [
    'a"b',
    '"open',
    '"a" ',
    "a,b",
    "+5",
    " 5",
    "1e3",
    "1.5",
    "1.",
    "1.234",
    "2147483648",
    "9" * 11,
    "9" * 19,
    "٣",
]


def _generate_similar_rows(
    rng: random.Random, values: dict[str, list], count: int
) -> list[dict]:
    """Generate random rows with many near-duplicates: most copy an earlier row and resample up to two columns."""
    rows = []
    for index in range(count):
        resampled_columns = (
            list(values)
            if index % 4 == 0
            else rng.sample(list(values), rng.randrange(3))
        )
        rows.append(
            {
                **(rng.choice(rows) if rows else {}),
                **{name: rng.choice(values[name]) for name in resampled_columns},
            }
        )
    return rows


def _generate_csv_lines(rng: random.Random, layout, count: int) -> list[dict]:
    lines = []
    for index in range(count):
        fields = [
            rng.choice(_TEXT_FIELDS if data_type == "string" else _NUMBER_FIELDS)
            for data_type in layout.columns.values()
        ]
        if index % 2:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
        lines.append(
            ",".join(rng.choice([fields] * 17 + [fields[:-1], [], layout.header]))
        )
    return [
        {
            "line_id": 3 * n,
            "file_name": f"file-{n // 100}.csv",
            "line_no": n % 100 + 1,
            "line_text": text,
        }
        for n, text in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with nulls, variants, boundary values and duplicates.

    About a third of each event table is a single repeated row.
    """
    rng = random.Random(seed)
    events = _generate_similar_rows(rng, _LAYOFF_VALUES, 900)
    raw_rows = events[::2] + [make_layoff(0, industry=None)] * 225
    raw_rows += [
        make_layoff(0, industry=None, date_text=text)
        for text in _LAYOFF_VALUES["date_text"]
    ]
    src_ids = rng.sample(range(-(2**61), 2**61), len(raw_rows))
    industry_overrides = [
        ("ACNE", "Games"),
        ("acne", "Gaming"),
        ("O'Neil", "Pubs"),
        (" Ada", "Padded"),
        ("Nobody", "Nothing"),
    ]
    location_fixes = [("KÃ¶ln", "Koeln"), ("kã¶ln", "Köln"), ("Köln", "Cologne")]
    return {
        "layoffs_raw": [
            {**row, "src_id": src_id} for row, src_id in zip(raw_rows, src_ids)
        ],
        "layoffs_history": events[1::2] + [make_layoff(0, event_date=None)] * 225,
        "retail_raw": _generate_similar_rows(rng, _RETAIL_VALUES, 400)
        + [make_sale(1, customer_id="WALK-IN")] * 200,
        "layoffs_lines": _generate_csv_lines(rng, LAYOFFS_CSV, 300),
        "retail_lines": _generate_csv_lines(rng, RETAIL_CSV, 300),
        "industry_overrides": [
            dict(zip(TABLES["industry_overrides"], (n, *entry)))
            for n, entry in enumerate(industry_overrides)
        ],
        "location_fixes": [
            dict(zip(TABLES["location_fixes"], (n, *entry)))
            for n, entry in enumerate(location_fixes)
        ],
    }
