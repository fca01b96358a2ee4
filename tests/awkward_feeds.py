"""Small source tables sampled from pools of edge-case values to produce many ties and collisions.

All names, numbers and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.sources.extracts import LINE_ARCHIVE
from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    EXTRAS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)

BAD_INTEGERS = [
    None,
    "",
    " ",
    "x",
    "1.0",
    "\t3",
    "3\n",
    "٣",
    "1e1",
    "--1",
    "9223372036854775808",
]
IDS = [
    *map(str, range(1, 25)),
    *map(str, range(1, 25)),
    " 7",
    "07 ",
    "+7",
    "-2",
    "4000000000",
]
NUMBERS = [
    *(f"K{number}" for number in range(1, 30)),
    "k1",
    "K2 ",
    " K3",
    "",
    " ",
    "Ké",
    "KÉ",
]
NAMES = [
    *["Ann", "Ann", "Anna", " Ann ", "ANNE", "Änn", "Bo", "Bob\t"],
    *["", " ", None, "𝒜nn", "Ｚ" * 51],
]
ISO_DATES = [
    *["2022-01-01", "2023-03-01", "2024-02-29", "2024-09-30"] * 3,
    *[
        " 2023-03-01 ",
        "2023-02-29",
        "2023-3-1",
        "0000-01-01",
        "1500-03-01",
        "9999-12-31",
        "",
        None,
    ],
]
BIRTHDATES = [
    *["1980-05-05"] * 10,
    *[
        "1924-12-31",
        "1925-01-01",
        "2025-02-01",
        "2025-02-02",
        " 1980-05-05",
        "1980-05-05\t",
        None,
    ],
]
DIGIT_DATES = [
    *[
        "20220101",
        "20221231",
        "20230228",
        "20230301",
        "20240229",
        "20240301",
        "20240930",
    ]
    * 3,
    *[
        "20240930 ",
        " 20240930",
        "20230229",
        "0",
        "00000101",
        "09991231",
        "19000101",
        "20500101",
    ],
    *["20500102", "20250309", "+2024093", "2024-09-30", "20240930\n", None],
]
FIGURES = [
    *["1", "2", "2", "4", "4", "8"] * 4,
    *[
        "0",
        "-2",
        "-7",
        " 4 ",
        "+2",
        "70000",
        "2147483647",
        "-2147483648",
        "2147483648",
        "-1",
    ],
    *[None, None, "2.0", "x"],
]
PRODUCT_NUMBERS = [f"P{number}" for number in range(1, 9)]
CODES = ["M", "m ", " F", "S", "ſ", "R", "t", "Male", "FEMALE ", "\tM", "?", "", None]
TEXTS = ["Tents", " Tents", "Boots ", "boots", "  ", "\tSkis", None]

VALUE_POOLS = {
    "cst_id": IDS + BAD_INTEGERS,
    "cst_key": NUMBERS,
    "cst_firstname": NAMES,
    "cst_lastname": ["Lee", "Lee", "Lee", "Leo ", "Léé", "n/a", None],
    "cst_marital_status": CODES,
    "cst_gndr": CODES,
    "cst_create_date": ISO_DATES,
    "prd_id": IDS + BAD_INTEGERS,
    "prd_key": [
        *(
            f"{prefix}{number}"
            for prefix in ("AA-BB-", "CC-DD-")
            for number in PRODUCT_NUMBERS[:4]
        ),
        *(f"EE-FF-{number}" for number in PRODUCT_NUMBERS[4:]),
        *["AA_BB-P1", "AA-BB+P1", "aa-bb-p1", "AA-B", "ZZ-ZZ-P2 "],
    ],
    "prd_nm": NAMES,
    "prd_cost": FIGURES,
    "prd_line": CODES,
    "prd_start_dt": ISO_DATES,
    "prd_end_dt": ISO_DATES,
    "sls_ord_num": [
        *(f"O{number}" for number in range(30)),
        *["O0"] * 15,
        "o1",
        "O1 ",
        None,
    ],
    "sls_prd_key": [*PRODUCT_NUMBERS * 3, "p1", "P2 ", "P9", "", None],
    "sls_cust_id": [*IDS, *["1"] * 20, *map(str, range(25, 40)), *BAD_INTEGERS],
    "sls_order_dt": DIGIT_DATES,
    "sls_ship_dt": DIGIT_DATES,
    "sls_due_dt": DIGIT_DATES,
    "sls_sales": FIGURES,
    "sls_quantity": FIGURES,
    "sls_price": FIGURES,
    "cid": [
        *NUMBERS * 2,
        "NASK1",
        "NASK2",
        "nasK3",
        "NASNASK4",
        "K-5",
        "-K-6",
        "K–7",
        "NAS",
        None,
    ],
    "bdate": BIRTHDATES,
    "gen": CODES,
    "cntry": [
        *["DE", "germany "] * 4,
        "United States",
        " Peru ",
        "n/a",
        "FR ",
        " ",
        None,
    ],
    "id": ["AA_BB", "AA_BB", "CC_DD", "EE_FF", "aa_bb", "UN_US", None],
    "cat": TEXTS,
    "subcat": TEXTS,
    "maintenance": TEXTS,
}
SIZES = {
    CUSTOMERS: 50,
    PRODUCTS: 60,
    SALES: 400,
    EXTRAS: 45,
    LOCATIONS: 45,
    CATEGORIES: 8,
}

# Arrival times span the start of daylight saving time in many time zones.
FIRST_ARRIVAL = datetime(2025, 3, 7, 2, 30)


def tables(seed: int, null_keys: bool = False) -> dict[str, pa.Table]:
    """Generate all source tables. ``null_keys`` allows null business keys in the master tables."""
    rng = random.Random(seed)
    pools = dict(VALUE_POOLS)
    if null_keys:
        pools.update(
            {name: [*VALUE_POOLS[name], *[None] * 5] for name in ("cst_key", "prd_key")}
        )

    extracts = {
        feed.name: _generate_feed(rng, feed, SIZES[feed], pools) for feed in FEEDS
    }
    pools["cst_id"] = [
        *pools["cst_id"],
        *map(str, range(25, 36)),
        *map(str, range(25, 36)),
    ]
    deltas = {
        feed.delta: _generate_delta(rng, feed, pools) for feed in FEEDS if feed.delta
    }
    return {**extracts, **deltas, LINE_ARCHIVE: _generate_line_archive(rng, extracts)}


def write(folder: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write each table as a single Parquet file in ``folder`` and return the folder path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_part(
    folder: Path, tables_by_name: dict[str, pa.Table], shard_index: int, of: int
) -> str:
    """Split each table into ``of`` even shards, write one to ``folder`` and return that path."""
    for name, table in tables_by_name.items():
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        shard = table.take(pa.array(range(shard_index, len(table), of), pa.int64()))
        pq.write_table(shard, folder / f"{name}.parquet" / f"{shard_index}.parquet")
    return str(folder)


def _generate_feed(
    rng: random.Random, feed: Feed, num_rows: int, pools: dict[str, list]
) -> pa.Table:
    columns = [
        pa.array(rng.choices(pools[name], k=num_rows), pa.string())
        for name in feed.columns
    ]
    return _with_duplicates(rng, pa.table(columns, names=feed.columns))


def _with_duplicates(rng: random.Random, table: pa.Table) -> pa.Table:
    row_indices = [
        *range(len(table)),
        *rng.choices(range(len(table)), k=len(table) // 5),
    ]
    rng.shuffle(row_indices)
    return table.take(row_indices)


def _generate_delta(rng: random.Random, feed: Feed, pools: dict[str, list]) -> pa.Table:
    rows = _generate_feed(rng, feed, SIZES[feed] // 2, pools)
    num_rows = len(rows)
    arrival_times = [
        FIRST_ARRIVAL
        + timedelta(hours=12 * rng.randrange(9), microseconds=rng.choice([0, 0, 1]))
        for _ in range(num_rows)
    ]
    metadata_columns = {
        "change_id": pa.array(rng.sample(range(10 * num_rows), num_rows), pa.int64()),
        "batch_no": pa.array(rng.choices([1, 2, 5], k=num_rows), pa.int32()),
        "received_at": pa.array(arrival_times, pa.timestamp("us")),
    }
    delta = pa.table(
        {**metadata_columns, **{name: rows[name] for name in feed.columns}}
    )
    return _with_duplicates(rng, delta) if feed == SALES else delta


def _generate_line_archive(
    rng: random.Random, extracts: dict[str, pa.Table]
) -> pa.Table:
    archive_rows = [("other_feed", "other.csv", line_no, "a,b") for line_no in (1, 2)]
    for feed in FEEDS:
        header = ",".join(feed.columns)
        rows = extracts[feed.name].to_pylist()
        data_lines = [
            ",".join(value or "" for value in row.values()).replace("\n", "\r")
            for row in rows
        ]
        first_line = data_lines[0]
        malformed_lines = [
            "",
            "  ",
            "\t",
            "\r",
            header,
            f'"{first_line}',
            f"{first_line},",
            "cut",
            f"{first_line}\r\r",
        ]
        bom_file_lines = [f"\N{BYTE ORDER MARK}{header.upper()}", *data_lines[1::3]]
        files = {
            "plain.csv": [header, *data_lines[::3], *malformed_lines],
            "marked & sent=1%.csv": [f"{line}\r" for line in bom_file_lines],
            "_headless.csv": [
                rng.choice(["", first_line, f"{header} "]),
                *data_lines[2::3],
            ],
            "damaged.csv": [header, first_line, *["cut"] * rng.choice([10, 11])],
            "empty.csv": [header],
        }
        for file_name, lines in files.items():
            archive_rows += [
                (feed.name, file_name, *numbered_line)
                for numbered_line in enumerate(lines, start=1)
            ]
    rng.shuffle(archive_rows)
    return pa.table(
        list(zip(*archive_rows)), names=["feed", "file_name", "line_no", "raw_line"]
    )
