"""Randomized synthetic source extracts with a high rate of edge cases and dirty data.

Covers IDs that differ only in case or padding, null and extreme values, boundary dates, duplicate
rows, and key skew: one customer and one product have very long change histories.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

_CODE_TABLES = {
    "store_regions": [
        ("R1", "North"),
        ("R2", "North"),
        ("R3", None),
        ("LONG", "A" * 16),
    ],
    "retail_stores": [
        ("S1", "01234", "R1"),
        ("S2", "01999", "R1"),
        ("s2", "7", "R2"),
        ("S3", "", "R3"),
        ("S4", None, "R2"),
        ("", "770011", "R3"),
        ("S5", "01234", None),
        ("S6", "01234", "R9"),
    ],
    "product_vendors": [
        ("V1", "Acorn"),
        ("V2", "Acorn"),
        ("V3", None),
        ("V4", "Unused"),
    ],
    "product_categories": [
        ("F", "Footwear"),
        ("FC", "Footwear Care"),
        ("f", "footwear"),
        ("N", None),
    ],
}
_CUSTOMERS = ["walk-in", "", "c1 ", "C1", "kunde-ä", *(f"c{n}" for n in range(25))]
_PRODUCTS = ["best", "", "P1", "Ａ", "\U0001f3d5", *(f"p{n}" for n in range(25))]
_NAMES = [
    "Ann",
    "ann",
    " Ann",
    "Ann\t",
    "Éa",
    "éa",
    "Éa",
    "",
    None,
    "Bo\n" + "\U0001f3d5" * 13,
]
_ZIPS = ["01234", "01000", " 01234", "7", "77001", "770011", "", None]
_PRICES = [
    None,
    *map(Decimal, ["0.00", "0.01", "10.05", "25.00", "50.00", "100.00", "99999.99"]),
]
_UNITS = [None, 0, -1, -3, 1, 1, 1, 2, 2, 4, 7, 400]
_EDGE_DAYS = [
    None,
    date(1000, 1, 1),
    date(2012, 12, 31),
    date(2013, 1, 1),
    date(2023, 12, 25),
    date(2024, 2, 29),
    date(2025, 1, 1),
    date(2029, 6, 5),
    date(2029, 6, 6),
    date(9999, 12, 31),
]
_EDGE_TIMES = [
    datetime(2022, 12, 31, 23),
    datetime(2024, 9, 29, 2, 30),
    datetime(2024, 12, 21, 23, 59, 59, 999999),
    datetime(2024, 12, 22),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 2),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_extract_time():
        if rng.random() < 0.25:
            return choice(_EDGE_TIMES)
        return datetime(2024, 12, 31, 23) - timedelta(
            hours=12 * rng.randrange(choice([30, 400]))
        )

    def random_txn_date():
        if rng.random() < 0.12:
            return choice(_EDGE_DAYS)
        return date(2024, 12, 31) - timedelta(days=rng.randrange(choice([14, 200])))

    def generate_history(ids, *column_domains):
        """Yield versions of each ID that change at most one column; the first ID is a hot key."""
        for entity_id in ids:
            values = [choice(domain) for domain in column_domains]
            n_extracts = 200 if entity_id == ids[0] else rng.randint(1, 6)
            for extracted_at in sorted(
                {random_extract_time() for _ in range(n_extracts)}
            ):
                column_index = rng.randrange(len(column_domains))
                values[column_index] = choice(column_domains[column_index])
                yield entity_id, *values, extracted_at

    def generate_headers(tids):
        stores = (
            [row[0] for row in _CODE_TABLES["retail_stores"]]
            + ["S1"] * 6
            + [" S1", None]
        )
        customers = [*_CUSTOMERS, *["walk-in"] * 12, "unknown", None]
        return [
            (
                tid,
                choice(customers),
                choice(stores),
                random_txn_date(),
                random_extract_time(),
            )
            for tid in tids
        ]

    def generate_line_items(tids, *extra_key_domains):
        products = [*_PRODUCTS, *["best"] * 10, "unknown"]
        keys = {
            (choice(products), tid, *map(choice, extra_key_domains))
            for tid in [*tids, "no header"]
            for _ in range(rng.randrange(choice([5, 5, 5, 14])))
        }
        units = [*_UNITS * 8, 2**31 - 1]
        return [(*key, choice(units), random_extract_time()) for key in sorted(keys)]

    vendors = ["V1", "V2", "V3"] * 4 + ["V9", None]
    categories = ["F", "F", "FC", "f", "N"] * 3 + ["F ", None]
    sale_ids = [f"t{n}" for n in range(300)]
    rental_ids = [f"t{n}" for n in range(260, 420)]
    sale_headers = generate_headers(sale_ids)
    feeds = {
        "customer_accounts": generate_history(_CUSTOMERS, _NAMES, _ZIPS),
        "sale_products": generate_history(
            _PRODUCTS[:24], _NAMES, _PRICES, vendors, categories
        ),
        "rental_products": generate_history(
            _PRODUCTS[:5] + _PRODUCTS[12:],
            _NAMES,
            vendors,
            categories,
            _PRICES,
            _PRICES,
        ),
        "sale_transactions": sale_headers,
        "rental_transactions": sale_headers[260:280]
        + generate_headers(rental_ids[20:]),
        "sold_lines": generate_line_items(sale_ids),
        "rented_lines": generate_line_items(
            rental_ids, ["D", "W"] * 6 + ["d", "W ", "M", ""]
        ),
    }
    for name, rows in feeds.items():
        distinct_rows = list(rows)
        feeds[name] = distinct_rows + rng.choices(
            distinct_rows, k=len(distinct_rows) // 5
        )
        rng.shuffle(feeds[name])
    versions = _generate_legacy_product_history(rng, feeds["sale_products"])
    legacy_tables = {
        "staged_products": versions,
        "staged_facts": _generate_legacy_facts(rng, versions),
    }
    return {**_CODE_TABLES, **feeds, **legacy_tables}


def _generate_legacy_product_history(
    rng: Random, sale_products: list[tuple]
) -> list[tuple]:
    """Generate an inconsistent product history in which some current rows match the catalogue."""
    choice = rng.choice
    dates = [
        None,
        date(2012, 1, 1),
        date(2013, 1, 1),
        date(2016, 12, 30),
        date(2016, 12, 31),
    ]
    dates += [date(2017, 1, 1), date(2017, 1, 2), date(2024, 12, 31), date(2030, 1, 1)]
    versions = [
        (
            choice(_PRODUCTS[:16] + ["best"] * 6),
            choice(["Sales", "Rental"]),
            choice(["Ann", "ann"]),
        )
        + ("V1", "Acorn", "F", choice(["Footwear", "Footwear", "Shoes"]))
        + (choice(dates), choice(dates), choice(["C", "N", "N", "c", None]))
        for _ in range(120)
    ]
    vendors = dict(_CODE_TABLES["product_vendors"])
    categories = dict(_CODE_TABLES["product_categories"])
    latest_by_product = {
        row[0]: row for row in sorted(sale_products, key=lambda row: row[-1])
    }
    for product, name, _, vendor, category, _ in list(latest_by_product.values())[::2]:
        values = (name, vendor, vendors.get(vendor), category, categories.get(category))
        if None not in values:
            versions.append(
                (product, "Sales", *values, choice(dates), date(2030, 1, 1), "C")
            )
    surrogate_keys = sorted(rng.sample(range(1, 2**33), len(versions)))
    return [
        (key, *version, rng.random() < 0.8, datetime(2022, 12, 30))
        for key, version in zip(surrogate_keys, versions, strict=True)
    ]


def _generate_legacy_facts(rng: Random, versions: list[tuple]) -> list[tuple]:
    """Generate facts from a small pool of transaction IDs so that most line items are duplicated.

    Some of them also appear in the source extracts.
    """
    choice = rng.choice
    product_keys = [row[0] for row in versions] + [None, -1] * 5
    dates = [
        None,
        date(2011, 1, 1),
        date(2013, 1, 1),
        date(2016, 12, 31),
        date(2024, 12, 30),
    ]
    return [
        (
            key,
            f"t{rng.randrange(255, 270)}",
            choice(["Sales", "Daily Rental", "Weekly Rental"]),
        )
        + (
            choice(product_keys),
            choice(["c1", None]),
            choice(["S1", None]),
            choice(dates),
            choice([-1, 0, 2]),
        )
        + (
            choice([Decimal("-0.05"), Decimal("9999999.99")]),
            key % 5 > 0,
            datetime(2022, 12, 30),
        )
        for key in rng.sample(range(1, 2**33), 900)
    ]
