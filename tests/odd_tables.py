"""Small test tables of edge-case values. All rows are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_table

NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]

DATES = [
    "2024-02-29",
    "02/29/2024",
    "2024-03-31T23:59:59",
    "\u00a02024-01-01 00:00:00\t",
    "2024-01-01 23:59:59",
    "2018-11-04 00:30:00",
    "1969-12-31 23:59:59",
    "2023-02-29",
    "13/01/2024",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-1-5",
    "2024-01-05 10:00",
    "2024-01-05T10:00:00Z",
    "２０２４-01-05",
    "1677-12-31",
    "2262-01-01",
    "pending",
    "",
    None,
]
TOTALS = ["abc", "nan", "inf", "1d", "1,234", "1e999", "0x10", "１２", "", None]
TOTALS += ["1e3", "+5", "-.5", "5.", " 7\u3000", "-0", "0.004", "-2500"]
NAMES = [
    None,
    "",
    "\t\u2003",
    "UNKNOWN",
    "Ada",
    "ADA",
    " Ada\u00a0",
    "A  da",
    "Zoë",
    "Zoe\u0308",
]
NAMES += [
    "Ａ wide",
    "\U0001d504 astral",
    'say "hi", \\',
    "two\nlines",
    "cr\r\nlf\rend",
    "#1",
    '""',
]
TEXTS = [
    None,
    "",
    "a b c",
    "WIN win Win",
    "free\tprize\nnow",
    'an "open quote',
    "naïve café",
    "42 x_1",
]
TEXTS += [
    "привет мир",
    "🙂🙂 ok",
    "\U0001d504\U0001d505 \U0001d504",
    "lunch at noon " * 700,
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    n_rows = 240

    def sample_ids() -> list[int]:
        return rng.sample([*range(-20, 300), 2**40, 2**62], n_rows)

    def sample_values(*pools) -> list:
        """Sample a skewed column: the first value fills a third of the rows, and random draws weight pools equally."""
        values = [value for pool in pools if len(pool) < 25 for value in pool]
        values += [pools[0][0]] * (n_rows // 3)
        values += [rng.choice(rng.choice(pools)) for _ in range(n_rows - len(values))]
        return rng.sample(values, n_rows)

    def sample_floats(low: int, high: int) -> list:
        half_steps = [value / 2 for value in range(2 * low, 2 * high)]
        return sample_values(half_steps + half_steps + NON_FINITE_VALUES)

    timestamps = [
        str(datetime(2023, 1, 1) + timedelta(hours=37 * step)) for step in range(280)
    ]
    days = [date(2022, 3, 28) + timedelta(days=step) for step in range(n_rows)]
    fetch_times = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 7, 1),
    ]
    repeated_student_ids = sample_values(range(60))
    tables = {
        "invoices": {
            "row_id": sample_ids(),
            "inv_no": sample_values(
                ["A-1", " A-1", "", "\t", None], [f"B-{i}" for i in range(90)]
            ),
            "inv_date": sample_values(timestamps, DATES),
            "customer_name": sample_values(
                ["Counter"], NAMES, [f"Firm {i}" for i in range(30)]
            ),
            "document_total": sample_values(
                [f"{i * 7.13:.2f}" for i in range(1, 99)], TOTALS
            ),
            "branch": sample_values(["north", " north", "North", "", "south"]),
        },
        "share_prices": {
            "symbol": ["LONG"] * 150
            + ["FLAT"] * 40
            + ["ONE"] * 40
            + ["two"] * 8
            + ["NONE", "LATE"],
            "trade_date": days[:75] * 2
            + days[:40]
            + [days[9]] * 40
            + days[9:11] * 4
            + [days[9], date(2025, 1, 1)],
            "close_price": sample_floats(5, 40)[:150]
            + [0.1] * 40
            + sample_floats(5, 9)[:48]
            + [None, 3.0],
            "volume": sample_values([100, None]),
            "fetched_at": sample_values(fetch_times),
        },
        "messages": {
            "message_id": sample_ids(),
            "spam_label": sample_values(
                ["ham", "spam", "spam", None], ["Spam", "ham ", ""]
            ),
            "message": sample_values(
                ["free prize"], TEXTS, [f"see you w{i}" for i in range(50)]
            ),
        },
        "employees": {
            "employee_id": sample_ids(),
            "age": sample_values([30, 45, None]),
            "department": sample_values(
                ["IT", "it", " IT", "0", "", None, "Ａ", "\U0001d504"]
            ),
            "salary": sample_values([50_000, 2**50, None]),
            "years_at_company": sample_values([1, -1, None]),
            "job_satisfaction": sample_values([3, 5, None]),
            "attrition": sample_values(["No", "Yes", "Yes", "yes", "", None]),
        },
        "students": {
            "student_id": repeated_student_ids,
            "study_hours": [
                [2.5, 1, 4, 900, -900, *NON_FINITE_VALUES][i % 9]
                for i in repeated_student_ids
            ],
            "passed": [[1, 0, 1, 0, 1, 2, None][i % 7] for i in repeated_student_ids],
        },
        "quotations": {
            "quote_id": sample_ids(),
            "quote_value": sample_values([49_999, 50_000, None], range(2_000, 90_000)),
            "company_type": sample_values(
                ["End User", "end user", "Contractor", "", None]
            ),
            "product_category": sample_values([None], [f"Kind {i}" for i in range(80)]),
            "po_amount": sample_values([7, None]),
            "made_in": sample_values(["Ａ", "\U0001d504", "Z"]),
            "manufacturer": sample_values(
                ["Ostrelle", "Ostrelle ", "Brindlewick Forge", None]
            ),
            "order_success": sample_values([1, 0, 0, 2, None]),
        },
        "patients": {
            "record_id": sample_ids(),
            "age": sample_floats(20, 80),
            "sex": sample_values([0.1, *NON_FINITE_VALUES]),
            "bmi": sample_values(NON_FINITE_VALUES),
            "bp": [80.0] + [None] * (n_rows - 1),
            **{f"s{i}": sample_floats(i, 20) for i in range(1, 7)},
            "progression": sample_floats(-50, 50),
        },
        "houses": {
            "house_id": sample_ids(),
            "size_sqft": sample_values(range(500, 3000), [None, 90_000]),
            "bedrooms": sample_values([2, 0, 3, 9, None]),
            "price": sample_values(range(90, 900), [None]),
        },
        "pizzas": {
            "shop_id": sample_values(range(70)),
            "diameter": sample_values([12, 8, 16, 0, None]),
            "price": sample_values(range(5, 35), [None]),
        },
        "phones": {
            "phone_id": sample_ids(),
            "weight_g": sample_values([180, 181, 179, 150, None]),
            "price": sample_values([499, 500, 498, None], range(400, 600), [10**7]),
            "tier": sample_values([0, 1, 1, 7, None]),
        },
        "flowers": {
            "flower_id": sample_ids(),
            "sepal_length": sample_floats(4, 12),
            "sepal_width": sample_values([3.0, 3.5]),
            "petal_length": sample_floats(1, 9),
            "petal_width": sample_values([0.0, -0.0]),
            "species": sample_values([0, 1, 2, None])[:-1] + [3],
        },
    }
    for name, columns in tables.items():
        write_table(output_dir, name, columns)
    return str(output_dir)
