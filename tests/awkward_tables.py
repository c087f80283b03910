"""Small random input tables in which nearly every row has a key collision or dirty data.

All data is synthetic, including the corrupted responses.
"""

import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tallyhouse import schemas
from tallyhouse.datasets import CATEGORIES, DATASETS, ROLLUP_MEASURES, STOCK_MEASURES
from tallyhouse.functions.periods import shift_month

UNITS = [f"u{number}" for number in range(14)] + ["U1", "u1 ", "", "ü&=/"]
CODES = [str(code) for code in range(95, 125)] + ["", " 100", "é", "\U0001f3e5", "￮"]
GROUPS = [f"g{number}" for number in range(9)]
ELEMENTS = [
    ("a", "cdrr", 1),
    ("b", "cdrr", 1),
    ("c", None, 2),
    ("d", "unknown", 1),
    ("e", "unknown", 1),
    ("f", "unknown", None),
    ("g", "maps", 2),
    ("h", "maps", None),
]
PERIODS = (
    ["202406"] * 8 + ["202405"] * 4 + ["202404", "202402", "202306", "202407", "150002"]
)
BAD_PERIODS = ["202413", "202400", "2024Q1", "", "202406\n", " 202406", "２０２４０６"]
VALUES = [
    "0",
    "0",
    "1",
    "7",
    "-3",
    " 12 ",
    "2.5",
    "007",
    "-0",
    "99999999999999.9999",
    "2024-02-29",
]
BAD_VALUES = [
    None,
    "",
    " ",
    "1e3",
    "+1",
    "1.",
    ".5",
    "1.23456",
    "1\n",
    "\t1",
    "１２",
    "1" * 15,
]
BAD_DATES = ["2023-02-29", "2024-2-9", "0000-01-01", "2024-02-29T00:00", 'a "note"\\']
NAMES = [
    None,
    "",
    "--",
    "St. Anne",
    "st anne",
    "St Ann's",
    "Ånne",
    "Anna",
    "A",
    "AB",
    "Σπίτι 2",
]
COORDINATES = [
    None,
    "",
    "#N/A",
    "[1]",
    "[,]",
    "[36.8,-1.3]",
    "[[[3, 4],[5,6]]]",
    "north,east",
]
DEGREES = [
    None,
    "",
    "x",
    "1e1",
    "181",
    "0",
    "-0",
    " 10 ",
    "-10",
    "10.5",
    "89.9",
    "90",
    "-179.9",
]
AMOUNTS = [None, None, 0, 0, 1, 2, 3, 5, 8, 13, 40, 400, -4, "2.5", "0.0001"]
MONTH_NAMES = [
    None,
    "Apr",
    "apr",
    "APR",
    "April",
    " Apr",
    "May",
    "may",
    "Jun",
    "Jul",
    "Dec",
    "Jan",
]


class _RandomDataGenerator(Random):
    def mostly(self, common: list, rare: list):
        return self.choice(common if self.random() < 0.85 else rare)

    def ids(self, count: int) -> list[int]:
        """Return distinct IDs in random order, including negative values and ones over 32 bits."""
        return [number * 10**9 for number in self.sample(range(-9, count * 2), count)]

    def value(self) -> dict:
        dataset = self.choice(DATASETS)
        common = (
            ["total"]
            if "MAPS" in dataset
            else ["count", "dispensed_packs", "expiry_date"]
        )
        combo = f"Co{self.mostly(common, [*CATEGORIES, 'other'])}"
        return {
            "dataset": dataset,
            "org_unit": self.choice(UNITS),
            "period": self.mostly(PERIODS, BAD_PERIODS),
            "element": self.choice("abcdefghz"),
            "combo": self.mostly([combo], [combo.upper()]),
            "value": self.mostly(VALUES, BAD_VALUES + BAD_DATES),
        }

    def entry(self, **fields) -> dict:
        """Build a JSON object in which any field may be missing or null."""
        present = {
            name: value for name, value in fields.items() if self.random() < 0.95
        }
        return {
            name: value if self.random() < 0.95 else None
            for name, value in present.items()
        }

    def body(self, **fields) -> str | None:
        text = json.dumps(self.entry(**fields), ensure_ascii=self.random() < 0.5)
        invalid = [
            None,
            "",
            "{}",
            "null",
            "<html>",
            text[:-2],
            f"{text} x",
            f"[{text}]",
            text * 2,
        ]
        return self.mostly([text, f" {text}\n"], invalid)


def _generate_responses(rng: _RandomDataGenerator) -> list[tuple]:
    def make_entries(ids: list[str], limit: int) -> list[dict]:
        return [
            rng.entry(
                id=rng.choice(ids),
                code=rng.choice(CODES),
                name=rng.choice(NAMES),
                coordinates=rng.choice(COORDINATES),
            )
            for _ in range(rng.randrange(limit))
        ]

    def make_data_value() -> dict:
        _, *field_values = rng.value().values()
        fields = ["orgUnit", "period", "dataElement", "categoryOptionCombo", "value"]
        return rng.entry(**dict(zip(fields, field_values)))

    members = UNITS + [f"v{number}" for number in range(60)]
    rows = []
    for _ in range(4):
        for endpoint in ("county", "subcounty", "facility", "central", "standalone"):
            rows.append(
                (endpoint, None, rng.body(organisationUnits=make_entries(UNITS, 8)))
            )
        rows.append(
            (
                "central_grp",
                None,
                rng.body(organisationUnitGroups=make_entries(GROUPS, 8)),
            )
        )
        rows.append(
            ("datasets", None, rng.body(dataSets=make_entries(["d1", "d2"], 4)))
        )
    for _ in range(14):
        group = rng.mostly(GROUPS, [None])
        dataset_id = rng.mostly(["d1", "d2", "d3"], [None])
        rows.append(
            ("satellite", group, rng.body(organisationUnits=make_entries(members, 7)))
        )
        meta = {
            key: make_entries(list("abcdef"), 5)
            for key in ("dataElements", "categoryOptions")
        }
        rows.append(
            ("metadata", dataset_id, rng.body(dataSets=make_entries(["d"], 3), **meta))
        )
        value_type = rng.choice(["DATE", "date", "DATETIME", "NUMBER"])
        rows.append(
            ("element", rng.choice([*"abcde", None]), rng.body(valueType=value_type))
        )
    for _ in range(40):
        body = rng.body(
            dataValues=[make_data_value() for _ in range(rng.randrange(50))]
        )
        rows += [("datavalues", rng.mostly(DATASETS, [None]), body)] * rng.choice(
            [1, 1, 1, 3]
        )
    return [(seq, *row) for seq, row in zip(rng.ids(len(rows)), rows)]


def _generate_exchanges(rng: _RandomDataGenerator) -> list[tuple]:
    """Simulate servers with two overlapping pages of units and up to four responses per request."""
    fields = ["orgUnit", "period", "dataElement", "categoryOptionCombo", "value"]
    rows = []
    for server in range(-2, 4):
        units = sorted(rng.sample(UNITS, 6) + [f"v{number}" for number in range(100)])
        for page, page_units in enumerate([units[50:], units[:60]] * 2):
            entries = [{"id": unit} for unit in [*page_units, None]]
            body = rng.body(pager={"pageCount": 2}, organisationUnits=entries)
            rows.append((server, "facility", None, None, None, page % 2 + 1, body))
        for period, ids in product(
            ["202403", "202404", "202405", "202406"], [units[:100], units[100:]]
        ):
            for _ in range(rng.mostly([2, 3, 4], [0])):
                data_values = [
                    rng.entry(**dict(zip(fields, list(rng.value().values())[1:])))
                    for _ in range(80)
                ]
                rows.append(
                    (
                        server,
                        "datavalues",
                        "F-CDRR",
                        period,
                        ",".join(ids),
                        1,
                        rng.body(dataValues=data_values),
                    )
                )
    statuses = (rng.mostly([200], [None, 503]) for _ in rows)
    return [
        (seq, *row[:-1], status, row[-1])
        for seq, row, status in zip(rng.ids(len(rows)), rows, statuses)
    ]


def _generate_reports(rng: _RandomDataGenerator) -> dict[schemas.Table, list]:
    report_ids = rng.ids(500)
    reports = []
    for report_id in report_ids[20:]:
        month = shift_month(date(2024, 7, 1), -rng.choice([*range(16), 1, 2, 2, 2, 3]))
        reports.append(
            {
                "report_id": report_id,
                "status": rng.choice([None, "pending", "approved"]),
                "dataset": rng.choice([*DATASETS, "F-CDRR", "F-CDRR"]),
                "period_begin": month,
                "period_end": shift_month(month, 1) - timedelta(days=1),
                "facility_id": rng.mostly(list(range(1, 13)), [20, 25, 31, 45]),
            }
        )
    stock_items = [
        {
            "report_id": rng.choice(report_ids),
            "drug_id": rng.choice([1, 1, 2, 2, 3, 4, 5]),
            **{
                name: rng.choice(AMOUNTS)
                for name in (*STOCK_MEASURES, *ROLLUP_MEASURES.values())
            },
            "expiry_date": rng.choice([None, date(2024, 2, 29), date(2025, 1, 1)]),
        }
        for _ in range(1300)
    ]
    patient_items = [
        (rng.choice(report_ids), rng.randrange(4), rng.choice(AMOUNTS))
        for _ in range(900)
    ]
    return {
        schemas.REPORTS: reports,
        schemas.STOCK_ITEMS: stock_items + stock_items[:60],
        schemas.PATIENT_ITEMS: patient_items + patient_items[:60],
    }


def generate_edge_case_rows(seed: int) -> dict[schemas.Table, list]:
    rng = _RandomDataGenerator(seed)
    # Timestamps cluster around a DST transition and a month boundary, many exactly 30 min apart.
    entry_times = [
        start + timedelta(minutes=15 * step, microseconds=offset)
        for start in (
            datetime(2024, 3, 7, 1),
            datetime(2024, 3, 10, 1),
            datetime(2024, 5, 31, 9),
        )
        for step in range(100)
        for offset in (0, 0, 1)
    ]
    tables = {
        schemas.DATA_VALUES: [
            {"seq": seq, **rng.value(), "entered_at": rng.mostly(entry_times, [None])}
            for seq in rng.ids(4000)
        ],
        schemas.API_PAYLOADS: _generate_responses(rng),
        schemas.ORG_UNITS: [
            (unit, rng.choice(NAMES), rng.choice([1, 2, 3, 4, 5, 5, 5]), parent)
            for unit in UNITS[1:]
            for parent in [rng.mostly(UNITS, [None])]
        ],
        schemas.FACILITY: [
            (
                number,
                rng.choice(NAMES),
                code,
                rng.mostly(["central", "satellite", "standalone"], [None, "Central"]),
                rng.mostly(UNITS, [None]),
                rng.mostly(DEGREES[5:], DEGREES),
                rng.mostly(DEGREES[5:], DEGREES),
                rng.mostly(
                    [1, 1, 2, number, number + 1, max(number - 1, 1)], [None, 40]
                ),
            )
            for number, code in enumerate(rng.sample(CODES, 24), start=1)
        ],
        schemas.ELEMENT_MAP: ELEMENTS,
        schemas.CATEGORY_MAP: [(f"Co{category}", category) for category in CATEGORIES],
        **_generate_reports(rng),
        schemas.DASHBOARD_TOTALS: [
            (dashboard, 2024, month, facility_id, 1, rng.choice(AMOUNTS))
            for dashboard in ("consumption", "patients", "stock")
            for month in ("April", "May", "June")
            for facility_id in (1, 2, 3, 50)
        ],
        schemas.PROCUREMENT: [
            (
                number,
                rng.mostly([1, 2, 3, 6], [None]),
                rng.mostly([2024, 2024, 2025], [None, 0, 2**31 - 1]),
                rng.choice(MONTH_NAMES),
                *(rng.choice(AMOUNTS) for _ in range(4)),
            )
            for number in range(200)
        ],
        schemas.PROCUREMENT_ITEMS: [
            (number, plan_id, rng.choice(AMOUNTS), rng.choice([None, 1, 2, 3, 3]))
            for number in range(300)
            for plan_id in [rng.mostly(list(range(210)), [None])]
        ],
    }
    tables[schemas.SOURCE_RESPONSES] = _generate_exchanges(rng)
    tables[schemas.REPORT_LOGS] = [
        (
            report_id,
            rng.choice([None, "pending"]),
            rng.choice([None, entry_times[0]]),
            1,
        )
        for report_id, *_ in tables[schemas.PATIENT_ITEMS]
    ]
    # Some rows are logged exactly at the start of a month, and some just before it.
    log_times = [
        datetime(year, month, 1) - timedelta(microseconds=offset)
        for year, month in [(2019, 1), (2022, 8), (2023, 3), (2024, 7), (2024, 8)]
        for offset in (0, 1)
    ]
    tables[schemas.REPORT_LOGS] += [
        (
            report_id,
            rng.choice(["approved", "Reviewed", "", "é"]),
            rng.choice(log_times),
            2,
        )
        for report_id, *_ in tables[schemas.PATIENT_ITEMS]
    ]
    return tables
