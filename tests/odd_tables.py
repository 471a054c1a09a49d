"""Small input tables covering a wide range of data quality issues.

All data is synthetic, including the corrupted text and the API keys.
"""

import csv
import datetime as dt
import io
import json
import random

from wattmart.sources.inputs import FACILITY_FILE_SCHEMA

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
NAN, INF = float("nan"), float("inf")

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-3",
    "+4",
    ".5",
    "5.",
    ".",
    "-",
    "1,200",
    "1 200",
    f"1{NBSP}200",
    f"{EM_SPACE}7\t",
    "$5",
    "~40",
    "10-20",
    "1e1",
    "1E-2",
    "1e",
    "5d",
    "1f",
    "0x10",
    "inf",
    "NaN",
    "N/A",
    "2.5",
    "3.5",
    "1.2.3",
    "٣",
    "7\n",
]
HUGE_NUMBERS = [
    "1e999",
    "9" * 400,
    "2147483647.5",
    "3000000000",
    "9223372036854775808",
    "-9223372036854775808",
]
EDGE_CASE_STATES = [
    None,
    "",
    "qb",
    " QB ",
    "QB\t",
    "QB\n",
    f"{NBSP}QB",
    "QBX",
    "Q",
    "V1",
    "ÉB",
    "ß",
]
EDGE_CASE_PERIODS = [
    None,
    "",
    " 2024-02 ",
    "2024-02\n",
    "2024-13",
    "2024-00",
    "0000-01",
    "2024-7",
    "2024",
    "２０２４-01",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    " padded\t",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "変電所",
    '"',
]
EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -5.0]
EDGE_CASE_DIAGNOSTICS = [
    None,
    "",
    "{}",
    "[1]",
    "7",
    '{"mw_final": 5',
    '{"mw_final": 5} x',
    "{'mw_final': 5}",
    '{"mw_final": 1e2}',
    '{"mw_final": "1e1"}',
    '{"mw_final": " 5"}',
    '{"mw_final": "5d", "mw_pred": -2}',
    '{"mw_final": true, "mw_pred": "3."}',
    '{"mw_final": [4], "mw_pred": null}',
    '{"inner": {"mw_final": 9}}',
    '{"MW_FINAL": 9}',
    '{"mw_final": "1e999"}',
]
FUELS = [
    ("ALL", "all fuels"),
    ("all", None),
    ("TOT", "All Fuels, net"),
    ("CHD", "hard coal"),
    ("CLG", " Lignite COAL "),
    ("NGS", "natural gas"),
    ("SNG", "natural gas made from coal"),
    ("NUC", "nuclear"),
    ("WND", "wind"),
    ("H2", "hydrogen cells"),
    ("OOG", "other gases"),
    (" NGS", ""),
    ("", "wind"),
    (None, None),
]
PAGE_FIELDS = "period areaid stateid location sectorid fueltypeid customers price revenue sales generation cost".split()
START_TIME = dt.datetime(2024, 12, 28)


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def number(self, high=500):
        return self.mostly(f"{self.uniform(1, high):.1f}", EDGE_CASE_NUMBERS)

    def state(self):
        return self.mostly(self.choice(["QA", "QB", "XA"]), EDGE_CASE_STATES, 0.12)

    def period(self):
        return self.mostly(
            f"2024-{self.choice([1, 2, 3, 4, 6, 7, 8, 9]):02d}", EDGE_CASE_PERIODS, 0.12
        )


def make_edge_case_tables(seed):
    dice = RandomDataGenerator(seed)
    runs = [
        {"run_id": "a", "is_current": True, "algorithm": "trees"},
        {
            "run_id": "b",
            "is_current": True,
            "params": '{"k": "five"}',
            "run_ts": START_TIME,
        },
        {
            "run_id": "c",
            "is_current": False,
            "params": "{broken",
            "metrics": '{"rmse": 1}',
        },
        {"run_id": "d"},
    ]
    return {
        "facility_rows": [
            _make_facility_row(dice, line_no)
            for line_no in dice.sample(range(-50, 5_000), 420)
        ],
        "facility_uploads": [_make_upload(dice, upload_id) for upload_id in range(40)],
        "retail_feed": _make_feed_records(dice, _make_retail_fields, 900),
        "ops_feed": _make_feed_records(dice, _make_operations_fields, 1_800),
        "feed_pages": _responses(dice),
        "study_panel": _make_study_panel(dice),
        "impute_runs": runs,
        "impute_results": [
            _make_imputation_result(dice, run_id, facility_no)
            for run_id in "abcx"
            for facility_no in dice.sample(range(260), 200)
        ],
        "stored_sites": [
            _make_stored_facility(dice, facility_no)
            for facility_no in dice.sample(range(300), 120)
        ],
        "stored_retail": _make_stored_retail_rows(dice),
        "stored_areas": [
            {"area_sk": key, "area_id": area_id}
            for key, area_id in [(-2, 1), (5, 2), (9, 2), (40, 99)]
        ],
        "stored_sectors": [
            {"sector_sk": key, "sector_code": code, "sector_name": name}
            for key, code, name in [
                (3, "RES", None),
                (4, "AGR", "farms"),
                (8, "AGR", "twice"),
                (7, "res", "lower"),
            ]
        ],
    }


def _make_facility_row(dice, line_no):
    facility_id = f"F{dice.randrange(250)}"
    numeric_columns = (
        "lat long facility_size_sq_ft property_size_acres number_of_generators".split()
    )
    text_columns = "name city county status_detail purpose power_source cooling_type other_info".split()
    return {
        "line_no": line_no,
        "area_id": dice.mostly(dice.randrange(1, 9), [None], 0.05),
        "facility_id": dice.mostly(
            facility_id,
            [
                None,
                "",
                " ",
                f" {facility_id}",
                f"{facility_id} ",
                f"{facility_id}\t",
                facility_id.lower(),
            ],
            0.15,
        ),
        "state": dice.state(),
        "status": dice.mostly(
            "Operating",
            [None, "", "OPERATING", " operating ", "Operating\t", "Not operating"],
            0.3,
        ),
        "mw_high": dice.mostly(
            dice.number(1_200),
            [None, None, None, "10", "50", "100", "999", "0", "-1"],
            0.6,
        ),
        "sizerank": dice.choice(
            [
                None,
                "",
                " ",
                "Unknown",
                "size UNKNOWN ",
                " Small ",
                "Small (0–10 MW)",
                f"own {line_no}",
            ]
        ),
        "sizerank_numeric": dice.mostly(
            str(dice.randint(1, 6)), EDGE_CASE_NUMBERS + HUGE_NUMBERS, 0.5
        ),
        **{name: dice.number() for name in numeric_columns},
        **{
            name: dice.mostly(
                dice.choice(["Cloud", "cloud", "Grid", f"rare {line_no}"]),
                EDGE_CASE_TEXTS,
                0.4,
            )
            for name in text_columns
        },
    }


def _make_upload(dice, upload_id):
    headers = dice.sample(
        list(FACILITY_FILE_SCHEMA), dice.choice([40, 40, 39, 33])
    ) + dice.sample(["name", "Größe", "", "#"], 2)
    header_formatters = [
        str,
        str.upper,
        lambda name: f" {name.replace('_', '  ')}. ",
        lambda name: f"({name.replace('_', '_ ')})",
    ]
    rows = [[dice.choice(header_formatters)(name) for name in headers]]
    rows += [
        [
            dice.mostly("plain", [*EDGE_CASE_TEXTS[1:], 'a,""b' * 4_000], 0.3)
            for _ in range(dice.choice([1, 5, len(headers), 50]))
        ]
        for _ in range(dice.randrange(5))
    ]
    line_ending = dice.choice(["\n", "\r\n"])

    def format_csv_row(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return dice.choice(["", "", line_ending]) + buffer.getvalue().removesuffix(
            "\r\n"
        )

    content = (
        dice.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + line_ending.join(map(format_csv_row, rows))
        + dice.choice(["", line_ending])
    )
    content = dice.mostly(content, [None, "", "\n"], 0.1)
    return {
        "upload_id": upload_id,
        "file_name": f"{upload_id}.csv",
        "received_at": START_TIME,
        "content": content,
    }


def _make_feed_records(dice, make_fields, size):
    records = [
        {
            "record_no": record_no,
            "fetched_at": START_TIME + dt.timedelta(hours=dice.randrange(170)),
            "area_id": dice.randrange(1, 13),
            "period": dice.period(),
            **make_fields(dice),
        }
        for record_no in dice.sample(range(-100, 10_000), size)
    ]
    redelivered_records = [
        {**record, "record_no": record["record_no"] + 20_000} for record in records[:40]
    ]
    return dice.sample(records + redelivered_records + records[20:80], size + 100)


def _make_retail_fields(dice):
    sector = dice.mostly(
        dice.choice(["RES", "RES", "COM", "OTH", "AGR"]),
        [None, "", " ", "res", " RES ", "RES\t"],
    )
    return {
        "stateid": dice.state(),
        "sectorid": sector,
        "sectorname": (
            None
            if sector in ("OTH", "AGR")
            else dice.choice(["homes", " Homes", "", None, "élan"])
        ),
        "customers_units": dice.choice(EDGE_CASE_TEXTS),
        "price": dice.mostly(dice.number(30), EDGE_CASE_TEXTS, 0.1),
        **{name: dice.number() for name in ("customers", "revenue", "sales")},
    }


def _make_operations_fields(dice):
    code, name = dice.choice(FUELS)
    return {
        "location": dice.state(),
        "sectorid": dice.mostly("1", [None, "", " 1 ", "01", "2"]),
        "fueltypeid": code,
        "fueltypedescription": dice.mostly(name, ["peat", "solar"], 0.1),
        "generation": dice.mostly(dice.number(), ["50", "50", "-1"]),
        "cost": dice.mostly(dice.number(9), [None], 0.3),
        "cost_units": dice.choice(EDGE_CASE_TEXTS),
        "total_consumption_btu": dice.number(),
    }


def _responses(dice):
    responses = []
    for pull_id in range(90):
        feed = dice.choice(["retail", "retail", "operations", "operations", "other"])
        total = dice.choice([2, 25, 26, 60, 75])
        fields = dice.mostly(
            PAGE_FIELDS, [PAGE_FIELDS[1:], ["Period", *PAGE_FIELDS[1:]]], 0.15
        )
        for offset in [0, 25, 50, 75, dice.choice([0, 25, 10, -25, 500])]:
            for _ in range(dice.choice([0, 1, 2, 2, 2, 2, 3, 3])):
                responses.append(
                    {
                        "pull_id": pull_id % 80,
                        "feed": feed,
                        "page_offset": offset,
                        "attempt": dice.mostly(1, [6, 7], 0.1),
                        "http_status": dice.mostly(200, [None, 503], 0.1),
                        "fetched_at": START_TIME,
                        "request_url": dice.choice(
                            [
                                "x?api_key=fake&b=1",
                                "x?old_api_key=a&api_key=",
                                "x?api_key=a&api_key=b",
                            ]
                        ),
                        "body": _make_response_body(dice, fields, total, offset),
                    }
                )
    return [
        {**response, "response_id": index}
        for index, response in enumerate(dice.sample(responses, len(responses)))
    ]


def _make_response_body(dice, fields, total, offset):
    raw_field_names = [
        "stateDescription",
        " priceUnits\t",
        "customers-units",
        "FuelType__description",
        "HTTPCode2X",
        "a - B",
        "areaId",
    ]

    def make_record():
        values = {
            name: dice.choice([None, 7, -3, "", " 8 ", 'q"é'])
            for name in [*fields, dice.choice(raw_field_names)]
        }
        return dice.mostly(values, [None, 5, [1], {}], 0.03)

    records = [make_record() for _ in range(min(max(total - offset, 1), 25))]
    page = {
        "data": dice.mostly(records, [[], None, "rows", {"a": 1}, records[:1]], 0.1),
        "total": dice.mostly(
            dice.choice([total, str(total)]),
            [None, "", "many", " 60", "060", 1, [60], 2.5],
            0.15,
        ),
    }
    body = json.dumps({"response": page})
    return dice.mostly(
        body,
        [
            None,
            "",
            "[]",
            "{}",
            '{"response": 5}',
            body[:-9],
            f"{body} x",
            f" {body}\n",
            body + body,
        ],
        0.12,
    )


def _make_study_panel(dice):
    rows = []
    for area_id in range(1, 25):
        total_mw = dice.choice([None, NAN, 30.0 * area_id, 11.0 * area_id])
        for month in dice.sample(
            [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12], dice.choice([1, 3, 4, 9, 11, 11])
        ):
            measures = "res_price_cents_kwh res_sales_mkwh res_customers generation_mwh_total fuel_cost_proxy".split()
            rows.append(
                {
                    "area_id": area_id,
                    "month_date": dt.date(2020 if area_id < 20 else 2021, month, 1),
                    "state_code": dice.mostly("QA", ["qa", "QA\n", ""], 0.05),
                    "dc_count": None if total_mw is None else area_id % 3,
                    "total_mw": total_mw,
                    **{
                        name: dice.mostly(
                            dice.uniform(5, 30), [*EDGE_CASE_DOUBLES, -1.0], 0.04
                        )
                        for name in measures
                    },
                    **{
                        f"share_{fuel}": dice.mostly(dice.random(), [None, 1.2], 0.03)
                        for fuel in ("coal", "gas", "nuclear", "renew")
                    },
                }
            )
    return rows


def _make_imputation_result(dice, run_id, facility_no):
    return {
        "run_id": run_id,
        "facility_id": f"F{facility_no}",
        "mw_imputed": dice.mostly(dice.uniform(1, 90), EDGE_CASE_DOUBLES, 0.7),
        "mw_pred": dice.mostly(dice.uniform(1, 4_000), EDGE_CASE_DOUBLES, 0.7),
        "diagnostics": dice.choice(EDGE_CASE_DIAGNOSTICS),
    }


def _make_stored_facility(dice, facility_no):
    return {
        "facility_id": dice.mostly(f"F{facility_no}", [f"F{facility_no} "], 0.05),
        "area_id": dice.choice([1, 2, 3, 20]) if facility_no % 40 else 21,
        "state_code": dice.choice(["qa", *(f"Z{letter}" for letter in "ABCDEFGHIJK")]),
        "facility_size_sqft": dice.choice([None, 0.0, 900.0]),
        "mw_imputed": dice.choice([None, 4.0]),
        "mw_final": dice.choice([0.0, -2.0, 8.0]) if facility_no % 40 else NAN,
        "mw_source": dice.choice(["reported", "imputed", "Reported", ""]),
        "imputation_model": dice.choice([None, "old(1)"]),
        "updated_at": START_TIME,
    }


def _make_stored_retail_rows(dice):
    return [
        {
            "area_id": area_id,
            "month_date": month_date,
            "sector_code": sector,
            "state_code": dice.choice(["QA", "qa"]),
            **{
                name: dice.mostly(9.0, EDGE_CASE_DOUBLES, 0.5)
                for name in (
                    "customers",
                    "price_cents_kwh",
                    "revenue_musd",
                    "sales_mkwh",
                )
            },
        }
        for area_id in (1, 2, 21, 30)
        for month_date in (
            dt.date(2023, 9, 15),
            dt.date(2023, 11, 1),
            dt.date(2024, 1, 1),
            dt.date(2024, 2, 1),
        )
        for sector in ("RES", "res", "LGT")
    ]
