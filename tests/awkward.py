"""Small input tables sampled from low-cardinality value pools, so nulls, ties, duplicates and boundary values are common.

All data is synthetic, including the corrupted response bodies and archives.
"""

import json
from datetime import timedelta
from itertools import product
from pathlib import Path
from random import Random

from roadledger import schemas
from roadledger.queries.defaults import NEXT_DAY_DROPS, NEXT_DAY_RESPONSES
from roadledger.schemas import DOUBLE, BOOLEAN, LONG, STRING, Table
from roadledger.sources.field_names import (
    COMPLAINT_FIELDS,
    INVESTIGATION_FIELDS,
    RATING_FIELDS,
    RECALL_FIELDS,
)
from tests.builders import (
    NOW,
    ago,
    make_archive,
    drop,
    make_data_dictionary,
    response,
    write_inputs,
    write_rows,
)

FEEDS = ["complaints", "ratings", "recalls"]
YEARS = [
    "2016",
    "2017",
    "2023",
    "2023",
    "2024",
    "2024",
    "2025",
    "9999",
    "UNKN",
    "",
    "2024\n",
    "２０２４",
]
MAKES = [
    "ZEVARRO",
    "ZEVARRO",
    "ZEVARRO",
    "zevarro ",
    "ORLUND VESKA",
    "D'AVRENNE",
    "É~*+ &/",
    "",
]
MODELS = ["A", "A", "A", 'B, "b"', "🚗", "ｚ", "", None]
IDS = list(range(12))
NOTES = [
    "",
    " padded ",
    'say "so",\r\nthen\tstop\\',
    "lone\rreturn",
    "N/A",
    "#1",
    "ｚ",
    "🚗",
    "007",
    None,
]
NUMBERS = ["", "PE1", "PE2", "PE3", "EA:4", "EA5", "pe1", None, None]

_DAYS = [
    (2022, 7, 4),
    (2022, 7, 5),
    (2022, 12, 31),
    (2023, 1, 1),
    (2023, 1, 1),
    (2023, 6, 29),
    (2023, 6, 30),
]
_DAYS += [(2024, 1, 1), (2023, 2, 29), (0, 1, 1)]
_BOUNDARY_TIMESTAMPS = [
    ago(days=1),
    ago(days=4),
    *(ago(days=days, hours=12) for days in (7, 14, 15)),
    ago(days=46),
]


def _date_strings(date_format: str) -> list[str | None]:
    formatted = [date_format.format(*day) for day in _DAYS]
    return [*formatted, "", None, "1/2/2023", f"{formatted[0]} "]


VALUES_BY_COLUMN = {
    "feed": FEEDS,
    "endpoint": ["makes", "models", "models", "variants"],
    "model_year": YEARS,
    "make": MAKES,
    "model": MODELS,
    "vehicle_id": IDS,
    "odi_number": list(range(400)),
    "components": [
        "BRAKES",
        "BRAKES, ENGINE ,BRAKES",
        "UNKNOWN",
        " ,",
        "",
        None,
        "A,B,C,D,",
        "\tA",
    ],
    "products": [
        '[{"type":"Vehicle","productYear":"2024","productMake":"ZEVARRO","productModel":"A"},{"type":null}]',
        '[{"Type":"Tire","manufacturer":"É","size":17},null,3]',
        "{}",
        "[]",
        '[{"type":"cut',
        '[{"type":"Tire"}] and more',
        None,
    ],
    "date_of_incident": _date_strings("{1:02}/{2:02}/{0:04}"),
    "date_complaint_filed": _date_strings("{1:02}/{2:02}/{0:04}"),
    "report_received_date": _date_strings("{2:02}/{1:02}/{0:04}"),
    "odate": _date_strings("{0:04}{1:02}{2:02}"),
    "cdate": _date_strings("{0:04}{1:02}{2:02}"),
    "campaign_number": [*NUMBERS, *(f"V{n}" for n in range(30))],
    "campno": [*NUMBERS, *(f"V{n}" for n in range(40))],
    "action_number": [*NUMBERS, *[None] * 30, *(f"DP{n}" for n in range(15))],
    "overall_rating": ["1", "5", "5", "Not Rated", "5 ", "6", None],
    "forward_collision_warning": ["Standard", "Standard", "standard", None],
    "ingested_at": [ago(days=400), ago(days=2), NOW],
    "rating_updated_on": [
        ago(days=9),
        ago(days=2),
        *(ago(seconds=90, microseconds=n) for n in range(4)),
        NOW,
    ],
    "last_updated": [
        *_BOUNDARY_TIMESTAMPS,
        *(boundary - timedelta(seconds=1) for boundary in _BOUNDARY_TIMESTAMPS),
        ago(hours=-1),
        NOW.replace(year=1024),
    ],
    "record_count": [0, 0, 2],
    "fetched_ratings": [True, True, False],
    "rated": [True, False, False],
    "automaker": [
        "ZEVARRO",
        "ZEVARRO,ZEVARRO,",
        "ORLUND VESKA,ORLUND-VESKA",
        "X, D'AVRENNE,,",
        "",
        None,
    ],
    "umbrella": ["One", "Two, Inc.", "Three", None],
    "sales_year": [2023, 2024, 2024, 2012, None],
    "sold_autos": [1000, 1000, 30, 0, -5, None],
}
VALUES_BY_TYPE = {
    STRING: NOTES,
    BOOLEAN: [True, False, None],
    LONG: [0, 3, None],
    DOUBLE: [0.1, 1e-05, 2.0, None],
}


def write_edge_case_inputs(folder: Path, seed: int = 1) -> str:
    generator = _RandomDataGenerator(seed)
    next_day_generator = _RandomDataGenerator(seed + 1)
    write_rows(
        folder / f"{NEXT_DAY_RESPONSES.name}.parquet",
        NEXT_DAY_RESPONSES,
        next_day_generator.responses(),
    )
    write_rows(
        folder / f"{NEXT_DAY_DROPS.name}.parquet",
        NEXT_DAY_DROPS,
        next_day_generator.drops(),
    )
    return write_inputs(
        folder,
        complaints=generator.rows(schemas.COMPLAINTS, 600),
        recalls=generator.rows(schemas.RECALLS, 150, blank=["model_year", "make"]),
        ratings=generator.rows(schemas.RATINGS, 50, vehicle_id=IDS[:8]),
        investigations=generator.rows(
            schemas.INVESTIGATIONS, 100, blank=["model_year", "make"]
        ),
        car_sales=generator.rows(schemas.CAR_SALES, 24),
        vehicle_catalog=generator.rows(
            schemas.VEHICLE_CATALOG, 300, blank=["model_year", "make", "vehicle_id"]
        ),
        make_tracker=generator.tracker(
            schemas.MAKE_TRACKER, 100, blank=["model_year", "make"]
        ),
        model_tracker=generator.tracker(
            schemas.MODEL_TRACKER, 300, blank=["model_year", "make", "vehicle_id"]
        ),
        rating_tracker=[generator.row(schemas.RATING_TRACKER) for _ in range(12)],
        api_responses=generator.responses(),
        investigation_drops=generator.drops(),
    )


class _RandomDataGenerator(Random):
    def row(self, table: Table, blank: list[str] = (), **overrides: list) -> dict:
        choices = VALUES_BY_COLUMN | overrides
        if (
            "model_year" in table.columns
            and table.schema["model_year"].dataType == LONG
        ):
            choices["model_year"] = [2023, 2024, 2024, 2025, None]
        row = {
            field.name: self.choice(
                choices.get(field.name) or VALUES_BY_TYPE[field.dataType]
            )
            for field in table.schema
        }
        return row | {name: None for name in blank if self.random() < 0.1}

    def rows(self, table: Table, count: int, **options) -> list[dict]:
        """Generate `count` random rows, plus exact duplicates and near-duplicates that differ in one column."""
        rows = [self.row(table, **options) for _ in range(count)]
        changes = (
            {name: self.row(table, **options)[name]}
            for name in self.choices(table.columns, k=count // 2)
        )
        return rows + [self.choice(rows) | change for change in changes] + rows[:3]

    def tracker(self, table: Table, count: int, **options) -> list[dict]:
        return list(
            {
                tuple(row[key] for key in table.key): row
                for row in self.rows(table, count, **options)
            }.values()
        )

    def responses(self) -> list[dict]:
        years, makes, models = (
            list(dict.fromkeys([*values, None])) for values in (YEARS, MAKES, MODELS)
        )
        requests = [
            ("ratings", "records", {"vehicle_id": vehicle_id})
            for vehicle_id in [*IDS, None]
        ]
        for feed in FEEDS:
            endpoints = (
                "years",
                "makes",
                "models",
                "variants" if feed == "ratings" else "records",
            )
            for depth, endpoint in enumerate(endpoints):
                keys = (
                    dict(zip(schemas.VEHICLE_KEY, key))
                    for key in product(*(years, makes, models)[:depth])
                )
                requests += [
                    (feed, endpoint, key)
                    for key in keys
                    if depth < 3 or self.random() < 0.4
                ]
        attempts = [
            request
            for request in requests
            for _ in range(self.choice([0, 1, 1, 2, 5]) if request[2] else 6)
        ]
        return [self._try(*request) for request in self.sample(attempts, len(attempts))]

    def drops(self) -> list[dict]:
        def make_tsv(columns: list[str]) -> str:
            rows = self.rows(schemas.INVESTIGATIONS, 20)
            field_counts = [11, 11, 11, 3, 12]
            records = (
                [
                    self._cell(row[name])
                    for name in (columns * 2)[: self.choice(field_counts)]
                ]
                for row in rows
            )
            return "".join(
                "\t".join(cells) + self.choice(["\n", "\r\n", "\n\r\n"])
                for cells in records
            )

        default_order = list(INVESTIGATION_FIELDS)
        shuffled_order = self.sample(
            list(INVESTIGATION_FIELDS), len(INVESTIGATION_FIELDS)
        )
        padded_dictionary = make_data_dictionary(
            map(INVESTIGATION_FIELDS.get, shuffled_order)
        ).replace("\n", " \r\n\t")
        return [
            drop(1, make_tsv(default_order)),
            drop(2, make_tsv(shuffled_order), dictionary_text=padded_dictionary),
            drop(3, zip_bytes=make_archive(make_tsv(default_order))[:-30]),
            drop(4, zip_bytes=make_archive(make_tsv(default_order), "OTHER.txt")),
            drop(5, make_tsv(default_order), dictionary_text=None),
            drop(
                6,
                make_tsv(default_order),
                dictionary_text=make_data_dictionary(
                    [*INVESTIGATION_FIELDS.values(), "MAKE"]
                ),
            ),
            drop(
                7,
                make_tsv(default_order),
                dictionary_text=make_data_dictionary().replace("-" * 31, "-" * 32),
            ),
            drop(
                8,
                make_tsv(default_order),
                dictionary_text=make_data_dictionary() + "  in five pieces",
            ),
            drop(9),
        ]

    def _cell(self, value: str | None) -> str:
        value = value or ""
        return (
            '"' + value.replace('"', '""') + '"'
            if "\n" in value or self.random() < 0.2
            else value
        )

    def _try(self, feed: str, endpoint: str, key: dict) -> dict:
        record_count = self.choice([0, 1, 2, 4]) if key else 10
        valid_response = response(
            feed,
            endpoint,
            [self._record(feed, endpoint) for _ in range(record_count)],
            **key,
        )
        body = valid_response["body_text"]
        faults = [
            {"http_status": None, "body_text": None},
            {"http_status": self.choice([400, 503])},
            {
                "body_text": self.choice(
                    [
                        body[:-1],
                        body[:-9],
                        body * 2,
                        f"[{body}]",
                        body.swapcase(),
                        None,
                        "<html>",
                    ]
                )
            },
            {
                "body_text": self.choice(
                    [
                        '{"results": {}, "Results": "[]"}',
                        "{'results': [], 'Results': []}",
                    ]
                )
            },
        ]
        fetched_at = NOW + timedelta(minutes=self.choice([0, 14.999, 15, 600]))
        return (
            valid_response
            | {"fetched_at": fetched_at}
            | (self.choice(faults) if self.random() < 0.35 else {})
        )

    def _record(self, feed: str, endpoint: str) -> object:
        if self.random() < 0.05:
            return self.choice(
                [None, 7, "text", {}, [{"odiNumber": 1, "Make": "nested"}]]
            )
        if endpoint != "records":
            entry = self.row(
                schemas.RATING_TRACKER if feed == "ratings" else schemas.VEHICLE_CATALOG
            )
            field_map = {"model_year": "modelYear", "make": "make", "model": "model"}
            if feed == "ratings":
                field_map = {
                    name: RATING_FIELDS[name]
                    for name in (*field_map, "vehicle_id", "vehicle_description")
                }
            return {
                field: entry[name]
                for name, field in field_map.items()
                if self.random() < 0.95
            }
        table, field_map = {
            "complaints": (schemas.COMPLAINTS, COMPLAINT_FIELDS | {"make": "make"}),
            "ratings": (schemas.RATINGS, RATING_FIELDS),
            "recalls": (schemas.RECALLS, RECALL_FIELDS),
        }[feed]
        product_values = [
            json.loads(VALUES_BY_COLUMN["products"][0]),
            {"z": 1, "a": [True]},
            [],
            "none",
            5,
            None,
        ]
        row = self.row(table, odi_number=list(range(300, 500)), products=product_values)
        record = {
            field: row[name]
            for name, field in field_map.items()
            if self.random() < 0.99
        }
        non_string_fields = [
            field
            for name, field in field_map.items()
            if table.schema[name].dataType != STRING
        ]
        type_mismatch = {
            self.choice(non_string_fields): self.choice(
                ["3", "true", 1, 2.5, True, [], {}]
            )
        }
        return record | (
            type_mismatch
            if self.random() < 0.3
            else {"Extra": self.choice([None, 1.5, [], "x"])}
        )
