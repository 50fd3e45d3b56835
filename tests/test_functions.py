"""Edge case tests for column expressions."""

import json
from datetime import date, datetime, timedelta, timezone
from urllib.parse import quote

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from roadledger.functions import dates, json_values, numbers, predicates, text, urls
from roadledger.schemas import DOUBLE, BOOLEAN, LONG, STRING, build_schema
from tests.builders import NOW, ago, collect_dicts


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(
        expression: Column, values: list, dtype: str = "string"
    ) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return [
            row["result"]
            for row in collect_dicts(df.select(expression.alias("result")))
        ]

    return evaluate_expression


def test_year_as_int_requires_exactly_four_ascii_digits(evaluate):
    years = [
        "2019",
        "9999",
        "0042",
        "UNKN",
        "",
        " 2019",
        "2019\n",
        "20190",
        "+201",
        "２０１９",
        None,
    ]
    assert evaluate(dates.year_as_int("value"), years) == [2019, 9999, 42, *[None] * 8]


def test_year_bounds_are_inclusive(evaluate):
    years = ["2016", "2017", "2023", "2024", "9999", "x"]
    assert evaluate(predicates.year_at_least(2024, "value"), years) == [
        False,
        False,
        False,
        True,
        True,
        None,
    ]
    assert evaluate(predicates.year_in_range(NOW, -7, -1, "value"), years) == [
        False,
        True,
        True,
        False,
        False,
        None,
    ]


def test_parse_date_strict_requires_exact_format_and_valid_date(evaluate):
    valid = ["02/29/2024", "01/01/0001", "10/10/1582"]
    invalid = [
        "02/29/2023",
        "2/03/2024",
        "01/01/0000",
        "13/01/2024",
        "01/01/20245",
        "01/01/2024\n",
        "2024-01-01",
        "",
        None,
    ]
    expected = [
        date(2024, 2, 29),
        date(1, 1, 1),
        date(1582, 10, 10),
        *[None] * len(invalid),
    ]
    assert (
        evaluate(dates.parse_date_strict("value", "MM/dd/yyyy"), valid + invalid)
        == expected
    )
    assert evaluate(dates.parse_date_strict("value", "dd/MM/yyyy"), ["01/02/2024"]) == [
        date(2024, 2, 1)
    ]
    assert evaluate(
        dates.parse_date_strict("value", "yyyyMMdd"), ["20240102", "2024012"]
    ) == [date(2024, 1, 2), None]


def test_is_stale_by_date_uses_utc_midnight_cutoff(evaluate):
    midnight = datetime(2024, 1, 24, tzinfo=timezone.utc)
    local_now = NOW.astimezone(timezone(timedelta(hours=13)))
    timestamps = [midnight, midnight - timedelta(microseconds=1)]
    assert evaluate(
        predicates.is_stale_by_date(local_now, 7, "value"), timestamps, "timestamp"
    ) == [False, True]


def test_is_stale_by_elapsed_time_counts_whole_days(evaluate):
    timestamps = [
        ago(hours=24, seconds=-1),
        ago(hours=24),
        ago(hours=96, seconds=-1),
        ago(hours=96),
    ]
    assert evaluate(
        predicates.is_stale_by_elapsed_time(NOW, 1, "value"), timestamps, "timestamp"
    ) == [False, True, True, True]
    assert evaluate(
        predicates.is_stale_by_elapsed_time(NOW, 4, "value"), timestamps, "timestamp"
    ) == [False, False, False, True]
    assert evaluate(
        dates.whole_days_since("value", NOW), [*timestamps, ago(hours=-1)], "timestamp"
    ) == [0, 1, 3, 4, -1]


def test_never_refreshed_sentinel_is_1000_years_ago(spark):
    sentinel_df = spark.range(1).select(
        dates.never_refreshed_timestamp(NOW).alias("value")
    )
    assert (
        sentinel_df.select(dates.format_utc_timestamp("value")).first()[0]
        == "1024-01-31 12:00:00"
    )


def test_format_utc_timestamp_ignores_session_timezone_dst(evaluate):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 5, timezone.utc),
        datetime(2023, 11, 5, 9, 30, tzinfo=timezone.utc),
    ]
    assert evaluate(dates.format_utc_timestamp("value"), timestamps, "timestamp") == [
        "2023-03-12 02:30:00",
        "2023-11-05 09:30:00",
    ]


def test_split_list_strips_only_one_trailing_comma(evaluate):
    values = ["A,B,,", "A, B,", "A,\n", "", None]
    assert evaluate(text.split_list("value"), values) == [
        ["A", "B", ""],
        ["A", " B"],
        ["A", "\n"],
        [""],
        None,
    ]


def test_distinct_names_trims_only_spaces(evaluate):
    assert evaluate(text.distinct_names("value"), [" A , B C,A,, ,\tA", None]) == [
        ["A", "B C", "\tA"],
        [],
    ]


def test_fingerprint_is_sensitive_to_column_position(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)],
        "x string, y string",
    )
    assert df.select(text.fingerprint("x", "y")).distinct().count() == 4


def test_safe_divide_and_parse_star_rating_return_null_for_invalid_input(evaluate):
    assert evaluate(numbers.safe_divide(lit(3), "value"), [1000, 0, None], "long") == [
        0.003,
        None,
        None,
    ]
    assert evaluate(
        numbers.parse_star_rating("value"), ["1", "5", "6", "5 ", "Not Rated"]
    ) == [1, 5, None, None, None]


@given(st.lists(st.text(), min_size=20))
def test_request_url_percent_encodes_values(evaluate, values):
    values = [*values, "A B&C/D", "~*+%7E"]
    expected = [f"/make/{quote(value, safe='')}?x" for value in values]
    assert evaluate(urls.request_url("/make/{value}?x"), [*values, None]) == [
        *expected,
        None,
    ]


def test_json_elements_requires_array_in_well_formed_json(evaluate):
    valid = ['{"results": [{"b": 1, "a": 2}, null, 3]}', ' {"n": 1, "results": []}\n']
    invalid = [
        '{"results": [1]',
        '{"results": [1], "n":',
        '{"results": [1]} x',
        "{'results': [1]}",
        '{"results": [NaN]}',
    ]
    invalid += [
        '{"Results": [1]}',
        '{"results": {}}',
        '{"results": "[1]"}',
        '[{"results": [1]}]',
        "<html>",
        "",
        None,
    ]
    actual = evaluate(
        json_values.json_elements(col("value"), "results"), valid + invalid
    )
    assert actual == [['{"b":1,"a":2}', None, "3"], [], *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (LONG, [1, None, None, None, None]),
        (DOUBLE, [1.0, 2.5, None, None, None]),
        (BOOLEAN, [None, None, None, True, None]),
    ],
)
def test_json_fields_returns_null_on_type_mismatch(evaluate, kind, expected):
    mismatched_values = ["", "NaN", "true", {"n": 1}]
    records = [
        json.dumps({"n": value, "next": "kept"})
        for value in (1, 2.5, "1", True, [1], *mismatched_values)
    ]
    parsed = evaluate(
        json_values.json_fields(col("value"), build_schema(n=kind, next=STRING)),
        records,
    )
    assert parsed == [
        {"n": value, "next": "kept"}
        for value in (*expected, *[None] * len(mismatched_values))
    ]


def test_json_text_preserves_nested_content_and_key_order(evaluate):
    records = [
        '{"p": [{"z": "é", "a": null}]}',
        '{"p": "text"}',
        '{"p": 5}',
        '{"p": null}',
        '{"P": [1]}',
    ]
    expected = ['[{"z":"é","a":null}]', '"text"', "5", "{}", "{}"]
    assert evaluate(json_values.json_text(col("value"), "p"), records) == expected


def test_json_elements_rejects_body_that_escapes_json_wrapper(evaluate):
    suffixes = [
        "}",
        "}<html>oops",
        ',"x":1',
        "]}",
        ',{"results":[2]}',
        ',{"results":[2]}]}',
        '],"document":[{}',
        ",null",
    ]
    bodies = ['{"results":[{"odiNumber":1}]}' + suffix for suffix in suffixes]
    assert evaluate(json_values.json_elements(col("value"), "results"), bodies) == [
        None
    ] * len(bodies)
    assert evaluate(
        json_values.json_elements(col("value")), ["[1]}", "[1],[2]", "[1]]}", "[1]"]
    ) == [*[None] * 3, ["1"]]


def test_json_like_strings_remain_strings(evaluate):
    strings = ['{"odiNumber":5}', "[see notes", ' {"a":1}', "5", "true", "null", ""]
    [elements] = evaluate(
        json_values.json_elements(col("value")), [json.dumps(strings)]
    )
    assert list(map(json.loads, elements)) == strings
    assert evaluate(json_values.json_elements(col("value")), [r'["{}"]']) == [['"{}"']]
    records = [json.dumps({"p": string}) for string in strings]
    assert (
        list(
            map(json.loads, evaluate(json_values.json_text(col("value"), "p"), records))
        )
        == strings
    )


def test_json_field_types_uses_last_value_of_duplicate_key(evaluate):
    [fields] = evaluate(
        json_values.json_field_types(col("value")),
        ['{"a":1,"7":"7","a":"[","b":null,"c":[],"d":1e3}'],
    )
    expected_types = {
        "a": "string",
        "7": "string",
        "b": "null",
        "c": "array",
        "d": "number",
    }
    assert sorted((field["field_name"], field["type"]) for field in fields) == sorted(
        expected_types.items()
    )


json_strings = st.text(alphabet='{}[]":,\\1 é', max_size=4) | st.sampled_from(
    ["true", "-1.5", "results"]
)
json_documents = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | json_strings,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(json_strings, children, max_size=3),
    max_leaves=6,
)


@given(st.lists(json_documents, min_size=1, max_size=4))
def test_json_elements_matches_stdlib_json(evaluate, elements):
    def parse_with_stdlib(body: str) -> list | None:
        try:
            results = json.loads(body)["results"]
        except (ValueError, KeyError, TypeError):
            return None
        return results if isinstance(results, list) else None

    # Fuzz the body by deleting a character or inserting a JSON syntax character at each position.
    valid_body = json.dumps({"results": elements, "n": 1})
    positions = range(len(valid_body) + 1)
    bodies = [valid_body[:pos] + valid_body[pos + 1 :] for pos in positions]
    bodies += [
        valid_body[:pos] + char + valid_body[pos:]
        for pos in positions
        for char in '{}[]",'
    ]
    actual = evaluate(json_values.json_elements(col("value"), "results"), bodies)
    assert [
        items and [json.loads(item or "null") for item in items] for items in actual
    ] == list(map(parse_with_stdlib, bodies))
