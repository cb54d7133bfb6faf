from datetime import date

from pyspark.sql import functions as F

from fleetlens.functions import lists, text, times
from fleetlens.sources.parameters import literal_table
from tests.support import at, collect_tuples


def evaluate(spark, column_fn, cases: dict | list, data_type: str = "STRING") -> list:
    input_df = literal_table(spark, [(case,) for case in cases], f"value {data_type}")
    return [
        result
        for (result,) in collect_tuples(input_df.select(column_fn(F.col("value"))))
    ]


def test_packed_time_parses_only_valid_timestamps(spark):
    cases = {
        "20240229235959.000000+060": at("2024-02-29 23:59:59"),
        # This time falls in the DST gap of the session time zone.
        "20250309023000": at("2025-03-09 02:30"),
        "20250229000000": None,
        "20250101240000": None,
        "20250101000060": None,
        "00000101000000": None,
        "2025010100000": None,
        " 20250101000000": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, times.packed_time, cases) == list(cases.values())


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    timestamps = ["2025-03-09T02:30:59.9999Z", "1969-12-31T23:59:59.5Z", None]
    expected_strings = ["2025-03-09 02:30:59.999", "1969-12-31 23:59:59.500", None]
    assert evaluate(spark, times.utc_text, timestamps, "TIMESTAMP") == expected_strings
    assert evaluate(spark, times.utc_date, timestamps, "TIMESTAMP") == [
        date(2025, 3, 9),
        date(1969, 12, 31),
        None,
    ]
    hour_starts = evaluate(
        spark, lambda ts: times.period_start(ts, times.HOUR), timestamps, "TIMESTAMP"
    )
    assert hour_starts == [at("2025-03-09 02:00"), at("1969-12-31 23:00"), None]


def test_parse_unsigned_int_accepts_only_digits(spark):
    cases = {
        "007": 7,
        "99999": 99999,
        "100000": None,
        "-1": None,
        "+1": None,
        " 1": None,
        "1\n": None,
        "": None,
    }
    assert evaluate(
        spark, lambda value: text.parse_unsigned_int(value, 5), cases
    ) == list(cases.values())


def test_name_key_lowercases_and_trims_only_spaces(spark):
    assert evaluate(spark, text.name_key, [" KÖ-1  ", "\ta b", None]) == [
        "kö-1",
        "\ta b",
        "",
    ]


def test_mentions_matches_phrases_literally(spark):
    assert evaluate(
        spark, lambda value: text.mentions(value, "A.%"), ["xa.%", "ab%", None]
    ) == [True, False, None]


def test_array_join_distinguishes_empty_arrays_from_empty_strings(spark):
    cases = [["b", None, "a"], [""], [None], [], None]
    assert evaluate(spark, lists.joined, cases, "ARRAY<STRING>") == [
        "b;a",
        "",
        None,
        None,
        None,
    ]
    assert evaluate(spark, lists.length, cases, "ARRAY<STRING>") == [3, 1, 1, 0, 0]
