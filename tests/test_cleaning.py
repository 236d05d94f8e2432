"""Tests for text, name and timestamp cleaning. The corrupted inputs are synthetic."""

import random
import re
import sys
from datetime import datetime

from pyspark.sql import functions as F

from callhouse.functions import cleaning, clock
from tests.support import apply_column_function, get_query_plan, to_tuples

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
ALPHABET = [
    *WHITESPACE_CHARS,
    *" " * 20,
    *"abcXYZ-'" * 6,
    *"\x00\x01\x7f\x9b\u200b\u180e\ufeffÉßǆİ’🙂",
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(12))) for _ in range(count)]


def reference_clean(text: str) -> str:
    valid_chars = (
        char
        for char in " ".join(text.split())
        if char >= " " and not "\x7f" <= char <= "\x9f"
    )
    return "".join(valid_chars).strip(" ")


def test_clean_text_matches_python_reference(spark):
    texts = random_texts(5_000)
    assert apply_column_function(spark, cleaning.clean_text, texts) == [
        reference_clean(text) for text in texts
    ]
    assert apply_column_function(spark, cleaning.cleans_to_nothing, texts) == [
        not reference_clean(t) for t in texts
    ]


def test_removing_control_characters_can_leave_double_spaces(spark):
    assert apply_column_function(spark, cleaning.clean_text, ["a \x00 b", None]) == [
        "a  b",
        "",
    ]


def test_call_ids_are_trimmed_and_truncated(spark):
    ids = [*random_texts(2_000), "\xa0" + "x" * 49 + " y"]
    assert apply_column_function(spark, cleaning.clean_call_id, ids) == [
        text.strip()[:50] for text in ids
    ]
    assert apply_column_function(spark, cleaning.is_blank, ids) == [
        not text.strip() for text in ids
    ]


def test_unpadded_ids_skip_regex_trim_but_are_still_truncated(spark, capsys):
    cases = {
        None: None,
        "": "",
        "!C1~": "!C1~",
        "C1\n": "C1",
        "C 1": "C 1",
        "x" * 70_000: "x" * 50,
    }
    assert apply_column_function(spark, cleaning.clean_call_id, cases) == list(
        cases.values()
    )
    cleaned_df = spark.range(1).select(
        cleaning.clean_call_id(F.col("id").cast("string"))
    )
    assert re.search(
        r"CASE WHEN .* ELSE regexp_replace", get_query_plan(cleaned_df, capsys)
    )


def test_normalizes_agent_names(spark):
    cases = {
        None: "Unknown Agent",
        "": "Unknown Agent",
        " \t\x07": "",
        "o'VELM ana-ke": "O'velm Ana-ke",
        "a \x00 b": "A B",
        "ǆan ßel ΟΔΟΣ": "ǅan Ssel Οδος",
        "x" * 99 + " y": "X" + "x" * 98 + " ",
    }
    assert apply_column_function(spark, cleaning.clean_agent_name, cases) == list(
        cases.values()
    )


def test_parses_and_formats_valid_call_times(spark):
    cases = {
        "2024-1-5 3:4:5": datetime(2024, 1, 5, 3, 4, 5),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2025-03-09 02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    assert apply_column_function(spark, clock.parse_call_time, cases) == list(
        cases.values()
    )
    formatted = apply_column_function(
        spark, lambda t: clock.format_call_time(clock.parse_call_time(t)), cases
    )
    assert formatted == [time.isoformat() for time in cases.values()]


def test_invalid_call_times_parse_to_null(spark):
    day, valid = "2025-01-01", "2025-01-01 10:00:00"
    texts = [
        *(
            None,
            "",
            day,
            "1735725600",
            f" {valid}",
            f"{day}t10:00:00",
            f"{day}  10:00:00",
        ),
        *(valid + suffix for suffix in ("Z", "+01:00", ".", ".1234567", " ", "\n")),
        *(
            f"{day} {time}"
            for time in ("10:00", "24:00:00", "10:60:00", "10:00:60", "١٠:00:00")
        ),
        *(
            f"{date} 10:00:00"
            for date in ("0000-01-01", "2025-02-29", "2025-13-01", "25-01-01")
        ),
    ]
    assert apply_column_function(spark, clock.parse_call_time, texts) == [None] * len(
        texts
    )


def test_duration_estimates_preserve_floating_point_evaluation_order(spark):
    size = F.col("id")
    estimates_df = spark.range(3_000).select(
        size, cleaning.seconds_by_words(size), cleaning.seconds_by_characters(size)
    )
    rows = to_tuples(estimates_df)
    assert [n for n, by_words, _ in rows if by_words != n * 52 // 100] == [
        475,
        950,
        1900,
    ]
    assert rows[475] == (475, 246, 45)
    assert rows[0] == (0, 0, 0)
