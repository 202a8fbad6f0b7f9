import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from jobtide.functions.aggregates import count_positions, position_block
from jobtide.functions.dates import (
    effective_day,
    effective_within,
    window_start_date,
    truncate_to_hour,
    posted_within,
)
from jobtide.functions.fields import (
    split_csv_record,
    get_csv_field,
    parse_ad_id,
    written_date,
)
from jobtide.functions.places import extract_city, classify_geo_level, extract_province
from jobtide.functions.text import (
    has_whole_word,
    is_blank,
    stripped,
    trimmed,
    word_bigrams,
    split_words,
)
from tests.rows import make_df, collect_sorted_tuples

NOON = datetime(2024, 3, 31, 12)


def evaluate(spark, function, texts):
    return dict(
        make_df(spark, "text string", zip(texts))
        .select("text", function(col("text")))
        .collect()
    )


def test_trimmed_removes_control_characters_but_keeps_no_break_space(spark):
    expected = {
        None: "",
        " \t\x00a b\x1f": "a b",
        "\xa0a ": "\xa0a",
        "\x7f": "\x7f",
        "\n": "",
    }
    assert evaluate(spark, trimmed, expected) == expected
    assert evaluate(spark, is_blank, expected) == {
        text: trimmed_text == "" for text, trimmed_text in expected.items()
    }


def test_stripped_removes_exactly_unicode_whitespace(spark):
    ranges = [(0x09, 0x0D), (0x1C, 0x20), (0x2000, 0x200A), (0x2028, 0x2029)]
    whitespace = {0x85, 0xA0, 0x1680, 0x202F, 0x205F, 0x3000}.union(
        *(range(low, high + 1) for low, high in ranges)
    )
    results = evaluate(spark, stripped, [*map(chr, range(0x3100)), "\ufeff"])
    assert {
        ord(text) for text, stripped_text in results.items() if stripped_text == ""
    } == whitespace


def test_parse_ad_id_accepts_only_ascii_int64(spark):
    valid_cases = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "\x00 -7\t": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "+",
            "7.0",
            "7e0",
            "1_0",
            "0x1F",
            "7 7",
            "7\xa0",
            "7\x7f",
            "٧",
            str(2**63),
        ]
    )
    assert (
        evaluate(spark, parse_ad_id, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_date_parsing_keeps_local_date_and_requires_utc_offset(spark):
    valid_times = [
        "T00:30:00+02:00",
        "T23:30:00-05:00",
        "T10:00Z",
        "t10:00:00.123456789z",
        "T10:00+01",
        "T10:00-18:00:00",
    ]
    invalid_times = [
        "",
        "T10:00:00",
        " 10:00Z",
        "T24:00Z",
        "T10:00:60Z",
        "T10:00+0100",
        "T10:00+18:01",
        "T10Z",
        "T10:00Z\n",
    ]
    expected = {
        **{f"2024-03-01{time}": date(2024, 3, 1) for time in valid_times},
        **{f"2024-03-01{time}": None for time in invalid_times},
        "2024-02-29T10:00Z": date(2024, 2, 29),
        "2023-02-29T10:00Z": None,
        None: None,
    }
    assert evaluate(spark, written_date, expected) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\n\r🚀', max_size=4), min_size=1, max_size=4),
        min_size=30,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    def serialize_record(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_record(text):
        return struct(
            size(split_csv_record(text)),
            *(get_csv_field(split_csv_record(text), index) for index in range(4)),
        )

    expected = {
        serialize_record(fields, quoting): (
            len(fields),
            *(field or None for field in fields),
            *[None] * (4 - len(fields)),
        )
        for fields in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    }
    assert evaluate(spark, parse_record, expected) == expected


def test_parses_very_long_quoted_csv_field(spark):
    record = '"' + 'a"",' * 50_000 + '",b'
    assert evaluate(
        spark, lambda text: get_csv_field(split_csv_record(text), 0), [record]
    ) == {record: 'a",' * 50_000}


def test_parses_location_components_by_position(spark):
    def parse_location(location):
        city = extract_city(location)
        province = extract_province(location)
        return struct(
            city,
            province,
            classify_geo_level(city, province),
            has_whole_word(location, ["Rome", "Roma", "Lazio"]),
        )

    expected = {
        "Roma, Lazio": ("Roma", "Lazio", "city", True),
        "ROME": ("ROME", "", "city", True),
        "Italia": ("Italia", "", "country", False),
        "italiano, Veneto": ("italiano", "Veneto", "country", False),
        "Italia, provincia di Roma": ("Italia", "provincia di Roma", "province", True),
        " Milano ,\xa0Provincia di Milano": (
            "Milano",
            "Provincia di Milano",
            "province",
            False,
        ),
        "Bari, Provincia di ": ("Bari", "Provincia di", "city", False),
        "Provincia di Latina, Lazio": ("Provincia di Latina", "Lazio", "city", True),
        "Ostia, Roma, Lazio": ("Ostia", "Roma, Lazio", "city", True),
        "Bologna, Emilia-Romagna": ("Bologna", "Emilia-Romagna", "city", False),
        "Romaè": ("Romaè", "", "city", False),
        "𐐀Roma": ("𐐀Roma", "", "city", False),
        ", Lazio": ("", "Lazio", "city", True),
        None: ("", "", "city", False),
    }
    assert evaluate(spark, parse_location, expected) == expected


def test_trailing_windows_preserve_time_of_day_and_have_no_upper_bound(spark):
    created_at = datetime(2024, 3, 31, 6)
    cases = [
        (None, None, None, None, None),
        (None, datetime(2024, 1, 1, 11, 59, 59), None, None, None),
        (None, datetime(2024, 1, 1, 12), None, None, date(2024, 1, 1)),
        (date(2024, 1, 1), created_at, False, False, None),
        (date(2024, 3, 1), created_at, False, False, date(2024, 3, 1)),
        (date(2024, 3, 24), created_at, False, True, date(2024, 3, 24)),
        (date(2024, 3, 25), created_at, True, True, date(2024, 3, 25)),
        (date(2024, 4, 15), created_at, True, True, date(2024, 4, 15)),
    ]
    df = make_df(spark, "posted_at date, created_at timestamp_ntz", cases)
    trend_day = when(effective_within(NOON, 90), effective_day())
    assert (
        collect_sorted_tuples(
            df, "*", posted_within(NOON, 7), posted_within(NOON, 30), trend_day
        )
        == cases
    )


@pytest.mark.parametrize("hour, first_day", [(0, 24), (1, 25)])
def test_window_includes_cutoff_date_only_at_midnight(hour, first_day):
    assert window_start_date(datetime(2024, 3, 31, hour), 7) == date(2024, 3, first_day)


def test_truncate_to_hour_preserves_hour_in_session_dst_gap(spark):
    df = make_df(spark, "at timestamp_ntz", [(datetime(2024, 3, 31, 2, 30),)])
    assert collect_sorted_tuples(df, truncate_to_hour("at")) == [
        (datetime(2024, 3, 31, 2),)
    ]


def test_extracts_word_bigrams(spark):
    texts = ["", "one", "a_b, è3"]
    assert list(
        evaluate(spark, lambda text: word_bigrams(split_words(text)), texts).values()
    ) == [[], [], ["a b", "b è3"]]


def test_count_positions_ignores_duplicates(spark):
    positions = [-65, -1, 0, 0, 1, 63, 63, 64, 128, 2**40]
    blocks = make_df(spark, "pos bigint", zip(positions)).groupBy(position_block("pos"))
    counts = blocks.agg(
        count_positions("pos").alias("all"),
        count_positions("pos", col("pos") > 1).alias("late"),
    )
    assert collect_sorted_tuples(counts, F.sum("all"), F.sum("late")) == [(8, 4)]
