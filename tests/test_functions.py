from __future__ import annotations

import csv
import io
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import day, parse_timestamp, collect_rows
from tillhouse.functions import csv_text, dates, missing, money, sql_text, text
from tillhouse.functions.draws import RowRandom
from tillhouse.schemas import DATE, ID, TIMESTAMP, INT, MONEY, TEXT, schema

# Synthetic characters that cover edge cases in case mapping and whitespace stripping.
EDGE_CASE_CHARS = (
    "aAzZ09 '-.\t\n\x1c\x85\xa0\u2003\u3000\u200b\u0301éÉßẞİıǅǆﬁΣσςΑжЖªʰ漢😀"
)
edge_case_texts = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=8), min_size=150, max_size=150
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def evaluate(spark, column_fn, values, dtype=TEXT) -> list:
    df = spark.createDataFrame(pa.table({"value": values}), schema(value=dtype))
    return [value for (value,) in collect_rows(df.select(column_fn(F.col("value"))))]


@few_examples
@given(edge_case_texts)
def test_strip_and_case_mapping_match_python_unicode_semantics(spark, values):
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]
    assert evaluate(spark, text.title_case, values) == [
        value.title() for value in values
    ]
    assert evaluate(spark, text.clean_email, values) == [
        value.strip().lower() for value in values
    ]


def test_full_name_normalizes_simple_and_edge_case_names_consistently(spark):
    names = ["ana", "McLEOD", "x", "ana\n", " ana", "ana lee", "éva", "o'hara", ""]
    result = evaluate(spark, lambda name: text.full_name(name, F.lit("vALE")), names)
    assert result == [f"{name.strip().title()} Vale" for name in names]


def test_title_case_starts_a_word_after_any_non_letter(spark):
    names = ["o'KEL-vry", "r2d2", "e\u0301va", "ΟΔΥΣΣΕΥΣ", "ΑΣ'Α", None]
    expected = ["O'Kel-Vry", "R2D2", "E\u0301Va", "Οδυσσευς", "Ασ'Α", None]
    assert evaluate(spark, text.title_case, names) == expected


def test_capitalize_does_not_trim(spark):
    names = ["hDMI Cable", " lead", "", "İX", "ΑΣ", None]
    assert evaluate(spark, text.capitalize, names) == [
        "Hdmi cable",
        " lead",
        "",
        "İx",
        "Ας",
        None,
    ]


def test_one_line_replaces_only_line_feeds(spark):
    assert evaluate(spark, text.one_line, ["a\n\nb\r\nc", None]) == [
        "a, , b\r, c",
        None,
    ]


def test_status_key_ignores_only_spaces_and_ascii_case(spark):
    statuses = [" SHIPPED ", "Shipped\t", "SHİPPED"]
    assert evaluate(spark, text.status_key, statuses) == [
        "shipped",
        "shipped\t",
        "shİpped",
    ]


def test_only_exact_missing_markers_become_null(spark):
    non_markers = ["none", "NA ", " ", "Null"]
    result = evaluate(
        spark, missing.marker_to_null, [*non_markers, *missing.MISSING_MARKERS]
    )
    assert result == non_markers + [None] * len(missing.MISSING_MARKERS)


def test_whole_cents_rounds_half_to_even(spark):
    prices = [Decimal(price) for price in ("1.0050", "1.0150", "-1.0250", "1.0051")]
    rounded = evaluate(spark, money.whole_cents, prices, MONEY)
    assert [str(price) for price in rounded] == ["1.00", "1.02", "-1.02", "1.01"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_as_money_raises_on_overflow(spark, request, ansi):
    request.getfixturevalue("settings")({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="does not fit"):
        spark.range(1, 2).select(
            money.as_money(F.col("id") * F.lit(Decimal(10**15)))
        ).collect()


def test_calendar_attributes(spark):
    def build_attributes_struct(date):
        return F.struct(*dates.calendar_attributes(date).values())

    (row,) = evaluate(spark, build_attributes_struct, [day("2022-01-01")], DATE)
    assert list(row.values()) == [1, 1, 1, 2022, "January", "Saturday", 5, "01"]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    in_dst_gap = parse_timestamp("2023-03-12 02:30:00.000001")
    assert evaluate(spark, dates.hour_start, [in_dst_gap], TIMESTAMP) == [
        parse_timestamp("2023-03-12 02:00")
    ]

    def seconds_since_midnight(value):
        return dates.seconds_between(dates.start_of_day(value.cast("date")), value)

    after_dst_gap = parse_timestamp("2023-03-12 04:00:00.000001")
    assert evaluate(spark, seconds_since_midnight, [after_dst_gap], TIMESTAMP) == [
        Decimal("14400.000001")
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\t', max_size=5), min_size=2), min_size=50, max_size=50
    )
)
def test_split_fields_parses_csv_writer_output(spark, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert (
            evaluate(spark, csv_text.split_fields, buffer.getvalue().splitlines())
            == records
        )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    lines = ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"a\\"b"', '"""']
    assert evaluate(spark, csv_text.split_fields, lines) == [None] * len(lines)


def test_split_fields_handles_very_long_lines(spark):
    line = '"' + 'x""' * 100_000 + '"' + ",y" * 20_000
    assert evaluate(spark, csv_text.split_fields, [line]) == [
        ['x"' * 100_000] + ["y"] * 20_000
    ]


@pytest.mark.parametrize(
    "kind, sound, faulty",
    [
        (
            ID,
            {"-007": -7, str(2**63 - 1): 2**63 - 1},
            ["+1", " 1", "1.0", "1\n", "١", str(2**63)],
        ),
        (INT, {"0": 0}, [str(2**31), "1e3"]),
        (
            MONEY,
            {"3": 3, "-0.5000": Decimal("-0.5")},
            [".5", "5.", "1.00001", "1" + "0" * 15],
        ),
        (
            DATE,
            {"2020-02-29": day("2020-02-29")},
            ["2021-02-29", "2021-2-3", "2021-02-03 00:00"],
        ),
    ],
)
def test_parse_field_casts_only_well_formed_values(spark, kind, sound, faulty):
    result = evaluate(
        spark, lambda field: csv_text.parse_field(field, kind), [*sound, *faulty]
    )
    assert result == [*sound.values()] + [None] * len(faulty)


def test_sql_literals(spark):
    def render_literals(values, dtype):
        return evaluate(
            spark, lambda value: sql_text.sql_literal(value, dtype), values, dtype
        )

    prices = [Decimal(price) for price in ("1200", "0.5", "0", "-0.0001", "10.0100")]
    assert render_literals(prices, MONEY) == [
        "1200.0",
        "0.5",
        "0.0",
        "-0.0001",
        "10.01",
    ]
    assert render_literals([day("2021-03-04"), None], DATE) == ["'2021-03-04'", "NULL"]
    assert render_literals(["it's a\\n\r\n", "", "NULL"], TEXT) == [
        r"'it''s a\\n\r\n'",
        "''",
        "'NULL'",
    ]


def test_row_random_values_are_uniform_and_independent(spark):
    rng = RowRandom(7, "id")
    df = spark.range(50_000).withColumns({label: rng.fraction(label) for label in "ab"})
    mean, correlation = df.agg(F.avg("a"), F.corr("a", "b")).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)
