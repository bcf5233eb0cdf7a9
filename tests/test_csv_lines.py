"""Tests for parsing CSV lines into typed rows. The malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from martwright.sources.csv_lines import PLAIN_CSV, QUOTED_CSV, CsvFormat, parse_lines


def parse(spark, lines, columns, csv_format=PLAIN_CSV):
    """Map each line to its parsed values, or to its parse error."""
    lines_df = spark.createDataFrame([(line,) for line in lines], "line_text STRING")
    rows = parse_lines(lines_df, columns, csv_format).collect()
    return {
        row.line_text: row.problem or tuple(row[name] for name in columns)
        for row in rows
    }


def check(spark, sql_type, valid, invalid):
    expected = {text: (value,) for text, value in valid.items()} | dict.fromkeys(
        invalid, "field"
    )
    assert parse(spark, expected, {"field": sql_type}) == expected


def test_parses_integers(spark):
    valid = {
        "007": 7,
        "-3": -3,
        "9223372036854775807": 2**63 - 1,
        "": None,
        "NULL": None,
    }
    check(
        spark,
        "BIGINT",
        valid,
        [
            "+3",
            " 3",
            "3 ",
            "3\r",
            "3.0",
            "1e3",
            "٣",
            "null",
            "-",
            "9223372036854775808",
        ],
    )


def test_decimals_round_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499": "1.00",
        "7": "7",
        "999.994": "999.99",
    }
    valid["0." + "3" * 60] = "0.33"
    valid = {text: Decimal(value) for text, value in valid.items()}
    check(
        spark,
        "DECIMAL(5,2)",
        valid,
        ["999.995", "1000", "1e2", ".5", "5.", "10%", "NaN", "9" * 60],
    )


def test_parses_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-1-2",
        "2025-01",
        "01/02/2025",
        "2025-01-02 00:00:00",
        "0000-01-01",
        "today",
    ]
    check(
        spark,
        "DATE",
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
        invalid,
    )


def test_parses_timestamps(spark):
    invalid = [
        "2025-01-02",
        "2025-01-02T03:04:05",
        "2025-01-02 24:00:00",
        "2025-01-02 03:04:5",
        "2025-01-02 03:04:05Z",
    ]
    check(
        spark,
        "TIMESTAMP_NTZ",
        {"2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5)},
        invalid,
    )


def test_preserves_strings_verbatim(spark):
    check(
        spark,
        "STRING",
        {text: text for text in ("null", " NULL", " ", '"Asia"', "a\\b")}
        | {"NULL": None},
        [],
    )


def test_field_count_error_takes_precedence_over_first_invalid_column(spark):
    expected = {
        "x": "field_count",
        "x,y,": "field_count",
        '"1,5",2': "field_count",
        "x,y": "a",
        "1,y": "b",
    }
    assert parse(spark, expected, {"a": "BIGINT", "b": "BIGINT"}) == expected


def test_parses_quoted_fields(spark):
    long_text = 'a"' * 20_000
    expected = {
        '"1","a,b"': (1, "a,b"),
        '1,"say ""hi"""': (1, 'say "hi"'),
        '1,a"b': (1, 'a"b'),
        '1, "a"': (1, ' "a"'),
        ',""': (None, ""),
        'NULL,"NULL"': (None, "NULL"),
        '1,"' + long_text.replace('"', '""') + '"': (1, long_text),
        '"",a': "id",
        '1,"open': "quoting",
        '1,"a"b': "quoting",
        '1,"a""': "quoting",
        '1,"a",': "field_count",
    }
    assert (
        parse(spark, expected, {"id": "BIGINT", "name": "STRING"}, QUOTED_CSV)
        == expected
    )


def test_supports_custom_delimiter(spark):
    columns = {"id": "BIGINT", "name": "STRING"}
    assert parse(spark, ["1|a,b"], columns, CsvFormat("|")) == {"1|a,b": (1, "a,b")}
    assert parse(spark, ['1|"a|b"'], columns, CsvFormat("|", quoted=True)) == {
        '1|"a|b"': (1, "a|b")
    }
