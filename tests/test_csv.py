"""Tests for parsing CSV fields, values and files. All input is synthetic, and much is deliberately malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, split_part

from followthrough.functions.parsing import (
    parse_boolean,
    parse_timestamp,
    split_csv_line,
)
from followthrough.jobs.loading import EXPORTED_TIME_FORMATS
from followthrough.operators.validation import check_values, split_lines
from followthrough.sources.csv_files import read_lines, read_records, write_table
from followthrough.sources.schemas import LEADS
from tests.made_up import lead
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    written_plans,
)


def reference_csv_split(line):
    """Split a line per RFC 4180, one character at a time. Return None if it is malformed."""
    fields, value, state = [], None, "start"
    for character in line + ",":
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == ",":
            fields.append(value)
            state, value = "start", None
        elif character == '"' and state != "bare":
            state, value = "quoted", "" if state == "start" else value + '"'
        elif character == '"' or state == "closed":
            return None
        else:
            state, value = "bare", (value or "") + character
    return None if state == "quoted" else fields


def evaluate_expression(spark, expression, texts):
    return dict(
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(lines=st.lists(st.text('",,a é\\\t', max_size=10), min_size=150, max_size=150))
def test_split_csv_line_matches_reference_parser(spark, lines):
    assert evaluate_expression(spark, split_csv_line("text"), lines) == {
        line: reference_csv_split(line) for line in lines
    }


def test_split_csv_line_handles_very_long_lines(spark):
    lines = ['a,"' + 'x,""y' * 100_000 + '"', '"' + '""' * 100_000, '"",' * 50_000]
    assert evaluate_expression(spark, split_csv_line("text"), lines) == {
        line: reference_csv_split(line) for line in lines
    }


def test_parse_timestamp(spark):
    valid = {
        " 2026-05-04 7:34 ": at("2026-05-04 07:34"),
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
    }
    invalid = [
        "",
        "2026-02-29 10:00",
        "2026-05-04",
        "2026-05-04 24:00",
        "2026-05-04 7:34\n",
        "2026-05-04 7:34Z",
        "2026-05-04 7:3",
    ]
    assert evaluate_expression(
        spark, parse_timestamp("text"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_custom_timestamp_formats_preserve_times_in_session_dst_gap(strained_spark):
    expected = {
        " 3/8/2026 2:30": at("2026-03-08 02:30"),
        "2026-03-08 2:31": at("2026-03-08 02:31"),
        "2/30/2026 2:30": None,
    }
    assert (
        evaluate_expression(
            strained_spark, parse_timestamp("text", ["M/d/yyyy H:mm"]), expected
        )
        == expected
    )


def test_parse_boolean(spark):
    expected = {
        " TRUE ": True,
        "On": True,
        "1": True,
        "f": False,
        "oFF": False,
        "": None,
        "tr": None,
        "\tyes": None,
        "10": None,
    }
    assert evaluate_expression(spark, parse_boolean("text"), expected) == expected


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        "",
        " a ",
        "a\nb",
        "a\r\nb",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "#x",
        "null",
        "Zoë 𝒜",
        "007",
        "x" * 100_000,
    ]
    received_at = at("2026-03-08 02:30:00.000123")
    rows = [
        lead(text, received_at, first_name=text, email=text, status=text)
        for text in texts
    ]
    rows.append(lead("L-1", received_at, email=None))
    write_table(make_df(spark, rows, LEADS.schema), f"{tmp_path}/leads.csv", LEADS)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    records_df = split_lines(
        read_records(session, f"{tmp_path}/leads.csv", multiline=True), LEADS
    )
    validated_df = check_values(records_df, LEADS, EXPORTED_TIME_FORMATS).select(
        *LEADS.columns, "well_formed", "reasons"
    )
    assert_same_rows(
        validated_df, [row | {"well_formed": True, "reasons": []} for row in rows]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    expected = []
    for extract, num_lines in (("a", 200), ("b + 100% é", 1)):
        lines = [
            "" if index % 7 == 3 else f"{extract}{index}" * (1 + index % 3)
            for index in range(num_lines)
        ]
        (tmp_path / extract).mkdir()
        (tmp_path / extract / "leads.csv").write_text("\r\n".join(lines) + "\r\n")
        expected += [
            {"extract": extract, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, start=1)
        ]
    extract = split_part("file_name", lit("/"), lit(1)).alias("extract")
    lines_df = read_lines(session, str(tmp_path), LEADS.file_name)
    assert_same_rows(lines_df.select(extract, "line_no", "line_text"), expected)


def test_lines_are_numbered_once_and_read_without_shuffle(spark, tmp_path):
    (tmp_path / "leads.csv").write_text(
        'head"er\n' + "plain\n" * 5_000 + '"two\nlines"\n\n"open\n'
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 5_000)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    read_plan = get_executed_plan(read_records(session, f"{tmp_path}/leads.csv"))
    assert "Aggregate" not in read_plan and "Exchange hashpartitioning" not in read_plan

    with written_plans() as plans:
        records_df = read_records(session, f"{tmp_path}/leads.csv", multiline=True)
    assert any("EqualTo(has_odd_quotes,true)" in plan for plan in plans)
    actual = sorted(
        map(
            tuple,
            records_df.where("line_text != 'plain'")
            .select("line_no", "line_text")
            .collect(),
        )
    )
    assert actual == [
        (1, 'head"er'),
        (5002, '"two\nlines"'),
        (5004, ""),
        (5005, '"open'),
    ]
