"""Test CSV ingestion against a character-by-character reference parser and with round trips."""

import math
import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from cardscope.operators.bounded import create_local_table
from cardscope.plans.ingest import import_csv_tables, ingest_purchase_csv
from cardscope.sources.csv_tables import read_csv, write_blocks_as_csv, write_csv
from cardscope.sources.schemas import PURCHASE_SCHEMA, REQUIRED_PURCHASE_COLUMNS
from cardscope.sources.tables import read_table
from tests.support.tables import collect_records, write_tables

HEADER = ",".join(PURCHASE_SCHEMA.names)
VALID_FIELDS = "Y,C_1,88,N,1,A,80,M_1,-8,-0.703,2017-06-25 15:33:07,1.0,16,37".split(
    ","
)

# Synthetic edge cases, including deliberately corrupted fields.
EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        " ",
        '"a,b"',
        '"a""b"',
        '""""',
        '"open',
        'mid"dle',
        '"a"b',
        '"line\nbreak"',
        "back\\",
        "é😀",
        "a,b",
    ],
    *[
        "+7",
        "007",
        '"7"',
        " 7",
        "7\n",
        "٧",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1_0",
        "0x1F",
        "-",
    ],
    *["1.", ".5", ".", "1e3", "1E-400", "1e400", "1e", "1d", "NaN", "inf", "Infinity"],
    *[
        "2017-02-29 00:00:00",
        "2016-02-29 23:59:59",
        "2017-10-15 00:30:00",
        "2017-01-01 24:00:00",
    ],
    *[
        "2017-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2017-1-1 00:00:00",
        "2017-01-01T00:00:00",
        "2017-01-01",
    ],
]


def split_fields(line):
    """Split a CSV line into fields, or return None if a quote is unclosed or misplaced."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character != '"':
            fields[-1] += character
        elif character == '"':
            if state == "plain":
                return None
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == ",":
            fields.append("")
            state = "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse_value(text, type_name):
    """Parse a non-empty field as the given type, raising ValueError if it is invalid."""
    if (
        type_name == "integer"
        and set(text) <= set("+-0123456789")
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if (
        type_name == "double"
        and set(text) <= set("+-.eE0123456789")
        and math.isfinite(float(text))
    ):
        return float(text)
    if (
        type_name == "timestamp_ntz"
        and len(text) == 19
        and str(datetime.fromisoformat(text)) == text
    ):
        return datetime.fromisoformat(text)
    if type_name == "string":
        return text
    raise ValueError(text)


def parse_line(line):
    null_record = dict.fromkeys(PURCHASE_SCHEMA.names)
    fields = split_fields(line)
    if fields is None or len(fields) != len(PURCHASE_SCHEMA):
        return {"status": "malformed"} | null_record
    non_empty_fields = [
        (field, text) for field, text in zip(PURCHASE_SCHEMA, fields) if text
    ]
    try:
        parsed = {
            field.name: parse_value(text, field.dataType.typeName())
            for field, text in non_empty_fields
        }
    except ValueError:
        return {"status": "bad_value"} | null_record
    if not set(REQUIRED_PURCHASE_COLUMNS) <= set(parsed):
        return {"status": "missing"} | null_record
    return {"status": "ok"} | null_record | parsed


@pytest.fixture(scope="module")
def odd_feed_dir(tmp_path_factory):
    valid_line = ",".join(VALID_FIELDS)
    lines = [
        None,
        "",
        HEADER,
        HEADER.upper(),
        valid_line,
        valid_line,
        valid_line[:40],
        valid_line + ",",
        "," * 13,
    ]
    lines += [
        valid_line * 800,
        '"' + "x," * 40_000,
        '"x",' * 40_000,
        '"' + '""x' * 40_000 + '"',
    ]
    for index in range(len(VALID_FIELDS)):
        lines += [
            ",".join([*VALID_FIELDS[:index], field, *VALID_FIELDS[index + 1 :]])
            for field in EDGE_CASE_FIELDS
        ]
    feed = [
        {"line_no": 3 * i, "file_name": "a.csv", "raw_line": line}
        for i, line in enumerate(lines)
    ]
    return write_tables(tmp_path_factory.mktemp("feed"), purchase_feed=feed)


@pytest.mark.parametrize("tables", ["odd_feed_dir", "small_dir"])
def test_ingestion_matches_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        row["line_no"]: {"line_no": row["line_no"], "file_name": row["file_name"]}
        | parse_line(row["raw_line"])
        for row in collect_records(read_table(spark, data_dir, "purchase_feed"))
        if row["raw_line"] not in (None, "", HEADER)
    }
    assert {row["status"] for row in expected.values()} == {
        "ok",
        "malformed",
        "bad_value",
        "missing",
    }
    assert collect_records(ingest_purchase_csv(spark, data_dir), "line_no") == expected


def test_ingestion_is_idempotent_and_quarantines_rejected_lines_unchanged(
    spark, odd_feed_dir, tmp_path
):
    ingest_purchase_csv(spark, odd_feed_dir, tmp_path)
    ingested = collect_records(
        ingest_purchase_csv(spark, odd_feed_dir, tmp_path), "line_no"
    )
    feed = collect_records(read_table(spark, odd_feed_dir, "purchase_feed"), "line_no")
    quarantine = collect_records(
        spark.read.parquet(str(tmp_path / "tables" / "quarantine")), "line_no"
    )
    rejected = {
        line_no: row["status"]
        for line_no, row in ingested.items()
        if row["status"] != "ok"
    }
    assert quarantine == {
        line_no: feed[line_no] | {"status": status}
        for line_no, status in rejected.items()
    }


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b,c',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#a",
        "null",
        "inf",
        "😀",
    ]
    numbers = [
        None,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -1e-7,
        1 / 3,
    ]
    rows = [
        (text, number, row_id)
        for row_id, (text, number) in enumerate(zip(texts, numbers * 2, strict=True))
    ]
    df = create_local_table(spark, rows, "text string, `x&-1.5` double, row_id int")
    write_csv(df, str(tmp_path / "stage"))
    assert collect_records(
        read_csv(spark, str(tmp_path / "stage"), df.schema), "row_id"
    ) == collect_records(df, "row_id")


def test_imported_rows_are_numbered_in_file_order_across_splits(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "3000")
    card_ids = [f"C_{number}" for number in random.Random(4).sample(range(1000), 300)]
    lines = [",".join(["Y", card_id, *VALID_FIELDS[2:]]) for card_id in card_ids]
    csv_dir = tmp_path / "new_merchant_transactions.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text("\n".join([HEADER, *lines[:80]]))
    (csv_dir / "2.csv").write_text("\r\n".join([HEADER, *lines[80:]]))

    output_dir = tmp_path / "tables"
    summary = collect_records(import_csv_tables(spark, tmp_path, output_dir))
    assert [(row["table_name"], row["row_count"]) for row in summary] == [
        ("new_transactions", 300)
    ]
    rows = collect_records(read_table(spark, output_dir, "new_transactions"), "txn_id")
    assert [rows[txn_id]["card_id"] for txn_id in range(300)] == card_ids
    with pytest.raises(AnalysisException, match="already exists"):
        import_csv_tables(spark, tmp_path, output_dir)


def test_large_file_is_written_as_ordered_part_files(spark, tmp_path):
    blocks = [
        (-500, "a.csv", "n,text\r\n"),
        (-499, "a.csv", ""),
        (900, "b.csv", "n,text\n900,y\n"),
    ]
    blocks += [
        (block_no, "a.csv", f"{block_no},x\r\n\r\n") for block_no in range(-100, 100)
    ]
    blocks_df = create_local_table(
        spark, blocks[::-1], "block_no bigint, file_name string, content string"
    )
    write_blocks_as_csv(blocks_df, ["n", "text"], str(tmp_path / "parts"))
    parts = [
        path.read_text().split() for path in sorted(tmp_path.glob("parts/*/*/part-*"))
    ]
    assert all(lines[0] == "n,text" and len(lines) < 60 for lines in parts)
    assert [line for lines in parts for line in lines[1:]] == [
        *(f"{i},x" for i in range(-100, 100)),
        "900,y",
    ]
