"""Tests for reading and writing CSV and JSON Lines files. The malformed lines are synthetic."""

import gzip
import json
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfrank.plans import ingest
from shelfrank.schema import TEXT_INTERACTIONS_SCHEMA
from shelfrank.sources.csv_files import read_csv, write_csv
from shelfrank.sources.json_files import parse_json_lines
from shelfrank.sources.lines import read_lines
from shelfrank.sources.scratch import create_scratch_folder
from shelfrank.sources.tables import small_table
from tests.support import LINES_DDL, collect_multiset, settings, store

CSV = """user_id,book_id,is_read,rating,is_review
1,10,1,5,1
ab12,11,0,0,0

4294967298,"12",+1,,0
3,13
5,14,True, 5,1.0,extra
"""

UNREADABLE = [
    "retrying",
    "17",
    "null",
    "[]",
    '[{"rating": 1}]',
    '{"rating": 1',
    '{"rating": 1,}',
    '{"rating": 1} x',
    '{"rating": 1},',
    '{"rating": 1}]}',
    '{"rating": 1}, {"rating": 2}',
    '{"rating": NaN}',
    "{'rating': 1}",
]
RECORDS = {
    "{}": (None, None, None, None, 0),
    '{"user_id": " a", "book_id": 10, "is_read": true, "rating": -7}': (
        " a",
        "10",
        1,
        -7,
        0,
    ),
    '{"user_id": "", "book_id": 1.0, "is_read": false, "rating": 4.0}': (
        None,
        None,
        0,
        None,
        0,
    ),
    '{"user_id": [1], "book_id": {"a": 1}, "is_read": 1, "rating": "4"}': (
        None,
        None,
        None,
        None,
        0,
    ),
    '{"user_id": true, "book_id": 1e2, "is_read": "true", "rating": true}': (
        None,
        None,
        None,
        None,
        0,
    ),
    '{"book_id": '
    + "9" * 40
    + ', "rating": 2147483648}': (None, "9" * 40, None, None, 0),
    '\t{"review_text_incomplete": " ", "user_id": "\\u00eb"} ': (
        "ë",
        None,
        None,
        None,
        1,
    ),
    '{"review_text_incomplete": 5, "more": {"rating": 1}, "RATING": 2}': (
        None,
        None,
        None,
        None,
        0,
    ),
    '{"rating": 1, "rating": 2, "more": {"a": 1, "a": 2}}': (None, None, None, 2, 0),
}


def write_dump(path, *records):
    path.parent.mkdir(exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    path.write_text("\n".join(lines) + "\n")


def test_load_csv_maps_columns_by_position_and_is_idempotent(spark, tmp_path):
    (tmp_path / "export.csv").write_text(CSV)
    for _ in range(2):
        loaded_df = ingest.load_csv(
            spark, str(tmp_path / "export.csv"), str(tmp_path / "table")
        )
    assert collect_multiset(loaded_df) == Counter(
        [
            (1, 10, 1, 5, 1),
            (None, 11, 0, 0, 0),
            (4294967298, 12, 1, None, 0),
            (3, 13, None, None, None),
            (5, 14, None, None, None),
        ]
    )


@pytest.mark.parametrize("line", ["1,2,1,4.5,0", "1,2", "1,2,1,4,0,extra"])
def test_strict_read_accepts_empty_fields_and_rejects_malformed_lines(
    spark, tmp_path, line
):
    (tmp_path / "good.csv").write_text("a,b,c,d,e\n1,2,1,,0\n")
    assert read_csv(spark, str(tmp_path), strict=True).collect() == [(1, 2, 1, None, 0)]
    (tmp_path / "bad.csv").write_text(f"a,b,c,d,e\n{line}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path), strict=True).collect()


def test_audit_quarantines_malformed_lines_with_file_and_line_number(spark, tmp_path):
    (tmp_path / "export.csv").write_text(CSV)
    report_df = ingest.audit_csv(
        spark, str(tmp_path / "export.csv"), str(tmp_path / "quarantine")
    )
    assert collect_multiset(report_df) == {("export.csv", False, 6, 1, 2, 1, 1, 1): 1}
    assert set(collect_multiset(spark.read.parquet(str(tmp_path / "quarantine")))) == {
        ("export.csv", 3, "bad_value", "ab12,11,0,0,0"),
        ("export.csv", 6, "wrong_width", "3,13"),
        ("export.csv", 7, "wrong_width", "5,14,True, 5,1.0,extra"),
    }


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(' \t\r\n",\\#aë読📚\x00\ufeff', min_size=1, max_size=6),
        min_size=30,
        max_size=60,
    )
)
@example(["a\r\nb", "a\rb", "\n", '"', "\\", " a ", "null", "x" * 5000])
def test_string_ids_round_trip_through_csv(spark, ids):
    rows = [(user, book, None, 5, 0) for user, book in zip(ids, [None, *ids])]
    path = f"{create_scratch_folder(spark)}/csv"
    write_csv(small_table(spark, rows, TEXT_INTERACTIONS_SCHEMA.toDDL()), path)
    assert collect_multiset(
        read_csv(spark, path, TEXT_INTERACTIONS_SCHEMA, multi_line=True)
    ) == Counter(rows)


def test_parse_json_lines_enforces_field_types(spark):
    lines_df = small_table(
        spark, [(line, line) for line in RECORDS], "text string, raw_line string"
    )
    assert {row.text: row[1:] for row in parse_json_lines(lines_df).collect()} == {
        line: (*values, None) for line, values in RECORDS.items()
    }


def test_quarantines_lines_that_are_not_a_single_json_object(spark, tmp_path):
    write_dump(tmp_path / "in" / "poems.json", *UNREADABLE, "", "  ", *RECORDS)
    for _ in range(2):
        converted_df = ingest.json_to_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "csv")
        )
    assert collect_multiset(converted_df) == Counter(RECORDS.values())
    quarantine_df = spark.read.parquet(str(tmp_path / "csv" / "_quarantine"))
    assert collect_multiset(quarantine_df) == Counter(
        ("poems.json", n, line) for n, line in enumerate(UNREADABLE, 1)
    )


def test_quarantine_of_unpacked_archive_keeps_source_file_and_line_number(
    spark, tmp_path, either_plan
):
    locations = [
        (name, line_no)
        for name in ("b.json", "a/b: é.json")
        for line_no in range(1, 91)
    ]
    lines = [
        (n, name, line_no, ["{}", "", f"junk {n}"][n % 3])
        for n, (name, line_no) in enumerate(locations)
    ]
    ingest.unpack_json_archive(
        spark,
        store(spark, tmp_path / "archive", lines[::-1], LINES_DDL),
        f"{tmp_path}/in",
    )
    assert (
        ingest.json_to_csv(
            spark, f"{tmp_path}/in", f"{tmp_path}/csv", f"{tmp_path}/bad"
        ).count()
        == 60
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/bad")) == Counter(
        line[1:] for line in lines[2::3]
    )


@pytest.mark.parametrize("split_bytes", ["16", "1000"])
def test_only_the_first_line_is_a_header_and_only_spaces_are_blank(
    spark, tmp_path, split_bytes
):
    write_dump(tmp_path / "in" / "a.csv", "", "1,2,1,5,0", "3,4,1,5,0")
    write_dump(tmp_path / "in" / "b.csv", "9,9,1,5,0", "\t", "  ", "9,9,1,5,0")
    write_dump(tmp_path / "in" / "c.csv", "only a header")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": "1",
        },
    ):
        loaded_df = ingest.load_csv(spark, f"{tmp_path}/in", f"{tmp_path}/table")
    assert collect_multiset(loaded_df) == Counter(
        [(1, 2, 1, 5, 0), (3, 4, 1, 5, 0), (None,) * 5, (9, 9, 1, 5, 0)]
    )


def test_lines_are_numbered_across_splits_and_compressed_files(spark, tmp_path):
    texts = [f"line {n}" for n in range(1, 301)]
    (tmp_path / "a.txt").write_text("\n".join(texts))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"first\n\nthird\n"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = sorted(map(tuple, read_lines(spark, str(tmp_path)).collect()))
    assert lines[:300] == [(n, "a.txt", n, text) for n, text in enumerate(texts, 1)]
    assert lines[300:] == [
        (301, "b.txt.gz", 1, "first"),
        (302, "b.txt.gz", 2, ""),
        (303, "b.txt.gz", 3, "third"),
    ]


def test_extract_trial_limits_valid_records_per_file(spark, tmp_path):
    write_dump(
        tmp_path / "in" / "a.json", *["junk"] * 40, *({"rating": n} for n in range(5))
    )
    write_dump(tmp_path / "in" / "b.json", {"rating": 9})
    ingest.extract_trial(
        spark, str(tmp_path / "in"), str(tmp_path / "csv"), max_records=2
    )
    assert sorted(
        row.rating for row in read_csv(spark, str(tmp_path / "csv")).collect()
    ) == [0, 1, 9]
    assert (
        ingest.extract_trial(spark, str(tmp_path / "in"), str(tmp_path / "csv")).count()
        == 6
    )


def test_indexed_json_is_written_only_once(spark, tmp_path):
    pairs = [("b", "10"), ("a", "9"), ("c", None), ("b", "11")]
    write_dump(
        tmp_path / "in" / "a.json",
        *({"user_id": user, "book_id": book} for user, book in pairs),
    )
    initial_df = ingest.index_json(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(row[5:] for row in initial_df.collect()) == [
        (0, 0, 1),
        (1, 2, 0),
        (2, 1, 1),
    ]

    files = sorted((tmp_path / "out").iterdir())
    write_dump(tmp_path / "in" / "b.json", {"user_id": "z", "book_id": "1"})
    assert collect_multiset(
        ingest.index_json(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    ) == collect_multiset(initial_df)
    assert sorted((tmp_path / "out").iterdir()) == files
