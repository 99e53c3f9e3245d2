"""Tests for reading CSV files as raw records. The corrupted files are synthetic test data."""

import gzip
import os
from random import Random

import pytest

from bestiary.session import session_settings
from bestiary.sources.csv_folder import read_csv_records
from tests.builders import HEADER, make_creature, format_csv_line, write_csv
from tests.comparison import rows_of
from tests.odd_tables import TEXTS


def read_record_texts(spark, folder):
    return [
        text
        for _, text in rows_of(
            read_csv_records(spark, f"csv:{folder}"), "record_id", "record_text"
        )
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_file_splits(any_spark, inbox, line_end):
    random = Random(0)
    texts = [*TEXTS[:-1], '\n"\n', '",\n,"', "a\n\nb\n", '\n","\n']
    rows = [
        make_creature(id, name=random.choice(texts), forms=random.choice(texts))
        for id in range(400)
    ]
    records = [HEADER, *(format_csv_line(row.values()) for row in rows)]
    write_csv(inbox / "big.csv", records, line_end)
    with session_settings(any_spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert read_record_texts(any_spark, inbox) == records


def test_truncated_record_does_not_affect_other_records(spark, inbox):
    records = [
        "id,name",
        '1,"cut o',
        '2,"whole, and quoted"',
        '3,"two\nlines"',
        "",
        '4,stray"quote',
        '5,"cut at the e',
    ]
    write_csv(inbox / "cut.csv", records)
    assert read_record_texts(spark, inbox) == records


def test_record_ids_are_ordered_by_file_modification_time(spark, inbox):
    write_csv(inbox / "a late+100%.csv", ["id", "3"])
    (inbox / "z.csv.gz").write_bytes(gzip.compress(b"id\n1\n2"))
    (inbox / "empty.csv").touch()
    (inbox / "notes.txt").write_text("not part of the delivery")
    os.utime(inbox / "z.csv.gz", (1000, 1000))
    assert rows_of(read_csv_records(spark, f"csv:{inbox}")) == [
        (1, "z.csv.gz", 1, "id"),
        (2, "z.csv.gz", 2, "1"),
        (3, "z.csv.gz", 3, "2"),
        (4, "a late+100%.csv", 1, "id"),
        (5, "a late+100%.csv", 2, "3"),
    ]


def test_empty_folder_returns_no_records(spark, inbox):
    inbox.mkdir()
    assert read_record_texts(spark, inbox) == []


def test_records_between_unmatched_quotes_are_preserved(spark, inbox):
    records = [
        HEADER,
        '5000,"cut',
        *(format_csv_line(make_creature(id).values()) for id in range(1000)),
        '5001,6 ft 2"',
    ]
    write_csv(inbox / "stray.csv", records)
    assert read_record_texts(spark, inbox) == records


def test_file_discovery_is_recursive_case_insensitive_and_logs_skipped_files(
    spark, inbox, caplog
):
    file_names = [
        "a.csv",
        "b.Csv",
        "day=1/x.csv",
        "day=2/x.csv",
        "sub folder/deeper/d.CSV",
    ]
    for name in [*file_names, "notes.txt", "_SUCCESS"]:
        write_csv(inbox / name, ["id", name])
        os.utime(inbox / name, (0, 0))
    records = rows_of(
        read_csv_records(spark, f"csv:{inbox}"), "file_name", "record_no", "record_text"
    )
    assert records == [
        record for name in file_names for record in [(name, 1, "id"), (name, 2, name)]
    ]
    assert caplog.messages[0].endswith("are not read: notes.txt")
    assert (
        rows_of(read_csv_records(spark, f"csv:{inbox}/a.csv"), "file_name")
        == [("a.csv",)] * 2
    )


def test_rejects_csv_file_that_spark_treats_as_hidden(spark, inbox):
    write_csv(inbox / "_c.csv", ["id", "1"])
    with pytest.raises(ValueError, match="_c.csv"):
        read_csv_records(spark, f"csv:{inbox}")
