"""Tests for CSV loading and export. All lines, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tabwright.functions.csv_fields import MISSING_MARKERS
from tabwright.operators.line_faults import find_malformed_lines
from tabwright.session import default_settings
from tabwright.sources import csv_files, line_archive
from tests.support import assert_rows_equal, table

HEADER = "n,x,t"
SCHEMA = "n bigint, x double, t string"
ARCHIVE_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def write_csv_folder(tmp_path: Path, *files: list[str]) -> str:
    folder = tmp_path / "csv"
    folder.mkdir()
    for file_index, lines in enumerate(files):
        (folder / f"{file_index}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(folder)


def test_every_line_is_loaded_quarantined_or_counted(spark, tmp_path, out):
    accepted = {
        '+1,-.5e1,"a, ""b"""': (1, -5.0, 'a, "b"'),
        '"2",3., padded\\ ': (2, 3.0, " padded\\ "),
        "3": (3, None, None),
        ',"NA",na': (None, None, "na"),
        **{f'9,{marker},"{marker}"': (9, None, None) for marker in MISSING_MARKERS},
    }
    rejected = {
        '4,1,"cut off': "open_quote",
        "5,1,a,": "too_many_fields",
        **dict.fromkeys(
            ["1.0,1,a", "1, 2,a", "1,Infinity,a", "1,1d,a", "9" * 20], "wrong_type"
        ),
        **dict.fromkeys([HEADER, " "], "wrong_type"),
    }
    folder = write_csv_folder(
        tmp_path, [HEADER, *rejected, "", *accepted], [HEADER, "3"], [HEADER]
    )
    loaded_df = csv_files.load_csv(folder, out, "t", StructType.fromDDL(SCHEMA))
    assert_rows_equal(loaded_df, [*accepted.values(), accepted["3"]])
    assert_rows_equal(out.read("t_rejected").drop("file"), rejected.items())
    counts = dict(out.read("t_line_counts").collect())
    assert (counts["header"], counts["empty"]) == (3, 1)
    assert sum(counts.values()) == len(accepted) + len(rejected) + 5


def test_reading_file_in_multiple_splits_skips_only_the_header(spark, tmp_path):
    folder = write_csv_folder(tmp_path, [HEADER, *(f"{i},1,a" for i in range(300))])
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        lines_df = csv_files.read_lines(spark.read, folder)
        accepted_df = csv_files.accepted_rows(
            csv_files.parse_lines(lines_df, StructType.fromDDL(SCHEMA))
        )
        assert_rows_equal(accepted_df, [(i, 1.0, "a") for i in range(300)])


def test_header_mismatch_fails_load_without_creating_table(spark, tmp_path, out):
    folder = write_csv_folder(tmp_path, [HEADER, "1,2,a"], ["x,n,t", "1,2,a"])
    with pytest.raises(Exception, match=r"Expected the header n,x,t in .*1\.csv"):
        csv_files.load_csv(folder, out, "t", StructType.fromDDL(SCHEMA))
    assert not out.has("t")


def test_infers_schema_from_all_accepted_lines(tmp_path, out):
    header = "whole,gap,real,huge,word,day,none,flag,mixed"
    overflow_int = "9" * 20
    common_lines = ["1,1,1,1,1,2024-01-01,,True,0.5"] * 200
    rare_lines = [
        f"-2,NA,1e3,{overflow_int},one",
        f"3,,,,True,,,False,{overflow_int}",
        'a,"rejected',
        "a," * 9,
    ]
    loaded_df = csv_files.load_csv(
        write_csv_folder(tmp_path, [header, *common_lines], [header, *rare_lines]),
        out,
        "t",
    )
    assert loaded_df.schema == StructType.fromDDL(
        "whole bigint, gap double, real double, huge string, word string, day string, none double, "
        "flag boolean, mixed double"
    )
    assert_rows_equal(
        loaded_df.filter("whole != 1").select("huge", "flag"),
        [(overflow_int, None), (None, False)],
    )


def test_export_round_trip_preserves_line_breaks(spark, tmp_path, out):
    texts = [
        "a\nmiddle\n\nb\n",
        "\r",
        "a\r\nb",
        '"',
        '""a", b"',
        " \\",
        '\\"\\',
        "#x",
        "\ufeff\0é",
    ]
    texts += [" ", "\t\n ", "a,A", "long,\n" * 200_000]
    df = table(spark, enumerate([*texts, "", "NA", None]), "id long, text string")
    csv_files.write_csv(df, {"a": df.text, "A": df.id}, str(tmp_path / "csv"))
    loaded_df = csv_files.load_csv(str(tmp_path / "csv"), out, "t", multiline=True)
    assert loaded_df.dtypes == [("a", "string"), ("A__2", "bigint")]
    assert_rows_equal(
        loaded_df.select("A__2", "a"), enumerate([*texts, None, None, None])
    )


def test_multiline_mode_pads_short_records_and_quarantines_malformed_records(
    tmp_path, out
):
    folder = write_csv_folder(
        tmp_path, [HEADER, '1,2,"a\nb"', "", "3", '4,5,"c\nd",e', '6,x,"f\ng"']
    )
    loaded_df = csv_files.load_csv(
        folder, out, "t", StructType.fromDDL(SCHEMA), multiline=True
    )
    assert_rows_equal(loaded_df, [(1, 2.0, "a\nb"), (3, None, None)])
    rejected = [('4,5,"c\nd",e', "too_many_fields"), ('6,x,"f\ng"', "wrong_type")]
    assert_rows_equal(out.read("t_rejected").drop("file"), rejected)


def test_loads_single_file_with_bom_and_crlf_line_endings(tmp_path, out):
    path = tmp_path / "export.csv"
    path.write_bytes('"Row Id",a.b\r\n1,x\r\n2,\r\n'.encode("utf-8-sig"))
    loaded_df = csv_files.load_csv(str(path), out, "t")
    assert loaded_df.dtypes == [("Row Id", "bigint"), ("a.b", "string")]
    assert_rows_equal(loaded_df, [(1, "x"), (2, None)])


def test_restores_archived_lines_as_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_archive, "LINES_PER_RUN", 2)
    body = [
        (file_id, n, f"{file_id}-{n}" * (n > 2))
        for file_id in range(20)
        for n in range(2, 12)
    ]
    headers = [*((file_id, 1, HEADER) for file_id in range(20)), (20, 1, "only")]
    line_archive.write_files(
        table(spark, body + headers, ARCHIVE_SCHEMA), str(tmp_path / "csv"), 400
    )
    *parts, header_only_part = sorted(
        path.read_text().splitlines() for path in tmp_path.glob("csv/part-*")
    )
    assert header_only_part == ["only"] and [part[0] for part in parts] == [HEADER] * 3
    assert sorted(line for part in parts for line in part[1:]) == sorted(
        row[2] for row in body
    )


def test_validates_lines_against_per_file_header(spark):
    body = ["", '"a,b', '"a,b",c', "a,b,c", " "]
    lines = [
        (file_id, line_no, text)
        for file_id, header in ((1, "a,b"), (2, '"a,a",b,c'))
        for line_no, text in enumerate([header, *body], start=1)
    ]
    assert_rows_equal(
        find_malformed_lines(table(spark, lines, ARCHIVE_SCHEMA)),
        [
            (1, 2, "empty", None, 2),
            (1, 3, "open_quote", None, 2),
            (1, 5, "too_many_fields", 3, 2),
            (1, 6, "too_few_fields", 1, 2),
            (2, 2, "empty", None, 3),
            (2, 3, "open_quote", None, 3),
            (2, 4, "too_few_fields", 2, 3),
            (2, 6, "too_few_fields", 1, 3),
        ],
    )
