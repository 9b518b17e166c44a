"""Tests for reading and exporting CSV sources. All file contents are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from carehouse.session import temporary_settings
from carehouse.sources.csv_files import (
    DIALECT,
    SourceError,
    read_with_inferred_schema,
    read_source,
    write_source,
)
from carehouse.sources.schemas import CLAIMS, CONSULTAS, PATHOLOGIES, TERMS
from tests.support import assert_same_rows, make_input_df


def read_text(spark, source_dir, source, text):
    (source_dir / source.file_name).write_bytes(text.encode())
    return read_source(spark, str(source_dir), source)


@pytest.mark.parametrize("source", [CONSULTAS, CLAIMS], ids=lambda source: source.name)
def test_export_round_trips_arbitrary_text(spark, tmp_path, source):
    rng = random.Random(5)
    tokens = [
        '"',
        "\\",
        ";",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "ñ",
        "😀",
        "\ufeff",
        "\x00",
        "null",
    ]
    string_columns = source.columns_of_type("string")
    records = [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in string_columns
        }
        for _ in range(1500)
    ]
    records += [{}, {string_columns[0]: "x" * 200_000}]
    write_source(
        make_input_df(spark, source.name, records).repartition(3), str(tmp_path), source
    )
    expected = [
        tuple(record.get(name) or None for name in source.columns) for record in records
    ]
    assert_same_rows(read_source(spark, str(tmp_path), source), expected)


def test_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    df = read_text(
        spark,
        tmp_path,
        PATHOLOGIES,
        '\ufeff"NAME",Cap.1,Id,code\r\n"Tos, seca",x,7,""\r\n',
    )
    assert df.columns == ["id", "code", "name", "cap.1"]
    assert_same_rows(df, [(7, None, "Tos, seca", "x")])


def test_parses_min_and_max_dates(spark, tmp_path):
    df = read_text(
        spark,
        tmp_path,
        TERMS,
        "\ufeff" + ",".join(TERMS.columns) + "\n1,,0001-01-01,9999-12-31",
    )
    assert_same_rows(df, [(1, None, date.min, date.max)])


@pytest.mark.parametrize("text", ["", "id,code\n1,A01\n", "id,code,name,CODE\n"])
def test_rejects_invalid_header(spark, tmp_path, text):
    with pytest.raises(SourceError, match="lacks or doubles"):
        read_text(spark, tmp_path, PATHOLOGIES, text)


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(SourceError, match=TERMS.file_name):
        read_source(spark, str(tmp_path), TERMS)


@pytest.mark.parametrize(
    "record", ["1,A01", "1,A01,Tos,extra", "one,A01,Tos", '1,"A01,Tos', '1,"A"01,Tos']
)
def test_rejects_malformed_record(spark, tmp_path, record):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED|never closed"):
        read_text(
            spark, tmp_path, PATHOLOGIES, f"id,code,name\n2,B02,Gripe\n{record}\n"
        ).collect()


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    csv_dir = tmp_path / PATHOLOGIES.file_name
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("id,code,name\n1,A01,Tos\n")
    (csv_dir / "b.csv").write_text("id,name,code\n2,Gripe,B02\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_source(spark, str(tmp_path), PATHOLOGIES).collect()


def test_infers_schema(spark, tmp_path):
    (tmp_path / "visits.csv").write_text('ID;VisitDay;note\n1;2024-03-05;"a;\n""b"""\n')
    df = read_with_inferred_schema(spark, str(tmp_path / "visits.csv"), ";")
    assert df.dtypes == [("id", "int"), ("visit_day", "date"), ("note", "string")]
    assert_same_rows(df, [(1, date(2024, 3, 5), 'a;\n"b"')])


@pytest.mark.parametrize("separator", [",", "*"])
def test_inferred_schema_read_splits_large_file_alongside_multiline_file(
    spark, tmp_path, separator
):
    (tmp_path / "a.csv").write_text(
        f"id{separator}note\n"
        + "".join(f"{n}{separator}Tos {n}\n" for n in range(9000))
    )
    (tmp_path / "b.csv").write_text(
        f'ID{separator}note\n3000000000{separator}"two\nlines"\n'
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = read_with_inferred_schema(spark, str(tmp_path), separator)
        assert df.dtypes == [("id", "bigint"), ("note", "string")]
        assert_same_rows(
            df, [*[(n, f"Tos {n}") for n in range(9000)], (3_000_000_000, "two\nlines")]
        )
        assert df.select(F.spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize(
    "text",
    [
        "\n",
        "a,b\n",
        "a\n1\n \n",
        'a,b,c,d,e,f,g\n 1,true,2024-03-05 10:00:00,"",1e3,"4\n",12345678901234567890\n',
    ],
)
def test_inferred_schema_matches_spark_multiline_read(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    expected_df = spark.read.csv(
        str(tmp_path), multiLine=True, inferSchema=True, **DIALECT
    )
    assert read_with_inferred_schema(spark, str(tmp_path)).dtypes == expected_df.dtypes


def test_rejects_headers_that_collide_after_normalization(spark, tmp_path):
    (tmp_path / "visits.csv").write_text("VisitDay,visit day\n1,2\n")
    with pytest.raises(ValueError, match="visit_day"):
        read_with_inferred_schema(spark, str(tmp_path / "visits.csv"))


def test_preserves_quoted_newlines_in_crlf_file(spark, tmp_path):
    df = read_text(
        spark, tmp_path, PATHOLOGIES, 'id,code,name\r\n1,A01,"a\r\nb\nc"\r\n2,B02,d\r\n'
    )
    assert_same_rows(df, [(1, "A01", "a\r\nb\nc"), (2, "B02", "d")])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_preserves_arbitrary_text_in_crlf_file(spark, tmp_path, quoting):
    rng = random.Random(6)
    tokens = ['"', "\\", ",", "\n", "\r", "\r\n", " ", "a"]
    records = [
        (n, *["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2)])
        for n in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([PATHOLOGIES.columns, *records])
    expected = [
        (record_id, code or None, name or None) for record_id, code, name in records
    ]
    assert_same_rows(
        read_text(spark, tmp_path, PATHOLOGIES, buffer.getvalue()), expected
    )


def test_mixed_lf_and_crlf_files_parse_correctly_or_raise(spark, tmp_path):
    csv_dir = tmp_path / PATHOLOGIES.file_name
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_bytes(b'id,code,name\r\n1,A01,"Tos seca y larga"\r\n')
    (csv_dir / "b.csv").write_bytes(b"id,code,name\n2,B02,Gripe\n")
    expected = [(1, "A01", "Tos seca y larga"), (2, "B02", "Gripe")]
    assert_same_rows(read_source(spark, str(tmp_path), PATHOLOGIES), expected)
    (csv_dir / "c.csv").write_bytes(b'id,code,name\n3,C03,"a\nb"\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_source(spark, str(tmp_path), PATHOLOGIES).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "records",
    [
        ['1,A01,"cut off', "2,B02,Gripe", ""],
        ['1,A01,"whole', 'note"', '2,B02,"cut off in', "the second li"],
        ['1,A01,a 5"', '2,B02,"cut off', "3,C03,Tos", ""],
    ],
)
def test_unclosed_quote_error_includes_file_name(spark, tmp_path, records, line_end):
    with pytest.raises(
        SourceError, match=f"{PATHOLOGIES.file_name} has a quote that is never closed"
    ):
        read_text(
            spark, tmp_path, PATHOLOGIES, line_end.join(["id,code,name", *records])
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_large_file_into_partitions_unless_multiline(spark, tmp_path, line_end):
    records = [(n, f"A{n}", f'Tos, "{n}"') for n in range(5000)]

    def count_read_partitions(rows):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(
            [PATHOLOGIES.columns, *rows]
        )
        df = read_text(spark, tmp_path, PATHOLOGIES, buffer.getvalue())
        assert_same_rows(df, rows)
        return df.select(F.spark_partition_id()).distinct().count()

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert count_read_partitions(records) > 5
        assert count_read_partitions([*records, (0, "Z", "two\r\nlines")]) == 1


@pytest.mark.parametrize("notes", [[], ["tos", 'dos\n"líneas"', " fiebre; "]])
def test_gzip_export_round_trips(spark, tmp_path, notes):
    df = make_input_df(
        spark,
        "consultas",
        [{"id": key, "closure": note} for key, note in enumerate(notes)],
    )
    write_source(df, str(tmp_path), CONSULTAS, "gzip")
    assert {
        path.suffix for path in (tmp_path / CONSULTAS.file_name).glob("part-*")
    } == {".gz"}
    assert_same_rows(
        read_source(spark, str(tmp_path), CONSULTAS).select("id", "closure"),
        enumerate(notes),
    )
