"""Tests for reading CSV extracts. All edge-case and malformed values are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rentmart.catalog import SOURCES
from rentmart.operators.frames import create_literal_df
from rentmart.sources import csv_records
from rentmart.sources.csv_extracts import (
    read_extract_with_schema_drift,
    read_extract,
    read_numbered_records,
    write_extract,
)
from rentmart.sources.headers import ExtractError
from rentmart.sources.quarantine import load_with_quarantine
from tests.support.awkward import TEXTS
from tests.support.comparison import get_final_plan, collect_sorted_rows
from tests.support.sessions import CLUSTER_LIKE_CONF, settings
from tests.support.stores import write_csv

BUILDINGS = SOURCES["buildings"]
TYPES = SOURCES["apartment_types"]
SMALL_SPLITS_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(params=[{}, SMALL_SPLITS_CONF], ids=["unsplit", "split"])
def any_split_size(request, spark):
    with settings(spark, request.param):
        yield


def make_edge_case_buildings() -> list[tuple]:
    rng = random.Random(6)
    uniform_rows = [(text, text, text, text) for text in TEXTS]
    mixed_rows = [
        tuple("".join(rng.choices(TEXTS, k=3)) for _ in range(4)) for _ in range(120)
    ]
    multi_split_row = ("line\n" * 500, None, '"\n' * 600, "x" * 3_000)
    return [
        (row_id, *cells)
        for row_id, cells in enumerate([*uniform_rows, multi_split_row, *mixed_rows])
    ]


def empty_strings_to_null(rows: list[tuple]) -> list[tuple]:
    return [tuple(None if cell == "" else cell for cell in row) for row in rows]


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_extract_preserves_all_characters(
    spark, any_split_size, tmp_path, line_end
):
    rows = make_edge_case_buildings()
    records = [dict(zip(BUILDINGS.raw_names, row)) for row in rows]
    path = write_csv(tmp_path / "Buildings.csv", BUILDINGS, records, line_end)
    assert collect_sorted_rows(
        read_extract(spark, path, BUILDINGS)
    ) == empty_strings_to_null(rows)


def test_part_files_round_trip(spark, any_split_size, tmp_path):
    rows = make_edge_case_buildings()
    folder = str(tmp_path / "Buildings.csv")
    write_extract(
        create_literal_df(spark, rows, BUILDINGS.raw_schema).repartition(3),
        BUILDINGS,
        folder,
    )
    assert collect_sorted_rows(
        read_extract(spark, folder, BUILDINGS)
    ) == empty_strings_to_null(rows)


def test_random_control_characters_round_trip(spark, any_split_size, tmp_path):
    rng = random.Random(8)
    folder = str(tmp_path / "Buildings.csv")
    alphabet = [
        *map(chr, range(36)),
        *'"""\\\\,,\r\r\n\n a\x7f\x85\xa0\u2028\ufeff\ufffd\U0010ffff',
    ]

    def random_cell() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(5)))

    rows = [
        (row_id, random_cell(), random_cell(), random_cell(), random_cell())
        for row_id in range(1_500)
    ]
    write_extract(
        create_literal_df(spark, rows, BUILDINGS.raw_schema), BUILDINGS, folder
    )
    assert collect_sorted_rows(
        read_extract(spark, folder, BUILDINGS)
    ) == empty_strings_to_null(rows)


def test_handles_byte_order_mark_blank_lines_and_compression(
    spark, any_split_size, tmp_path
):
    write_text_file(tmp_path / "a.csv", "\ufeffDESCRIPTION,id\n07,1\n\nNULL,2")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'Id,Description\n3,"a\nb"\n'))
    df = read_extract(spark, str(tmp_path), TYPES)
    assert collect_sorted_rows(df) == [(1, "07"), (2, "NULL"), (3, "a\nb")]


@pytest.mark.parametrize("cell", ["plain", '5" pipe', '"two\nlines"'])
def test_large_file_is_split_across_partitions(spark, tmp_path, cell):
    records = "".join(f"{row_id},{cell}\n" for row_id in range(900))
    path = write_text_file(tmp_path / "large.csv", f"Id,Description\n{records}")
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_extract(spark, path, TYPES).withColumn("task", F.spark_partition_id())
        rows_per_partition = Counter(row.task for row in df.collect())
        assert ("listagg" in get_final_plan(df)) == ("\n" in cell)
    assert rows_per_partition.total() == 900
    assert max(rows_per_partition.values()) < 100


@pytest.mark.parametrize(
    ("line_end", "ending"), [("\n", '\n,"cut'), ("\r\n", '\n"a\r\n'), ("\r", "")]
)
def test_parsing_matches_python_csv_reader(
    spark, any_split_size, tmp_path, line_end, ending
):
    rng = random.Random(len(ending))
    body = "".join(
        rng.choices([*'""",,\r\n\na\\ é\uffff\u2028', "\r\n", '","'], k=6_000)
    )
    body += 'x"\nId,Description' + ending
    path = write_text_file(tmp_path / "a.csv", f"Id,Description{line_end}{body}")
    records = [row for row in csv.reader(io.StringIO(body, newline="")) if row]
    expected = [(n, len(row), *[*row, ""][:2]) for n, row in enumerate(records, 1)]
    assert collect_sorted_rows(
        read_numbered_records(spark, path, TYPES)
    ) == empty_strings_to_null(expected)


def test_unclosed_quote_raises_at_record_size_limit(
    spark, any_split_size, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 2_000)
    path = write_text_file(
        tmp_path / "large.csv", 'Id,Description\n1,"open\n' + "2,plain\n" * 900
    )
    with pytest.raises(Exception, match="never closed in .*large.csv"):
        read_extract(spark, path, TYPES).collect()


def test_bare_quotes_and_noncharacters_are_plain_text(spark, any_split_size, tmp_path):
    cells = ['5" pipe', "a\uffffb", *["plain"] * 300]
    text = "Id,Description\n" + "".join(f"{n},{cell}\n" for n, cell in enumerate(cells))
    df = read_extract(spark, write_text_file(tmp_path / "a.csv", text), TYPES)
    assert collect_sorted_rows(df) == list(enumerate(cells))


@pytest.mark.parametrize("record", ["1", "1,a,b", "x1,a", "+1,a", ",a"])
def test_strict_reader_raises_on_malformed_record(
    spark, any_split_size, tmp_path, record
):
    df = read_extract(
        spark, write_text_file(tmp_path / "a.csv", f"Id,Description\n{record}\n"), TYPES
    )
    with pytest.raises(Exception, match="broken record <(too|bad)_"):
        df.select("id").collect()


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("Id,Name\n", "has no column Description"),
        ("Id,ID,Description\n", "more than one column Id"),
        ("Id,Description,Remarks\n", "unknown column Remarks"),
        ("", "has no column Id"),
    ],
)
def test_rejects_header_that_does_not_match_schema(spark, tmp_path, header, complaint):
    with pytest.raises(ExtractError, match=complaint):
        read_extract(spark, write_text_file(tmp_path / "a.csv", header), TYPES)


def test_drifted_headers_are_matched_by_name_and_reported(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    invoices = SOURCES["invoices"]
    write_csv(
        input_dir / "a.csv", invoices, [{"id": 1, "tenancyid": 10, "apartmentid": 5}]
    )
    headers = [
        name for name in invoices.raw_names if name not in ("tenancyid", "apartmentid")
    ]
    cells = ["seen", "20", *[""] * (len(headers) - 1), "2"]
    write_text_file(
        input_dir / "b.csv",
        f"Remarks,tenencyid,{','.join(headers[::-1])}\n{','.join(cells)}\n",
    )

    df = read_extract_with_schema_drift(str(input_dir), invoices, warehouse)
    assert collect_sorted_rows(df, "id", "tenancy_id", "apartment_id") == [
        (1, 10, 5),
        (2, 20, None),
    ]
    report = collect_sorted_rows(
        warehouse.read("invoices_header_drift"), "missing", "extra", "misspelt"
    )
    assert report == [("", "", ""), ("ApartmentId", "Remarks", "tenencyid")]

    write_text_file(input_dir / "c.csv", "InvoiceNo\nA-1\n")
    with pytest.raises(ExtractError, match="c.csv has no column Id"):
        read_extract_with_schema_drift(str(input_dir), invoices, warehouse)


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path, warehouse):
    malformed_records = {
        "3": "too_few_cells",
        "4,a,b": "too_many_cells",
        "x6,a": "bad_id",
        f"{2**63},a": "bad_id",
    }
    lines = ["Id,Description", '1,"a,\n""\uffff"""', *malformed_records, "2,"]
    load_with_quarantine(
        write_text_file(tmp_path / "a.csv", "\n".join(lines)), TYPES, warehouse
    )
    loaded_rows = collect_sorted_rows(warehouse.read(TYPES.name), "id", "description")
    assert loaded_rows == [(1, 'a,\n"\uffff"'), (2, None)]
    assert (
        dict(collect_sorted_rows(warehouse.read("apartment_types_quarantine")))
        == malformed_records
    )
