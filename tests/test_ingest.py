import gzip
import os
from decimal import Decimal

import pytest

from tablewash.jobs import ingest
from tablewash.sources.csv_files import list_files, parse_lines, read_lines, write_csv
from tablewash.sources.store import Store
from tablewash.sources.tables import LAYOFF_FIELDS, read_table
from tests.faults import stop_at_publication
from tests.rows import add_file, collect_multiset, make_layoff

HEADER = ",".join(ingest.RETAIL_CSV.header)
VALID_LINE = "1,2023-01-05, C1 ,,30,NULL,2,10.5,21.00"


def line(**overrides: str) -> str:
    return ",".join(
        (
            dict(zip(ingest.RETAIL_CSV.columns, VALID_LINE.split(","))) | overrides
        ).values()
    )


def parse_retail_lines(spark, lines):
    lines_df = spark.createDataFrame(
        [(2, text) for text in lines], "line_no int, line_text string"
    )
    return {
        row.line_text: row for row in parse_lines(lines_df, ingest.RETAIL_CSV).collect()
    }


def test_parsing_preserves_source_values(spark):
    quoted_line = line(
        gender='"NULL"',
        age='""',
        product_category='"Books, ""Rare"""',
        quantity='"-007"',
    )
    long_line = line(customer_id='"' + 'a""' * 50_000 + '"')
    rows = parse_retail_lines(spark, [VALID_LINE, quoted_line, long_line])
    assert rows[VALID_LINE][2:] == (
        "loaded",
        1,
        "2023-01-05",
        " C1 ",
        "",
        30,
        None,
        2,
        Decimal("10.50"),
        Decimal("21.00"),
    )
    assert rows[quoted_line][6:10] == (None, None, 'Books, "Rare"', -7)
    assert rows[long_line].customer_id == 'a"' * 50_000


def test_malformed_lines_have_error_status_and_null_fields(spark):
    # Deliberately malformed test input.
    bad_shapes = [
        VALID_LINE + ",",
        "1,2",
        " ",
        line(gender='"open'),
        line(gender='a"b'),
        line(gender='"a" '),
        line(age='x"'),
    ]
    bad_numbers = [
        HEADER,
        *(line(age=age) for age in (" 30", "+30", "30.0", "null", "2147483648")),
    ]
    bad_numbers += [
        line(total_amount=amount)
        for amount in ("1.", ".5", "1.005", "1e2", "10000000000")
    ]
    rows = parse_retail_lines(spark, bad_shapes + bad_numbers)
    expected = dict.fromkeys(bad_shapes, "bad_shape") | dict.fromkeys(
        bad_numbers, "bad_number"
    )
    assert {text: row.status for text, row in rows.items()} == expected
    assert {value for row in rows.values() for value in row[3:]} == {None}


def test_directory_ingestion_loads_each_file_exactly_once(spark, tmp_path, target):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "week [1] 50%.csv").write_bytes(
        f"{HEADER}\r\n{VALID_LINE}\r\n\r\ncut,off\r\n{VALID_LINE}".encode("utf-8-sig")
    )
    (input_dir / "notes.txt").write_text("not\na delivery")
    with stop_at_publication(1):
        ingest.ingest_retail(spark, str(input_dir), target)
    ingest.ingest_retail(spark, str(input_dir), target)
    (input_dir / "week2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}\n".encode())
    )
    ingest.ingest_retail(spark, str(input_dir), target)
    store = ingest.ingest_retail(spark, str(input_dir), target)

    assert [
        row[1:5] for row in store.read("retail_files").orderBy("file_name").collect()
    ] == [(2, 1, True, 5), (1, 0, True, 7)]
    assert sorted(store.read("retail_raw").select("src_id", "line_no").collect()) == [
        (2, 2),
        (5, 5),
        (7, 2),
    ]
    quarantine_df = store.read("retail_quarantine")
    assert quarantine_df.select("line_no", "line_text", "reason").collect() == [
        (4, "cut,off", "bad_shape")
    ]


def write_input_files(input_dir, files: dict[str, str]) -> str:
    input_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (input_dir / name).write_text(text)
    return str(input_dir)


def collect_with_file_names(df, *columns: str) -> list[tuple]:
    return sorted(
        map(
            tuple,
            df.selectExpr("substring_index(file_name, '/', -1)", *columns).collect(),
        )
    )


def test_skipped_files_are_reported(spark, tmp_path, target):
    text = f"{HEADER}\n{VALID_LINE}\n"
    input_dir = write_input_files(
        tmp_path / "inbox", dict.fromkeys(["a.csv", "B.CSV", "a.csv.bak"], text)
    )
    ingest.ingest_retail(spark, input_dir, target)
    write_input_files(tmp_path / "inbox", {"a.csv": text + VALID_LINE, "old.csv": text})
    os.utime(tmp_path / "inbox" / "old.csv", (0, 0))
    store = ingest.ingest_retail(spark, input_dir, target)

    assert collect_with_file_names(store.read("retail_raw"), "src_id") == [
        ("B.CSV", 2),
        ("a.csv", 4),
        ("old.csv", 6),
    ]
    assert collect_with_file_names(store.read("retail_skipped"), "reason") == [
        ("a.csv", "changed"),
        ("a.csv.bak", "not_csv"),
    ]
    assert store.notes["retail_skipped"] == 2


def test_maps_fields_by_header_and_quarantines_files_with_unknown_headers(
    spark, tmp_path, target
):
    reordered_header = HEADER.replace(
        "Age,Product Category,Quantity", 'QUANTITY,Product Category," Age"'
    )
    files = {
        "swapped.csv": f"{reordered_header}\n{line(age='2', quantity='30')}",
        "unknown.csv": f"{HEADER.replace('Age', 'Shoe Size')}\n{VALID_LINE}",
        "none.csv": VALID_LINE,
    }
    store = ingest.ingest_retail(
        spark, write_input_files(tmp_path / "inbox", files), target
    )
    assert collect_with_file_names(store.read("retail_raw"), "age", "quantity") == [
        ("swapped.csv", 30, 2)
    ]
    assert collect_with_file_names(
        store.read("retail_quarantine"), "line_no", "reason"
    ) == [
        ("none.csv", 1, "bad_header"),
        ("unknown.csv", 1, "bad_header"),
        ("unknown.csv", 2, "bad_header"),
    ]
    assert [
        ok for _, ok in collect_with_file_names(store.read("retail_files"), "header_ok")
    ] == [False, True, False]


def test_initial_load_preserves_existing_target_rows(spark, tmp_path, target):
    add_file(target, "layoffs_raw", [make_layoff(40)])
    text = (
        ",".join(ingest.LAYOFFS_CSV.header)
        + "\nNew,Oslo,Travel,7,0.1,3/6/2023,Seed,Norway,50"
    )
    ingest.ingest_layoffs(
        spark, write_input_files(tmp_path / "inbox", {"a.csv": text}), target
    )
    assert sorted(
        row[:2] for row in read_table(spark, target, "layoffs_raw").collect()
    ) == [(40, "Acme"), (42, "New")]


def test_ingest_lines_is_idempotent(spark, small_source, target):
    lines_df = read_table(spark, small_source, "layoffs_lines")
    store = Store(spark, target)
    for _ in range(2):
        ingest.ingest_lines(store, lines_df, ingest.LAYOFFS_CSV)
    records_df = lines_df.filter("line_no > 1 AND line_text <> ''")
    assert (
        ingest.read_line_statuses(store, ingest.LAYOFFS_CSV).count()
        == records_df.count()
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    files = [tmp_path / name for name in ("a.csv", "b.csv")]
    for file in files:
        file.write_text("".join(f"{line_no}\n" for line_no in range(1, 1001)))
    lines = read_lines(
        str(tmp_path), list_files(session, str(tmp_path)), first_line_id=11
    ).collect()
    assert all(row.line_text == str(row.line_no) for row in lines)
    assert sorted(row.line_id for row in lines) == list(range(11, 2011))


def test_csv_round_trip_preserves_edge_case_rows(spark, odd_source, tmp_path, target):
    df = read_table(spark, odd_source, "layoffs_raw").select(*LAYOFF_FIELDS)
    with pytest.raises(Exception, match="line break"):
        write_csv(df, ingest.LAYOFFS_CSV, str(tmp_path / "refused"))
    df = df.filter("date_text IS NULL OR NOT contains(date_text, '\n')")
    write_csv(df, ingest.LAYOFFS_CSV, str(tmp_path / "csv"))
    store = ingest.ingest_layoffs(spark, str(tmp_path / "csv"), target)
    assert collect_multiset(
        store.read("layoffs_raw").select(*LAYOFF_FIELDS)
    ) == collect_multiset(df)
