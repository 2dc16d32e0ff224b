"""Tests for listing and reading CSV files and workbooks. The malformed files are synthetic."""

from datetime import date
from random import Random

import pytest
from deskflow.schema import CSV_FILES, LINE_KEY, TEXT_FIELDS, TRADE_FIELDS
from deskflow.sources.bronze import FileReader
from deskflow.sources.landing import list_archived_files, list_files, restore_files
from tests import plain
from tests.builders import at, csv_text, build_trade_rows, workbook, write_files
from tests.compare import assert_rows


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes files to a temporary directory and loads them."""
    return lambda contents, **options: FileReader(**options).load(
        list_files(spark, write_files(tmp_path, contents))
    )


def assert_matches_reference_parser(loaded, contents):
    files = {name: plain.parse_csv(content) for name, content in contents.items()}
    expected_metadata = [
        (n, f.problem, f.header, f.header and len(f.lines)) for n, f in files.items()
    ]
    assert_rows(loaded.files.drop("file_format"), expected_metadata)
    assert_rows(
        loaded.lines.drop("extra_columns"), plain.bronze_rows(files, TEXT_FIELDS)
    )


def test_list_files_returns_only_matching_files(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, dict.fromkeys(["a.csv", "_b.csv", "c.CSV", "d.csv.tmp"], "")
    )
    write_files(tmp_path / "nested.csv", {"e.csv": ""})
    files_df = list_files(spark, landing_dir, "*.csv", known_as="/landing/")
    assert_rows(
        files_df.select("source_file"), [("/landing/a.csv",), ("/landing/_b.csv",)]
    )
    assert_rows(
        list_files(spark, f"{landing_dir}/c.CSV", "*.csv").select("source_file"),
        [("c.CSV",)],
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{landing_dir}/nowhere")


def test_each_file_is_parsed_with_its_own_header(load):
    loaded = load(
        {
            "a.csv": "price,desk,trade_id,price\n007,fx,nan,9\n,\n",
            "b.csv": "side\n Buy ",
        }
    )
    assert_rows(
        loaded.lines.select(*LINE_KEY, "trade_id", "price", "side", "extra_columns"),
        [
            ("a.csv", 1, "nan", "007", None, [("desk", "fx")]),
            ("a.csv", 2, "", "", None, [("desk", "")]),
            ("b.csv", 1, None, None, " Buy ", []),
        ],
    )


def test_parses_quotes_line_breaks_and_blank_lines(load):
    content = '\N{BYTE ORDER MARK}\n"notes"\r\n"a,\r\n""b"""\r\n \t\r\n"c"d"e\n5" disk\\\n""\n'
    notes = ['a,\r\n"b"', 'cd"e', '5" disk\\', ""]
    assert_rows(
        load({"a.csv": content}).lines.select("line_no", "notes"), enumerate(notes, 1)
    )


def test_unreadable_files_report_reason_and_load_no_rows(load):
    contents = {
        "no_header": " \n\n",
        "open_quote": 'side\nBuy,extra\n"Sell\n',
        "long_line": "side\nBuy\nSell,\n",
        "not_utf8": b"side\nB\xffy\n",
    }
    loaded = load(contents)
    assert_rows(loaded.unreadable, zip(contents, contents))
    assert loaded.lines.isEmpty()


def test_file_deleted_after_listing_is_reported_as_inaccessible(spark, tmp_path):
    files_df = list_files(
        spark, write_files(tmp_path, {"a.csv": "side\nBuy", "b.csv": "side\nSell"})
    )
    (tmp_path / "a.csv").unlink()
    loaded = FileReader().load(files_df)
    assert_rows(loaded.unreadable, [("a.csv", "inaccessible")])
    assert_rows(loaded.lines.select("side"), [("Sell",)])


@pytest.mark.parametrize("segment_bytes", [5, 23, 1 << 20])
def test_random_csv_matches_reference_parser_for_any_segment_size(load, segment_bytes):
    rng = Random(segment_bytes)
    tokens = ['"', '""', ",", "\n", "\n", "\r\n", "\r", " ", "x", "\xe9y", ',"a\n\n,b"']
    headers = [
        "",
        "trade_id,side,price,notes,symbol\n",
        '\N{BYTE ORDER MARK}\n\n\n\n"side",,,\n',
    ]
    contents = {
        f"{n}.csv": rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for n in range(300)
    }
    assert_matches_reference_parser(
        load(contents, segment_bytes=segment_bytes), contents
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_large_archived_file_is_split_across_partitions(
    awkward, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("deskflow.runtime.BROADCAST_BYTES", broadcast_bytes)
    contents = {"large.csv": csv_text(*[{}] * 400), "small.csv": csv_text({})}
    archive_df = awkward.createDataFrame(
        [(n, at(), text) for n, text in contents.items()], CSV_FILES
    )
    loaded = FileReader(segment_bytes=1_000).load(list_archived_files(archive_df))
    assert_matches_reference_parser(loaded, contents)
    assert max(map(len, loaded.lines.rdd.glom().collect())) < 200


def test_record_spanning_multiple_segments_loads_intact(load):
    notes = ["short", "a, line\n" * 2_000, "x" * 20_000]
    content = "notes\n" + "".join(f'"{note}"\n' for note in notes)
    loaded = load({"a.csv": content}, segment_bytes=100)
    assert_rows(loaded.lines.select("line_no", "notes"), enumerate(notes, 1))


def test_restore_files_prevents_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../a.csv", at(), "x"), ("b.csv.gz", at(), "y")], CSV_FILES
    )
    restore_files(list_archived_files(archive_df), str(tmp_path / "landing"))
    restored = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*.*")
    }
    assert restored == {"landing/..%2Fa.csv": "x", "landing/b.csv.gz": "y"}


@pytest.mark.parametrize("inline", [False, True])
def test_all_cell_types_are_read_as_strings(load, inline):
    rich_text_cell = b'<c t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is></c>'
    cases = [
        (" a & b ", " a & b "),
        (5000.0, "5000"),
        (0.1 + 0.2, "0.30000000000000004"),
        (1e-7, "0.0000001"),
        (1e21, "1000000000000000000000"),
        (date(2026, 1, 31), "2026-01-31 00:00:00"),
        (date(9999, 12, 31), "9999-12-31 00:00:00"),
        (b'<c s="1"><v>5e9</v></c>', "5000000000"),
        (None, ""),
        (rich_text_cell, "rich"),
        (b'<c t="b"><v>1</v></c>', "True"),
        (b'<c t="e"><v>#REF!</v></c>', "#REF!"),
    ]
    sheet = [["notes"], *([value] for value, _ in cases), [""]]
    lines_df = load({"a.xlsx": workbook({"Trades": sheet}, inline)}).lines
    assert_rows(
        lines_df.select("line_no", "notes"), enumerate((text for _, text in cases), 1)
    )


@pytest.mark.parametrize(("sheet", "side"), [(0, "Buy"), (1, "Sell"), ("Late", "Sell")])
def test_selects_sheet_by_index_or_name(load, sheet, side):
    xlsx_bytes = workbook({"Trades": [["side"], ["Buy"]], "Late": [["side"], ["Sell"]]})
    assert_rows(
        load({"a.xlsx": xlsx_bytes}, sheet=sheet).lines.select("side"), [(side,)]
    )


def test_reports_corrupt_workbooks_and_missing_sheets(load):
    xlsx_bytes = workbook({"Trades": build_trade_rows({})})
    loaded = load(
        {"a.xlsx": xlsx_bytes, "b.xlsx": xlsx_bytes[:-50], "c.xlsx": b""}, sheet="Late"
    )
    expected_errors = ["missing_sheet", "not_a_workbook", "not_a_workbook"]
    assert_rows(loaded.unreadable, zip(["a.xlsx", "b.xlsx", "c.xlsx"], expected_errors))


def test_sheet_line_numbers_are_preserved_across_segments(load):
    contents = {
        "a.xlsx": workbook({"Trades": build_trade_rows(*[{}] * 11)}),
        "b.csv": csv_text({}),
    }
    loaded = load(contents, segment_rows=4)
    expected = [("a.xlsx", n, f"T{n}") for n in range(1, 12)] + [("b.csv", 1, "T1")]
    assert_rows(loaded.lines.select(*LINE_KEY, "trade_id"), expected)
    assert_rows(
        loaded.files.select("file_format", "line_count"), [("xlsx", 11), ("csv", 1)]
    )


def test_unsupported_file_format_raises():
    with pytest.raises(ValueError, match="unsupported file format"):
        FileReader("json")
