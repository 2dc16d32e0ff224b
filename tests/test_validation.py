"""Tests for rejection and warning rules, duplicate detection and data cleaning."""

from datetime import date

import pytest
from pyspark.sql.functions import col, create_map, lit

from deskflow.operators import validation
from deskflow.operators.cleaning import clean, stamp_ingest_time
from deskflow.schema import LINE_KEY, RAW_TRADES, REQUIRED_FIELDS, TEXT_FIELDS
from tests import plain
from tests.builders import at, lines
from tests.compare import assert_rows
from tests.odd_tables import generate_edge_case_tables


def get_issue_tags(batch_df, **options):
    """Return the validation issue tags for each line, ordered by file and line number."""
    flagged_df = validation.flag_lines(batch_df, **options).select(
        *LINE_KEY, validation.ISSUES_COLUMN
    )
    return [issues.split("|REJECT:")[1:] for *_, issues in sorted(flagged_df.collect())]


def test_each_rejection_rule_emits_its_own_tag(spark):
    cases = [
        ({}, []),
        *(({field: " \t"}, [f"missing_{field}"]) for field in REQUIRED_FIELDS),
        *(
            ({"side": side}, ["invalid_side"])
            for side in ("buy", "SELL", "Short", None)
        ),
        ({"side": " Sell "}, []),
        ({"quantity": "abc"}, ["non_numeric_quantity"]),
        ({"quantity": None}, ["non_numeric_quantity"]),
        ({"price": "nan"}, ["non_numeric_price"]),
        ({"quantity": "0"}, ["non_positive_quantity"]),
        ({"quantity": "-2.5"}, ["non_positive_quantity"]),
        ({"quantity": "2.5"}, ["non_integral_quantity"]),
        ({"quantity": "0.99999999999999999"}, ["non_integral_quantity"]),
        ({"quantity": "inf"}, ["non_integral_quantity"]),
        ({"settlement_date": "2026-1-4"}, ["settlement_before_trade_date"]),
        ({"settlement_date": "2026-01-05"}, []),
        ({"trade_date": "soon", "price": "-3", "trader": None}, []),
    ]
    overrides, expected = zip(*cases)
    assert get_issue_tags(lines(spark, *overrides)) == list(expected)


def test_all_rejection_reasons_are_listed_in_rule_order(spark):
    invalid_row = {
        "trade_id": "T",
        "quantity": "0.5",
        "side": "B",
        "trader": "",
        "currency": "",
    }
    row_tags = [
        "missing_trader",
        "missing_currency",
        "invalid_side",
        "non_integral_quantity",
    ]
    duplicate_row_tags = ["exact_duplicate", "duplicate_trade_id", *row_tags]
    assert get_issue_tags(lines(spark, invalid_row, invalid_row)) == [
        row_tags,
        duplicate_row_tags,
    ]


def test_only_first_occurrence_of_trade_id_can_be_valid(either):
    exact_duplicate_tags = ["exact_duplicate", "duplicate_trade_id"]
    duplicate_id_tags = ["duplicate_trade_id"]
    cases = [
        ({"trade_id": "A", "price": ""}, ["missing_price"]),
        ({"trade_id": "A"}, duplicate_id_tags),
        ({"trade_id": "A"}, exact_duplicate_tags),
        ({"trade_id": "A", "notes": ""}, duplicate_id_tags),
        ({"trade_id": "A "}, []),
        ({"trade_id": None}, []),
        ({"trade_id": None}, exact_duplicate_tags),
        ({"trade_id": "A", "source_file": "b.csv", "line_no": 1}, duplicate_id_tags),
    ]
    overrides, expected = zip(*cases)
    batch_df = lines(either, *overrides)
    assert get_issue_tags(batch_df) == list(expected)
    assert get_issue_tags(batch_df, per_file=True) == [*expected[:-1], []]
    assert_rows(
        validation.valid_trades(batch_df).select("line_no", "trade_id"),
        [(5, "A"), (6, None)],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_validation_matches_python_reference_regardless_of_partitioning(
    either, partitions
):
    rows = generate_edge_case_tables(seed=partitions)["raw_trades"]
    sorted_rows = sorted(rows, key=lambda row: (row["source_file"], row["line_no"]))
    text_rows = [
        {name: row.get(name) for name in ("source_file", *TEXT_FIELDS)}
        for row in sorted_rows
    ]
    batch_df = either.createDataFrame(rows, RAW_TRADES).repartition(partitions)
    assert get_issue_tags(batch_df) == plain.get_batch_issues(text_rows)


def test_missing_required_column_rejects_all_rows_with_no_other_tags(spark):
    batch_df = lines(spark, {}, {"symbol": "ZED"}).drop("trade_id", "price", "broker")
    assert (
        get_issue_tags(batch_df)
        == [["missing_column_trade_id", "missing_column_price"]] * 2
    )


def test_exact_duplicate_check_includes_extra_columns(spark):
    batch_df = lines(spark, *[{"trade_id": "A"}] * 2)
    assert get_issue_tags(
        batch_df.withColumn("desk.code", col("line_no").cast("string"))
    )[1] == ["duplicate_trade_id"]


def test_warning_lines_are_valid_and_keep_raw_values(spark):
    unknown_class_rows = [{"asset_class": "fx"}, {"asset_class": None}]
    warning_rows = [{"broker": " "}, {"settlement_date": ""}, *unknown_class_rows]
    no_warning_rows = [
        {"broker": None},
        {"settlement_date": "tbc"},
        {"broker": "", "side": "B"},
    ]
    flagged_df = validation.flag_lines(lines(spark, *warning_rows, *no_warning_rows))
    warnings = validation.warning_lines(flagged_df).orderBy("line_no").collect()
    assert [row.line_no for row in warnings] == [1, 2, 3, 4]
    assert (warnings[0].broker, warnings[0].validation_issues) == (" ", "")
    assert validation.accepted_lines(flagged_df).count() == 6
    assert_rows(
        validation.rejected_lines(flagged_df).select("line_no", "side"), [(7, "B")]
    )


def test_summary_counts_rows_per_reason_sorted_by_message(spark):
    flagged_df = validation.flag_lines(
        lines(spark, {"trader": "", "side": "B"}, {"trader": ""}, {})
    )
    assert_rows(
        validation.validation_summary(flagged_df).select("position", "message"),
        [(1, "REJECT:invalid_side: 1 row(s)"), (2, "REJECT:missing_trader: 2 row(s)")],
    )
    assert validation.validation_summary(flagged_df.filter("is_valid")).isEmpty()


def test_clean_trims_casts_and_sets_unparseable_values_to_null(spark):
    padded_fields = {"trader": "\xa0Ines Valk ", "quantity": "1e2 "}
    unnormalized_row = padded_fields | {"side": "SELL", "trade_date": "2026-1-5"}
    malformed_row = {
        "trader": None,
        "side": " ",
        "quantity": "2.5",
        "trade_date": "2026-02-30",
    }
    cleaned_df = stamp_ingest_time(
        clean(lines(spark, unnormalized_row, malformed_row)), at()
    )
    ingested_at = "2026-01-05T09:00:00.000000+00:00"
    assert_rows(
        cleaned_df.select(
            "trader", "side", "quantity", "trade_date", "notional", "ingested_at"
        ),
        [
            ("Ines Valk", "Sell", 100, date(2026, 1, 5), 250.0, ingested_at),
            (None, "", None, None, None, ingested_at),
        ],
    )


def test_extra_columns_are_trimmed_in_accepted_lines_and_raw_in_warnings(spark):
    extra_columns = create_map(lit(" desk"), lit("\xa0Rates "))
    flagged_df = validation.flag_lines(
        lines(spark, {"broker": ""}).withColumn("extra_columns", extra_columns)
    )
    assert validation.accepted_lines(flagged_df).first().extra_columns == {
        " desk": "Rates"
    }
    assert validation.warning_lines(flagged_df).first().extra_columns == {
        " desk": "\xa0Rates "
    }
