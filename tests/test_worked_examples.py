"""Edge-case tests for queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from deskflow.operators.gold import GOLD_DATASETS
from deskflow.queries import available_queries
from deskflow.schema import INSTRUMENT
from tests.builders import at, bookings, corrections, history, lines
from tests.compare import assert_rows
from tests.odd_tables import write_tables

FRIDAY, SATURDAY, SUNDAY, MONDAY, TUESDAY, WEDNESDAY = (
    date(2026, 1, day) for day in range(2, 8)
)
BANK, TRADER = "Norland Bank", "Ines Valk"
BUILDERS = {
    "raw_trades": lines,
    "booked_trades": bookings,
    "trade_corrections": corrections,
    "run_history": history,
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on tables built from default-row overrides."""

    def run_query(query_name, **overrides):
        tables = {
            t: BUILDERS[t](spark, *rows).toArrow().to_pylist()
            for t, rows in overrides.items()
        }
        return available_queries()[query_name](spark, write_tables(tmp_path, tables))

    return run_query


def make_trade(side, quantity, price, **overrides):
    return {"side": side, "quantity": quantity, "price": price, **overrides}


def make_dated_trade(trade_date, settlement_date, **overrides):
    return {"trade_date": trade_date, "settlement_date": settlement_date, **overrides}


def test_netting_excludes_only_exact_cancelled_status(ask):
    trades = [
        make_trade("Buy", 10, 3, status=None),
        make_trade("Sell", 4, 2, status="cancelled"),
        make_trade("Sell", 99, 1, status="Cancelled"),
        make_trade("Sell", 0, 1),
    ]
    expected = [(WEDNESDAY, BANK, "USD", 30.0, 8.0, -22.0, 2)]
    assert_rows(ask("settlement_netting", booked_trades=trades), expected)


def test_exposure_includes_trade_date_and_excludes_settlement_date(ask):
    trades = [
        make_dated_trade(FRIDAY, TUESDAY),
        make_dated_trade(MONDAY, MONDAY),
        make_dated_trade(TUESDAY, WEDNESDAY, quantity=2),
    ]
    assert_rows(
        ask("unsettled_exposure", booked_trades=trades).drop(
            "counterparty", "currency"
        ),
        [(FRIDAY, 1, 250.0), (MONDAY, 1, 250.0), (TUESDAY, 1, 5.0)],
    )


def test_pending_trade_is_overdue_only_after_settlement_date(ask):
    date_pairs = [
        (FRIDAY, TUESDAY),
        (SUNDAY, WEDNESDAY),
        (MONDAY, None),
        (TUESDAY, None),
    ]
    trades = [make_dated_trade(*pair, status="Pending") for pair in date_pairs] + [
        make_dated_trade(WEDNESDAY, None)
    ]
    expected = [(BANK, WEDNESDAY, 4, 5, 2.5, 1)]
    assert_rows(ask("pending_trade_ageing", booked_trades=trades), expected)


def test_proposed_settlement_date_uses_shorter_lag_on_tie_and_skips_weekends(ask):
    dated = [
        make_dated_trade(FRIDAY, MONDAY),
        make_dated_trade(FRIDAY, TUESDAY),
        make_dated_trade(MONDAY, FRIDAY),
    ]
    undated = [
        make_dated_trade(FRIDAY, None),
        make_dated_trade(SATURDAY, None),
        make_dated_trade(FRIDAY, None, currency="SEK"),
    ]
    expected = [(4, 1, MONDAY), (5, 1, MONDAY), (6, None, None)]
    assert_rows(
        ask("missing_settlement_dates", booked_trades=dated + undated), expected
    )


def test_fx_rate_combines_direct_and_inverse_quotes_and_forward_fills(ask):
    fx_trades = [
        make_trade("Buy", 100, 1.5, symbol="EURUSD"),
        make_trade("Buy", 250, 0.4, symbol="USDEUR"),
    ]
    trades = [trade | {"asset_class": "FX", "trader": None} for trade in fx_trades] + [
        make_trade("Buy", 10, 1, currency="EUR", trade_date=FRIDAY),
        make_trade("Buy", 10, 1, currency="EUR", trade_date=MONDAY),
        make_trade("Sell", 30, 1, currency="EUR", trade_date=WEDNESDAY),
        make_trade("Buy", 1, 1),
    ]
    assert_rows(
        ask("usd_pnl_by_trader", booked_trades=trades), [(TRADER, 81.0, -39.0, 3, 1)]
    )


def test_mark_price_is_latest_by_trade_date_then_booking_time_then_id(ask):
    tied_fields = {"trader": "Oru Tam", "trade_date": TUESDAY, "booked_at": at()}
    trades = [
        make_trade("Buy", 1, 9, **tied_fields),
        make_trade("Sell", 3, 4, **tied_fields),
        make_trade("Buy", 10, 3),
    ]
    assert_rows(
        ask("marked_position_pnl", booked_trades=trades).drop("symbol", "currency"),
        [(TRADER, 10, -30.0, 4.0, 40.0, 10.0), ("Oru Tam", -2, 3.0, 4.0, -8.0, -5.0)],
    )


def test_value_at_risk_includes_days_without_price_changes(ask):
    days = [date(2026, 1, day) for day in range(1, 23)]
    constant_price_trades = [
        make_trade("Buy", 1, 1, symbol="CALM", trader="Calm", trade_date=day)
        for day in days
    ]
    prices = zip(days[::5], (100, 80, 72, 90))
    long_trades = [make_trade("Buy", 1, price, trade_date=day) for day, price in prices]
    short_trades = [make_trade("Sell", 2, 90, trader="Short", trade_date=days[15])]
    flat_trades = [
        make_trade(side, 5, 90, trader="Flat", trade_date=days[15])
        for side in ("Buy", "Sell")
    ]
    assert_rows(
        ask(
            "trader_value_at_risk",
            booked_trades=constant_price_trades
            + long_trades
            + short_trades
            + flat_trades,
        ).drop("currency"),
        [
            ("Calm", 22.0, 0.0, 0.0),
            (TRADER, 360.0, 36.0, 54.0),
            ("Short", 180.0, 0.0, 22.5),
        ],
    )


def test_price_exactly_ten_percent_from_median_is_not_off_market(ask):
    prices = ["0.269999", "0.27", "0.29", "0.31", "0.33", "0.330001"]
    small_sample = [{"symbol": "ZED", "price": price} for price in (1, 1, 1, 9)]
    result_df = ask(
        "off_market_trades",
        booked_trades=[{"price": price} for price in prices] + small_sample,
    )
    assert_rows(result_df.select("booking_id", "median_price"), [(1, 0.3), (6, 0.3)])


def test_flags_duplicate_booking_within_ten_minutes_of_previous(ask):
    offsets_seconds = (0, 0, 600, 1200.000001)
    trades = [
        {"booked_at": at(s), "trade_id": "A" if i else None}
        for i, s in enumerate(offsets_seconds)
    ]
    expected = [(2, 1, 0.0, False), (3, 2, 600.0, True)]
    assert_rows(ask("suspected_double_bookings", booked_trades=trades), expected)


def test_reconciliation_price_tolerance_is_inclusive(ask):
    raw_rows = [
        {"price": "2.5000005"},
        {"price": "2.5000006", "trade_date": "tbc"},
        {},
        {"side": "B"},
    ]
    trades = [{"trade_id": " T1"}, {}, {"trade_id": "T4"}, {"trade_id": "T4"}]
    assert_rows(
        ask("files_to_book_reconciliation", raw_trades=raw_rows, booked_trades=trades),
        [
            ("T2", "differs", 2, ["trade_date", "price"]),
            ("T3", "files_only", None, []),
            ("T4", "book_only", 4, []),
        ],
    )


def test_correction_predating_booking_is_valid_from_booking_time(ask):
    cancellation = {"correction_id": 2, "change_kind": "cancel"}
    changes = [{"changed_at": at(-5), "quantity": 7}, cancellation, cancellation]
    versions_df = ask(
        "trade_version_history", booked_trades=[{}], trade_corrections=changes
    )
    assert_rows(
        versions_df.drop("booking_id", "price", "status"),
        [
            (1, None, at(1), at(1), False, 100),
            (2, 1, at(1), at(120), False, 7),
            (3, 2, at(120), None, True, None),
        ],
    )


def test_year_end_book_excludes_bookings_and_corrections_after_cutoff(ask):
    november, december = (
        datetime(2025, month, 30, tzinfo=timezone.utc) for month in (11, 12)
    )
    changes = [
        {"changed_at": december, "quantity": 7},
        {"quantity": 8},
        {"booking_id": 2, "changed_at": december, "change_kind": "cancel"},
    ]
    trades = [{"booked_at": november}] * 2 + [{}]
    snapshot_df = ask("year_end_book", booked_trades=trades, trade_corrections=changes)
    assert_rows(snapshot_df.select("booking_id", "quantity"), [(1, 7)])


def test_file_run_status_breaks_timestamp_ties_by_entry_id(ask):
    tied_runs = [
        {"status": status, "triggered_at": at()}
        for status in ("failed", "success", "error")
    ]
    runs = [*tied_runs, {"status": "pending"}, {"status": "dry_run"}]
    expected = [("/landing/trades_a.csv", 4, "pending", at(240), at(), 1)]
    assert_rows(ask("file_run_status", run_history=runs), expected)


def test_run_health_groups_by_utc_date_and_measures_only_successful_durations(ask):
    counts = {"table_counts": {"bronze_trades": 9, "silver_rejected": None}}
    runs = [
        counts,
        {"triggered_at": at(53_999.5), "completed_at": at(54_010)},
        {"completed_at": None},
        counts | {"status": "failed", "triggered_at": at(54_000)},
    ]
    assert_rows(
        ask("daily_run_health", run_history=runs),
        [
            (MONDAY, 3, 1, 3, 0, 7.75, 10.5, 9, 0),
            (TUESDAY, 1, 1, 0, 1, None, None, 0, 0),
        ],
    )


def test_warnings_are_counted_per_rule_on_valid_rows(ask):
    row_with_two_warnings = {"source_file": "b.csv", "broker": " ", "asset_class": None}
    result_df = ask(
        "warning_summary",
        raw_trades=[{"broker": ""}, row_with_two_warnings, {"broker": "", "side": "B"}],
    )
    assert_rows(result_df, [("missing_broker", 2, 2), ("unknown_asset_class", 1, 1)])


def test_resent_files_treats_earliest_received_as_original(ask):
    base_row = {"line_no": 1, "trade_id": "T"}
    distinct_file = {"source_file": "m.csv", "notes": ""}
    files = [{"received_at": at(days=1)}, {"source_file": "z.csv"}, distinct_file]
    result_df = ask("resent_files", raw_trades=[base_row | file for file in files])
    assert_rows(result_df, [("a.csv", "z.csv", 1)])


def test_exact_duplicate_can_match_any_earlier_occurrence(ask):
    changed_row = {"trade_id": None, "source_file": "b.csv", "price": "2.50"}
    empty_notes_row = {"trade_id": None, "notes": ""}
    raw_rows = [
        {"trade_id": None},
        empty_notes_row,
        changed_row,
        changed_row,
        {"trade_id": ""},
    ]
    assert_rows(
        ask("duplicate_trade_ids", raw_trades=raw_rows).drop("source_file", "trade_id"),
        [
            (2, "a.csv", 1, False, False),
            (3, "a.csv", 1, False, True),
            (4, "a.csv", 1, True, True),
        ],
    )


def test_field_profile_distinguishes_null_blank_padded_and_unparseable_values(ask):
    raw_rows = [
        {"price": text} for text in (None, " ", "\xa07", "7", "1,000", "\u200b")
    ]
    profile_df = ask("field_quality_profile", raw_trades=raw_rows)
    assert_rows(
        profile_df.filter("field_name IN ('price', 'side')"),
        [("price", 1, 1, 1, 2, 3, 5), ("side", 0, 0, 0, None, 1, 3)],
    )


def test_scorecard_counts_previously_seen_ids_only_from_earlier_files(ask):
    second_file_rows = [
        {"trade_id": "T1"},
        {"trade_id": "N", "broker": ""},
        {"trade_id": "N"},
        {},
    ]
    raw_rows = [
        {"side": "B"},
        *({"source_file": "b.csv"} | row for row in second_file_rows),
    ]
    assert_rows(
        ask("file_quality_scorecard", raw_trades=raw_rows),
        [("a.csv", 1, 0, 1, 0, 0, 0.0), ("b.csv", 4, 2, 2, 1, 1, 0.5)],
    )


def test_rejected_row_is_fixed_only_by_later_valid_row(ask):
    invalid_row = {"trade_id": "T ", "price": ""}
    valid_row = {"trade_id": "T"}
    result_df = ask(
        "rejected_trade_follow_up",
        raw_trades=[invalid_row, invalid_row, valid_row, valid_row, invalid_row],
    )
    assert_rows(
        result_df.select("line_no", "fixed_line_no"), [(1, 3), (2, 3), (5, None)]
    )


def test_reporting_delay_excludes_weekends(ask):
    friday_trade = make_dated_trade("2026-01-02", "2026-01-06")
    raw_rows = [
        friday_trade,
        friday_trade | {"received_at": at(days=1)},
        friday_trade | {"received_at": at(days=2)},
    ]
    assert_rows(
        ask("late_reported_trades", raw_trades=raw_rows).drop("source_file", "trader"),
        [(2, FRIDAY, 2, False), (3, FRIDAY, 3, True)],
    )


def test_ties_sort_by_symbol_in_top_pnl_and_share_rank_in_positions(ask):
    trade_specs = zip("FEDCBA", ["Buy", "Sell"] * 3, (9, 9, 5, 2, 1, 1))
    raw_rows = [
        make_trade(side, str(quantity), "1", symbol=symbol)
        for symbol, side, quantity in trade_specs
    ]
    top_df = ask("top_pnl_symbols", raw_trades=raw_rows).select(
        "position", "symbol", "net_pnl"
    )
    assert_rows(top_df, zip(range(1, 6), "EFDCA", (9.0, -9.0, -5.0, 2.0, 1.0)))
    ranked_df = ask("positions_ranked", raw_trades=raw_rows).select(
        "symbol", "size_rank"
    )
    assert_rows(ranked_df, zip("FEDCBA", (1, 1, 3, 4, 5, 5)))


def test_control_totals_report_trades_uncounted_due_to_null_key_or_id(ask):
    raw_rows = [
        {},
        {"trade_id": None},
        {"trader": None},
        {"symbol": None},
        {"symbol": None},
    ]
    assert_rows(
        ask("gold_control_totals", raw_trades=raw_rows).select("dataset", "uncounted"),
        zip(GOLD_DATASETS, (3, 2, 1, 4, 4)),
    )


def test_running_totals_carry_forward_across_days_without_trades(ask):
    trades = [
        make_trade("Sell", 4, 3, trade_date=WEDNESDAY),
        make_trade("Buy", 10, 1, trade_date=FRIDAY),
    ]
    assert_rows(
        ask("daily_trader_pnl", booked_trades=trades).drop("trader", "currency"),
        [(FRIDAY, 10.0, 10.0, 10.0, 1), (WEDNESDAY, 12.0, -12.0, -2.0, 1)],
    )
    assert_rows(
        ask("daily_position_history", booked_trades=trades).drop(*INSTRUMENT),
        [(FRIDAY, 0, 10, 0, 10), (WEDNESDAY, 10, 0, 4, 6)],
    )


def test_rollup_counts_distinct_symbols_across_traders(ask):
    trades = [make_trade("Buy", 3, 1), make_trade("Sell", 1, 1, trader="Oru Tam")]
    assert_rows(
        ask("pnl_rollup", booked_trades=trades).drop("currency"),
        [
            ("trader", "Equity", TRADER, 3.0, 3.0, 1, 1),
            ("trader", "Equity", "Oru Tam", 1.0, -1.0, 1, 1),
            ("asset_class", "Equity", None, 4.0, 2.0, 2, 1),
            ("currency", None, None, 4.0, 2.0, 2, 1),
        ],
    )


def test_top_position_share_is_relative_to_all_open_positions(ask):
    quantities = {"A": 1, "B": 1, "C": 3, "D": 5}
    trades = [
        make_trade("Sell", quantity, 1, symbol=symbol)
        for symbol, quantity in quantities.items()
    ]
    assert_rows(
        ask("top_positions_per_trader", booked_trades=trades).drop(
            "trader", "currency"
        ),
        [(1, "D", -5, 0.5), (2, "C", -3, 0.3), (3, "A", -1, 0.1)],
    )


def test_open_and_close_prices_are_selected_by_booking_time_then_id(ask):
    trades = [
        make_trade("?", 1, 4),
        *(make_trade("Buy", 2, price, booked_at=at()) for price in (2, 6)),
    ]
    prices_df = ask(
        "daily_symbol_prices",
        booked_trades=[*trades, make_trade("Buy", 1, 9, trade_date=FRIDAY)],
    )
    assert_rows(
        prices_df.drop("symbol", "currency"),
        [
            (FRIDAY, 9.0, 9.0, 9.0, 9.0, 1, 9.0, None),
            (MONDAY, 2.0, 6.0, 2.0, 4.0, 5, 4.0, 9.0),
        ],
    )


def test_brokers_with_exactly_equal_notional_share_a_rank(ask):
    missing_broker_trades = [
        make_trade("Buy", 1, "0.1", broker=None),
        make_trade("Buy", 1, "0.2", broker=""),
    ]
    trades = [
        *missing_broker_trades,
        make_trade("Buy", 1, "0.3", broker="A"),
        make_trade("Buy", 1, "0.15", broker="B"),
    ]
    shares_df = ask("broker_volume_share", booked_trades=trades)
    expected = [("", 0.4, 1), ("A", 0.4, 1), ("B", 0.2, 3)]
    assert_rows(shares_df.select("broker", "notional_share", "broker_rank"), expected)


def test_symbol_in_exactly_one_percent_of_rows_is_heavy_hitter(ask):
    raw_rows = [
        {"symbol": symbol}
        for symbol in ["QRX"] * 197 + ["ZED", " ZED", "zed", " ", None]
    ]
    assert_rows(
        ask("heavy_hitter_symbols", raw_trades=raw_rows),
        [("QRX", 197, 200), ("ZED", 2, 200)],
    )


def test_table_with_missing_row_count_is_not_flagged_as_empty(ask):
    counts_per_run = [
        {"gold_pnl_summary": 0, "silver_valid": 0, "bronze_trades": 1},
        {},
        None,
    ]
    result_df = ask(
        "history_quality_checks",
        run_history=[{"table_counts": counts} for counts in counts_per_run],
    )
    assert_rows(
        result_df,
        [(1, 3, ["silver_valid", "gold_pnl_summary"], False), (2, 0, [], True)],
    )


def test_currency_exposure_includes_both_legs_of_fx_trade(ask):
    trades = [
        make_trade("Buy", 100, 11, asset_class="FX", symbol="USDSEK", currency="SEK"),
        {},
    ]
    assert_rows(
        ask("currency_exposure", booked_trades=trades),
        [("SEK", 0.0, 1_100.0, -1_100.0, 1), ("USD", 100.0, 250.0, -150.0, 2)],
    )


def test_counts_amendment_when_field_differs_from_previous_version(ask):
    changes = [{"quantity": 7}, {"quantity": 7, "broker": None}, {}]
    result_df = ask(
        "amended_field_counts", booked_trades=[{}], trade_corrections=changes
    )
    assert_rows(result_df, [("quantity", 2, 1), ("broker", 2, 1)])


def test_quality_monitor_counts_row_once_per_error_type(ask):
    multi_error_row = {"trader": "", "symbol": " ", "side": "buy"}
    raw_rows = [
        {},
        multi_error_row,
        {"quantity": "1.5"},
        {"settlement_date": "2026-01-04"},
    ]
    assert_rows(
        ask("stream_quality_monitor", raw_trades=raw_rows), [(MONDAY, 4, 1, 1, 1, 1, 3)]
    )


def test_streaming_positions_exclude_invalid_bookings(ask):
    trades = [
        make_trade("Buy", 10, 1),
        make_trade("Buy", 30, 5),
        make_trade("Sell", -1, 1),
    ]
    expected = [("QRX", "Equity", "USD", TRADER, 40, 0, 40, 4.0, None, at(2))]
    assert_rows(ask("stream_trader_positions", booked_trades=trades), expected)


def test_hourly_volume_window_end_is_exclusive(ask):
    next_hour_trade = {"booked_at": at(3_600), "side": "Sell"}
    trades = [{"booked_at": at(3_599.999999)}, {"side": "B"}, next_hour_trade]
    assert_rows(
        ask("stream_hourly_volume", booked_trades=trades).drop(
            "asset_class", "currency"
        ),
        [(at(), 2, 1, 250.0, 0.0), (at(3_600), 1, 0, 0.0, 250.0)],
    )


def test_correction_is_late_only_when_delay_exceeds_one_hour(ask):
    on_time_change = {"correction_id": 1, "received_at": at(3_660)}
    changes = [on_time_change, {"received_at": at(3_720.000001)}, on_time_change]
    expected = [(1, 1, "amend", at(60), False), (2, 1, "amend", at(120), True)]
    assert_rows(ask("stream_duplicate_filter", trade_corrections=changes), expected)


def test_current_trade_is_latest_by_change_time_then_correction_id(ask):
    tied_changes = [
        {"changed_at": at(), "quantity": 7},
        {"changed_at": at(), "change_kind": "cancel"},
    ]
    out_of_order_changes = [
        {"booking_id": 2, "quantity": 5},
        {"booking_id": 2, "changed_at": at()},
    ]
    current_df = ask(
        "stream_current_trades", trade_corrections=tied_changes + out_of_order_changes
    )
    assert_rows(
        current_df.drop("symbol", "side", "status"),
        [(1, 2, at(), True, None, None), (2, 3, at(180), False, 5, Decimal("2.5"))],
    )


def test_quick_corrections_one_hour_interval_includes_both_bounds(ask):
    trades = [{"booked_at": at()}]
    changes = [
        {"changed_at": at(s), "quantity": 90}
        for s in (-0.000001, 0, 3_600, 3_600.000001)
    ]
    assert_rows(
        ask(
            "stream_quick_corrections", booked_trades=trades, trade_corrections=changes
        ),
        [(2, 1, "amend", TRADER, 0.0, -10), (3, 1, "amend", TRADER, 3_600.0, -10)],
    )
