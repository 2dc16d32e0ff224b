"""Tests for P&L, positions and reconciliation checks, using cases small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from deskflow.operators import cost_basis, pnl, positions, reconciliation
from deskflow.operators.gold import gold_datasets, gold_totals
from deskflow.operators.measures import with_measures
from deskflow.schema import RUN_TABLES
from tests.builders import at, bookings
from tests.compare import assert_rows


def make_trade(side, quantity, price, **overrides):
    return {"side": side, "quantity": quantity, "price": price, **overrides}


def test_gross_pnl_sign_requires_exact_side_match(spark):
    pnl_df = pnl.with_trade_pnl(
        bookings(spark, *({"side": s} for s in ("Buy", "Sell", "buy", None)))
    )
    assert_rows(pnl_df.select("gross_pnl"), [(250.0,), (-250.0,), (None,), (None,)])


def test_net_pnl_is_sell_minus_buy_per_instrument_and_buy_minus_sell_elsewhere(spark):
    measures_df = with_measures(
        bookings(spark, make_trade("Buy", 10, 10), make_trade("Sell", 10, 15))
    )
    expected_by_symbol = ("QRX", "Equity", "USD", 100.0, 150.0, 250.0, 50.0, 2)
    assert_rows(pnl.pnl_by_symbol(measures_df), [expected_by_symbol])
    assert_rows(pnl.pnl_by_trader(measures_df), [("Ines Valk", 250.0, -50.0, 2)])
    assert_rows(pnl.pnl_summary(measures_df), [("Equity", "USD", 250.0, -50.0, 2)])


def test_average_prices_are_quantity_weighted_and_null_for_missing_side(spark):
    measures_df = with_measures(
        bookings(spark, make_trade("Buy", 100, 100), make_trade("Buy", 200, 200))
    )
    positions_df = positions.positions_by_trader(measures_df).drop(
        *positions.TRADER_POSITION_KEY
    )
    assert_rows(positions_df, [(300, 0, 300, 50_000 / 300, None, 2)])


def test_gold_datasets_drop_nulls_only_in_their_own_grouping_keys(spark):
    latest_date = date(2026, 4, 1)
    trades_df = bookings(
        spark,
        make_trade("Buy", 5, 1),
        make_trade("Sell", 8, 1, trader="Oru Tam", trade_id=None),
        make_trade("Buy", 100, 1, trader=None, trade_date=latest_date),
        make_trade("Buy", 1_000, 1, symbol=None),
    )
    gold = gold_datasets(gold_totals(trades_df))
    assert_rows(
        gold["pnl_by_symbol"].select("total_notional", "trade_count"), [(113.0, 2)]
    )
    assert_rows(gold["pnl_by_trader"].select("total_notional"), [(1_005.0,), (8.0,)])
    assert_rows(
        gold["pnl_summary"].select("total_notional", "trade_count"), [(1_113.0, 3)]
    )
    assert_rows(gold["net_positions"], [("QRX", "Equity", "USD", 5, 8, -3, 1)])
    assert_rows(
        gold["position_snapshot"], [("QRX", "Equity", "USD", 5, 8, -3, 1, latest_date)]
    )


def test_as_of_date_labels_snapshot_without_filtering(spark):
    past_date = date(2020, 1, 1)
    snapshot_df = positions.position_snapshot(
        with_measures(bookings(spark, {})), as_of_date=past_date
    )
    assert_rows(snapshot_df.select("net_position", "as_of_date"), [(100, past_date)])


def test_position_overflow_error_identifies_instrument(spark):
    max_trade = {"quantity": 2**63 - 1, "symbol": "BIG"}
    with pytest.raises(
        SparkRuntimeException, match=f"buy_qty of .*BIG.* too large: {2**64 - 2}"
    ):
        positions.net_positions(
            with_measures(bookings(spark, max_trade, max_trade, {}))
        ).collect()
    with_reversal_df = bookings(
        spark, max_trade, max_trade, max_trade | {"quantity": 1 - 2**63}
    ).coalesce(1)
    assert (
        positions.net_positions(with_measures(with_reversal_df)).first().buy_qty
        == 2**63 - 1
    )


def test_outlier_trade_date_adds_only_one_month_end(spark):
    trades_df = bookings(
        spark, {"booked_at": at(days=40)}, {"trade_date": date(9999, 12, 1)}
    )
    assert_rows(
        positions.month_end_positions(with_measures(trades_df)).drop(
            "symbol", "asset_class", "currency"
        ),
        [(date(2026, 1, 31), 100, 0), (date(9999, 12, 31), 200, 200)],
    )


def test_fifo_and_average_cost_handle_position_crossing_zero(either):
    trades = [
        make_trade("Buy", 10, 1),
        make_trade("Buy", 10, 3),
        make_trade("Sell", 25, 4),
        make_trade("Buy", 2, 1),
    ]
    bookings_df = bookings(either, *trades)
    assert_rows(
        cost_basis.fifo_realised_pnl(bookings_df), [(3, 20, 2, 40.0), (4, 2, 1, 6.0)]
    )
    assert_rows(
        cost_basis.average_cost_pnl(bookings_df).drop(*cost_basis.BOOK_KEY),
        [(-3, 4.0, 46.0)],
    )


def test_empty_table_fails_check_unless_allowed(spark):
    tables = {"full": spark.range(3), "bare": spark.range(0)}
    checks_df = reconciliation.table_checks(tables)
    assert_rows(checks_df, [("full", 3, False, False), ("bare", 0, True, False)])
    assert reconciliation.table_checks(tables, allow_empty=["bare"]).first().passed


def make_run_with_counts(bronze, valid, rejected, **overrides):
    counts = dict.fromkeys(RUN_TABLES, 1) | dict(
        zip(RUN_TABLES, (bronze, valid, rejected))
    )
    return {"table_counts": counts | overrides}
