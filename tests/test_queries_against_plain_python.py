"""Compare queries with no SQL equivalent to Python references on sample, edge-case and empty tables."""

import math
import posixpath
import re
from collections import Counter
from functools import cache
from itertools import combinations
from operator import itemgetter

from deskflow.queries import gold, history, silver, surveillance, trading
from deskflow.schema import LINE_KEY, SIDES, TRADE_FIELDS
from tests import plain
from tests.compare import assert_rows, to_tuples


def get_readable_csv_files(data_dir):
    return {
        n: file
        for n, file in plain.csv_files(data_dir, "*.csv").items()
        if not file.problem
    }


def make_reference_check(query, compute_expected):
    return lambda spark, data_dir: assert_rows(
        query(spark, data_dir), compute_expected(data_dir)
    )


@cache
def name_groups(data_dir):
    names = (
        plain.strip(line["counterparty"])
        for line in plain.table(data_dir, "raw_trades")
    )
    counts = Counter(filter(None, names))
    normalized = {name: name.encode().lower().decode() for name in counts}
    edges = (
        (left, right)
        for left, right in combinations(counts, 2)
        if abs(len(left) - len(right)) < 2
        and plain.edit_distance(normalized[left], normalized[right]) < 2
    )
    return [
        (
            name,
            counts[name],
            min(group, key=lambda candidate: (-counts[candidate], candidate)),
            len(group),
        )
        for group in plain.connected_components(counts, edges)
        for name in group
    ]


def test_counterparty_name_groups(on_all_tables):
    on_all_tables(make_reference_check(silver.counterparty_name_groups, name_groups))


def test_counterparty_turnover(on_all_tables):
    def compute_expected(data_dir):
        group_by_name = {name: group for name, _, group, _ in name_groups(data_dir)}
        lines = sorted(plain.table(data_dir, "raw_trades"), key=itemgetter(*LINE_KEY))
        trades = plain.valid(
            [{name: line[name] for name in TRADE_FIELDS} for line in lines]
        )
        enriched_trades = (
            trade | {"group": group_by_name.get(trade["counterparty"])}
            for trade in trades
        )
        for key, group_trades in plain.group_by_keys(
            enriched_trades, ["group", "currency"]
        ).items():
            variant_count = len({trade["counterparty"] for trade in group_trades})
            trade_count = sum(trade["trade_id"] is not None for trade in group_trades)
            yield *key, variant_count, sum(plain.side_totals(group_trades)), trade_count

    on_all_tables(make_reference_check(gold.counterparty_turnover, compute_expected))


def priced_bookings(data_dir):
    rows = plain.table(data_dir, "booked_trades")
    return [
        row for row in rows if (row["quantity"] or 0) > 0 and row["price"] is not None
    ]


def test_average_cost_pnl(on_all_tables):
    def compute_expected(data_dir):
        eligible_bookings = (
            b
            for b in priced_bookings(data_dir)
            if b["side"] in SIDES and b["trade_date"]
        )
        for key, trades in plain.group_by_keys(
            eligible_bookings, ["trader", "symbol", "currency"]
        ).items():
            position, avg_cost, realised_pnl = 0, 0.0, 0.0
            for trade in sorted(
                trades, key=itemgetter("trade_date", "booked_at", "booking_id")
            ):
                sign = 1 if trade["side"] == "Buy" else -1
                price = float(trade["price"])
                closed_qty = min(trade["quantity"], max(-sign * position, 0))
                realised_pnl += closed_qty * sign * (avg_cost - price)
                position += sign * closed_qty
                if opened_qty := trade["quantity"] - closed_qty:
                    avg_cost = (avg_cost * abs(position) + price * opened_qty) / (
                        abs(position) + opened_qty
                    )
                    position += sign * opened_qty
            yield *key, position, avg_cost if position else None, realised_pnl

    on_all_tables(make_reference_check(trading.average_cost_pnl, compute_expected))


def test_usd_rates_via_crosses(on_all_tables):
    def is_fx_trade(booking):
        symbol = booking["symbol"] or ""
        is_currency_pair = re.fullmatch("[A-Z]{6}", symbol) and symbol[:3] != symbol[3:]
        return (
            is_currency_pair and booking["asset_class"] == "FX" and booking["price"] > 0
        )

    def compute_expected(data_dir):
        fx_trades = filter(is_fx_trade, priced_bookings(data_dir))
        for (trade_date,), trades in plain.group_by_keys(
            fx_trades, ["trade_date"]
        ).items():
            volumes = Counter()
            for trade in trades:
                base = trade["symbol"][:3]
                quote = trade["symbol"][3:]
                volumes[base, quote] += trade["quantity"]
                volumes[quote, base] += trade["quantity"] * float(trade["price"])
            rates = {"USD": 1.0}
            for hops in range(1, len(volumes) + 1):
                resolved_currencies = set(rates)
                for currency, via in sorted(volumes):
                    if via in resolved_currencies and currency not in rates:
                        rates[currency] = (
                            volumes[via, currency] / volumes[currency, via] * rates[via]
                        )
                        yield trade_date, currency, hops, via, rates[currency]

    on_all_tables(make_reference_check(trading.usd_rates_via_crosses, compute_expected))


def test_approx_distinct_counts_are_within_five_percent(on_all_tables):
    def check(spark, data_dir):
        rows_by_period = {}
        for row in plain.table(data_dir, "booked_trades"):
            if trade_date := row["trade_date"]:
                for period in (
                    ("day", trade_date),
                    ("month", trade_date.replace(day=1)),
                ):
                    rows_by_period.setdefault(period, []).append(row)
        result_df = surveillance.approx_distinct_counts(spark, data_dir)
        for grain, start, count, *estimates in to_tuples(result_df):
            rows = rows_by_period.pop((grain, start))
            assert count == len(rows)
            for estimate, column in zip(
                estimates, ("trade_id", "symbol", "counterparty")
            ):
                exact_count = len({row[column] for row in rows} - {None})
                assert abs(estimate - exact_count) <= 0.05 * exact_count
        assert not rows_by_period

    on_all_tables(check)


def test_approx_quantiles_are_within_rank_error_tolerance(on_all_tables):
    def check(spark, data_dir):
        eligible_bookings = (
            booking for booking in priced_bookings(data_dir) if booking["price"] > 0
        )
        bookings_by_market = plain.group_by_keys(
            eligible_bookings, ["asset_class", "currency"]
        )
        for row in to_tuples(surveillance.approx_notional_quantiles(spark, data_dir)):
            count, *estimates, max_notional = row[2:]
            notionals = sorted(
                float(b["quantity"] * b["price"])
                for b in bookings_by_market.pop(row[:2])
            )
            assert (count, max_notional) == (len(notionals), notionals[-1])
            for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
                min_rank = max(math.floor((quantile - 0.002) * count), 1)
                max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
                assert notionals[min_rank - 1] <= estimate <= notionals[max_rank - 1]
        assert not bookings_by_market

    on_all_tables(check)


def test_every_finished_run_has_a_summary(on_all_tables):
    def check(spark, data_dir):
        records = plain.table(data_dir, "run_history")
        finished_runs = {r["entry_id"]: r for r in records if r["status"] != "pending"}
        for row in history.eod_summary_text(spark, data_dir).collect():
            record = finished_runs.pop(row.entry_id)
            assert (
                record["source_file"] in row.summary and record["status"] in row.summary
            )
            assert row.summary.count("\n- **") in (6, 7)
        assert not finished_runs

    on_all_tables(check)
