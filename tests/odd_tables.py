"""Generate small input tables with nulls, ties, duplicates, outlier dates and skewed keys.

All data, including the corrupted text, is synthetic.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from deskflow.schema import RUN_TABLES, TEXT_FIELDS, TRADE_FIELDS
from deskflow.sources.tables import SCHEMAS
from tests.builders import TRADE, TYPED_TRADE, arrow_table, at, workbook

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
# These characters sort in opposite orders by code point and by UTF-16 code unit.
LOW = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
HIGH = "\N{GRINNING FACE}"

_NAMES = {
    "trader": [
        "Ines Valk",
        "Oru Tam",
        "Pia Rusk",
        "Zo\xeb Lund",
        "ines valk",
        LOW,
        HIGH,
    ],
    "counterparty": [
        "Norland Bank",
        "NORLAND BANK",
        "Norlund Bank",
        "Norlund Ban",
        "Ash",
        "As",
    ],
    "asset_class": ["Equity", "FX", "FX", "Fixed Income", "Crypto"],
    "symbol": [
        "QRX",
        "EURUSD",
        "USDEUR",
        "EURSEK",
        "NOKSEK",
        "USDJPY",
        "JPYSEK",
        LOW,
        HIGH,
    ],
    "side": ["Buy", "Sell"] * 6 + ["BUY", "sell", "sell short"],
    "currency": ["USD", "USD", "EUR", "SEK", "JPY"],
    "broker": ["Tern Broking", 'Wren, "Sons" & <Co>', ""],
    "status": ["Confirmed", "Pending", "Pending", "Disputed", "Cancelled"],
}
_BAD_DATES = ["2026-02-30", "05/01/2026", "2026-1-2", "2026-01-03 00:00:00", "2026-01"]
_BAD_NUMBERS = [
    "0",
    "-4",
    "2.5",
    "1e2",
    "5.",
    "+7",
    "nan",
    "1,000",
    "5d",
    "0x10",
    "1e400",
]
_DAYS = [
    date(2025, 12, 29) + timedelta(days) for days in (0, 2, 4, 5, 7, 8, 33, 34, 70)
]


def _maybe_corrupt(
    rng: Random, text: str, rate: float, can_be_null: bool = True
) -> str | None:
    variants = ["", " \t", f" {text}\xa0", f"{text}{WIDE_SPACE}", f"{text}{ZERO_WIDTH}"]
    return (
        rng.choice(variants + [None] * 2 * can_be_null) if rng.random() < rate else text
    )


def _generate_text_trade(rng: Random, can_be_null: bool = True) -> dict:
    day = rng.choice(_DAYS)
    trade = {name: rng.choice(values) for name, values in _NAMES.items()} | {
        "trade_id": "TBD" if rng.random() < 0.2 else f"T{rng.randrange(400)}",
        "trade_date": str(day),
        "settlement_date": str(day + timedelta(rng.randrange(-1, 20))),
        "quantity": str(rng.randrange(1, 9) * 50),
        "price": f"{rng.randrange(-2, 40) / 4}",
        "notes": rng.choice(["", "called\nback", " late "]),
    }
    if rng.random() < 0.2:
        trade[rng.choice(["quantity", "price"])] = rng.choice(_BAD_NUMBERS)
    if rng.random() < 0.1:
        trade[rng.choice(["trade_date", "settlement_date"])] = rng.choice(_BAD_DATES)
    return {
        name: _maybe_corrupt(rng, text, 0.04, can_be_null)
        for name, text in trade.items()
    }


def _generate_file_trades(
    rng: Random, size: int, can_be_null: bool = True
) -> list[dict]:
    trades = [_generate_text_trade(rng, can_be_null) for _ in range(size)]
    return trades + rng.choices(trades, k=size // 10)


def _generate_raw_trades(rng: Random) -> list[dict]:
    files = {
        f"{stem}.csv": _generate_file_trades(rng, 60)
        for stem in ("B", "a", "b", LOW, HIGH)
    }
    files["a again.csv"] = files["a.csv"]
    files["stuck.csv"] = [TRADE | {"trade_id": "TBD"}] * 200 + _generate_file_trades(
        rng, 10
    )
    rows = []
    for name, trades in files.items():
        metadata = {
            "source_file": name,
            "received_at": at(50_000, rng.choice([0, 1, 5, 40])),
        }
        rows += [metadata | {"line_no": n} | trade for n, trade in enumerate(trades, 1)]
    return rng.sample(rows, len(rows))


def _generate_typed_trade(rng: Random) -> dict:
    day = rng.choice(_DAYS)
    trade_terms = {
        "side": rng.choice(_NAMES["side"]),
        "quantity": rng.randrange(-1, 12) * 50,
        "price": Decimal(
            rng.choice(["2.5", "2.5", "2.75", "2.250001", "25", "0.00005", "-1"])
        ),
    }
    if rng.random() < 0.45:
        hot_key_trade = TYPED_TRADE | {"trade_id": f"T{rng.randrange(9)}"}
        return hot_key_trade | trade_terms if rng.random() < 0.6 else hot_key_trade
    dimensions = {
        name: _maybe_corrupt(rng, rng.choice(values), 0.05)
        for name, values in _NAMES.items()
    }
    id_and_dates = {
        "trade_id": _maybe_corrupt(rng, f"T{rng.randrange(400)}", 0.1),
        "trade_date": day,
        "settlement_date": day + timedelta(rng.choice([-1, 0, 1, 2, 2, 3, 45])),
    }
    trade = dimensions | trade_terms | id_and_dates
    return {
        name: None if rng.random() < 0.03 else value for name, value in trade.items()
    }


def _generate_booked_trades(rng: Random) -> list[dict]:
    def generate_booking_time():
        return at(rng.randrange(0, 86_400, 600), rng.choice([-7, -5, 0, 0, 0, 26, 30]))

    outlier_dates = {
        "trade_date": date(1969, 12, 27),
        "settlement_date": date(2031, 1, 1),
    }
    trades = [_generate_typed_trade(rng) for _ in range(700)] + [
        TYPED_TRADE | outlier_dates
    ]
    return [
        {"booking_id": 3 * n - 9, "booked_at": generate_booking_time()} | t
        for n, t in enumerate(trades)
    ]


def _generate_trade_corrections(rng: Random, bookings: Sequence[Mapping]) -> list[dict]:
    rows = []
    for index in range(150):
        booking = bookings[5] if rng.random() < 0.35 else rng.choice(bookings[:120])
        kind = rng.choice(["amend", "amend", "cancel", "new", "Cancel"])
        delay = timedelta(
            seconds=rng.choice([-9e5, -1, 0, 0.5, 900, 3600, 3600.000001, 9e5])
        )
        changed_at = booking["booked_at"] + delay
        row = {
            "correction_id": 1_000 - index,
            "booking_id": booking["booking_id"] + (rng.random() < 0.1),
            "change_kind": kind,
            "changed_at": changed_at,
            "received_at": changed_at
            + timedelta(seconds=rng.choice([1, 3600, 3601, 3e6])),
        }
        rows.append(row if kind == "cancel" else row | _generate_typed_trade(rng))
    return rows + rng.choices(rows, k=20) + rows[:1] * 60


def _generate_header(rng: Random) -> list[str]:
    header = rng.sample(TRADE_FIELDS, len(TRADE_FIELDS))
    if rng.random() < 0.4:
        header[0] = rng.choice([header[0].title(), header[0] + "s", "_desk", header[1]])
    return header + rng.sample(["notes", "desk", "a.b", ""], rng.randrange(3))


def _generate_file_rows(rng: Random) -> list[list[str]]:
    header = _generate_header(rng)
    trades = _generate_file_trades(rng, rng.choice([1, 2, 30]), can_be_null=False)
    return [header] + [
        [trade[name] if name in TEXT_FIELDS else rng.choice("xxxy") for name in header]
        for trade in trades
    ]


def _generate_csv_files(rng: Random) -> list[dict]:
    def format_field(text: str) -> str:
        skip_quoting = not set(text) & set(',"\n') and rng.random() < 0.9
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    def generate_content() -> str:
        line_ending = rng.choice(["\n", "\r\n", "\n \t\n"])
        records = (
            ",".join(map(format_field, row)).rstrip(",")
            for row in _generate_file_rows(rng)
        )
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + line_ending.join(records)

    contents = {f"trades_{index}.csv": generate_content() for index in range(20)} | {
        f"trades_100% [a+b] {HIGH}.csv": generate_content(),
        "trades_09:30 {x}#?*\\.csv": generate_content(),
        "trades_empty.csv": "",
        "trades_header.csv": ",".join(TRADE_FIELDS),
        "trades_open.csv": generate_content() + '\n"never closed',
        "trades_long.csv": generate_content() + "\n" + "," * 30,
        "_other.csv": generate_content(),
        "Trades_case.CSV": generate_content(),
        "trades_draft.csv.tmp": generate_content(),
    }
    return [
        {"file_name": name, "modified_at": at(days=rng.randrange(4)), "content": text}
        for name, text in contents.items()
    ]


def _generate_workbook_files(rng: Random) -> list[dict]:
    def to_cell_value(text: str):
        if text.isdigit() and rng.random() < 0.5:
            return float(text)
        return date.fromisoformat(text) if text in map(str, _DAYS) else text or None

    def generate_sheet() -> list[list]:
        header, *rows = _generate_file_rows(rng)
        return [
            header,
            [],
            *([to_cell_value(text) for text in row] for row in rows),
            [""],
        ]

    layouts = [["Trades"], ["Trades", "Late"], ["Late", "Trades"], ["Trades", "late"]]
    contents = {
        f"trades_{n}.xlsx": workbook(
            {title: generate_sheet() for title in titles}, inline=n % 3 == 0
        )
        for n, titles in enumerate(layouts * 2)
    }
    contents["trades_cut.xlsx"] = contents["trades_1.xlsx"][:-200]
    contents["trades_old.bak"] = contents["trades_1.xlsx"]
    return [
        {"file_name": n, "modified_at": at(), "content": c} for n, c in contents.items()
    ]


def _generate_run_history(rng: Random, files: Sequence[Mapping]) -> list[dict]:
    def generate_record(entry_id: int) -> dict:
        directory = rng.choice(["/landing", "/landing/.", "/x/../landing/", "/archive"])
        path = f"{directory}/{rng.choice(files)['file_name']}"
        triggered_at = at(rng.choice([0, 0, 53_999.999999, 54_000]), rng.randrange(3))
        counts = {name: rng.choice([None, 0, 1, 15, 16, 1_200]) for name in RUN_TABLES}
        if rng.random() < 0.5:
            counts["bronze_trades"] = sum(counts[name] or 0 for name in RUN_TABLES[1:3])
        return {
            "entry_id": entry_id,
            "source_file": "/landing/trades_0.csv" if rng.random() < 0.35 else path,
            "triggered_at": triggered_at,
            "completed_at": rng.choice(
                [None, triggered_at + timedelta(seconds=entry_id / 8)]
            ),
            "dry_run": rng.random() < 0.1,
            "run_id": rng.choice([None, 2**40 + entry_id]),
            "status": rng.choice(
                ["success"] * 2 + ["failed", "error", "dry_run", "pending"]
            ),
            "table_counts": rng.choice([None, counts, counts]),
            "error_text": rng.choice([None, "", f'line one\r\n"two" \\ {HIGH}']),
        }

    return [generate_record(entry_id) for entry_id in range(120)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. Output is deterministic for a given seed."""
    rng = Random(seed)
    bookings = _generate_booked_trades(rng)
    files = _generate_csv_files(rng)
    return {
        "raw_trades": _generate_raw_trades(rng),
        "booked_trades": bookings,
        "trade_corrections": _generate_trade_corrections(rng, bookings),
        "csv_files": files,
        "workbook_files": _generate_workbook_files(rng),
        "run_history": _generate_run_history(rng, files),
    }


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
