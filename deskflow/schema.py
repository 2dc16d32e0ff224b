"""Trade field definitions and schemas of the stored input tables."""

# Trade fields, in the column order used by files and reports.
TRADE_FIELDS = (
    "trade_id",
    "trade_date",
    "settlement_date",
    "trader",
    "counterparty",
    "asset_class",
    "symbol",
    "side",
    "quantity",
    "price",
    "currency",
    "broker",
    "status",
)
OPTIONAL_FIELDS = ("settlement_date", "broker", "status")
REQUIRED_FIELDS = tuple(field for field in TRADE_FIELDS if field not in OPTIONAL_FIELDS)
NUMBER_FIELDS = ("quantity", "price")
DATE_FIELDS = ("trade_date", "settlement_date")

# Allowed values for side, asset class and status.
SIDES = ("Buy", "Sell")
ASSET_CLASSES = ("Equity", "FX", "Fixed Income")
STATUSES = ("Confirmed", "Pending", "Disputed", "Cancelled")

# A bronze row is keyed by source file and line number; sorting on this key gives *file order*.
LINE_KEY = ("source_file", "line_no")
TEXT_FIELDS = (*TRADE_FIELDS, "notes")
INSTRUMENT = ("symbol", "asset_class", "currency")

# I/O error codes, unrelated to a file's content. READ_ERROR is a prefix, followed by the cause.
INACCESSIBLE = "inaccessible"
READ_ERROR = "read_error: "

# Output tables of a run, in the order the audit trail records their row counts.
RUN_TABLES = (
    "bronze_trades",
    "silver_valid",
    "silver_rejected",
    "silver_warnings",
    "gold_pnl_by_symbol",
    "gold_pnl_by_trader",
    "gold_pnl_summary",
    "gold_net_positions",
    "gold_position_snapshot",
)

_BOOKED_TYPES = {
    "trade_date": "date",
    "settlement_date": "date",
    "quantity": "bigint",
    "price": "decimal(18,6)",
}
_BOOKED_FIELDS = ", ".join(
    f"{name} {_BOOKED_TYPES.get(name, 'string')}" for name in TRADE_FIELDS
)
_RAW_FIELDS = ", ".join(f"{name} string" for name in TEXT_FIELDS)
TABLE_COUNTS = "struct<" + ", ".join(f"{name}: bigint" for name in RUN_TABLES) + ">"

RAW_TRADES = f"source_file string, line_no bigint, received_at timestamp, {_RAW_FIELDS}"
BOOKED_TRADES = f"booking_id bigint, booked_at timestamp, {_BOOKED_FIELDS}"
TRADE_CORRECTIONS = (
    "correction_id bigint, booking_id bigint, change_kind string, changed_at timestamp, "
    f"received_at timestamp, {_BOOKED_FIELDS}"
)
RUN_HISTORY = (
    "entry_id bigint, source_file string, triggered_at timestamp, completed_at timestamp, "
    f"dry_run boolean, run_id bigint, status string, table_counts {TABLE_COUNTS}, "
    "error_text string"
)
# Audit records written by this library also include the file version and the run's check results.
AUDIT_TRAIL = (
    f"{RUN_HISTORY}, file_version string, empty_tables array<string>, quality_passed boolean, "
    "reconciled boolean, reconciliation string, needs_attention boolean, summary string"
)
CSV_FILES = "file_name string, modified_at timestamp, content string"
WORKBOOK_FILES = "file_name string, modified_at timestamp, content binary"
