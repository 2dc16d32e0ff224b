"""Build the five gold datasets, selected by output group."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from deskflow.functions.trades import total
from deskflow.operators import pnl, positions
from deskflow.operators.measures import pre_aggregate, with_measures
from deskflow.runtime import checkpoint_dataframe

OUTPUT_GROUPS = {
    "pnl": {
        "pnl_by_symbol": pnl.pnl_by_symbol,
        "pnl_by_trader": pnl.pnl_by_trader,
        "pnl_summary": pnl.pnl_summary,
    },
    "positions": {
        "net_positions": positions.net_positions,
        "position_snapshot": positions.position_snapshot,
    },
}
GOLD_DATASETS = tuple(name for group in OUTPUT_GROUPS.values() for name in group)


def gold_totals(
    trades: DataFrame,
    group_by: Sequence[str] = (),
    outputs: Collection[str] = tuple(OUTPUT_GROUPS),
) -> DataFrame:
    """Pre-aggregate typed trades in one scan into the small table that ``outputs`` roll up from."""
    return checkpoint_dataframe(
        pre_aggregate(with_measures(trades), group_by, per_trader="pnl" in outputs)
    )


def gold_datasets(
    totals: DataFrame,
    outputs: Collection[str] = tuple(OUTPUT_GROUPS),
    group_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the datasets for ``outputs`` from ``gold_totals``, ignoring unknown output groups."""
    return {
        name: build(totals, group_by)
        for group, datasets in OUTPUT_GROUPS.items()
        if group in outputs
        for name, build in datasets.items()
    }


def total_trade_count(totals: DataFrame) -> Column:
    """Count the trades aggregated in ``gold_totals``, including those with null keys or ids."""
    per_instrument = totals.filter(isnotnull("has_trader"))
    return per_instrument.agg(total("booking_count")).scalar()
