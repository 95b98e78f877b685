"""Record each folder's maximum order total at write time, to give top-N order queries a lower bound.

Folders are immutable, so a recorded maximum stays valid while its folder is part of the table, even after appends.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from orderloom.model.companions import MAX_TOTALS_METADATA_KEY
from orderloom.model.tables import ORDER
from orderloom.operators.partitions import ORDER_MONTH
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Draft, WarehouseState


def record_largest_totals(txn: Draft) -> None:
    """Record each folder's maximum order total. Assumes the orders were just written with one folder per partition."""
    folders = txn.partition_folders(ORDER.name)
    max_totals = (
        txn[ORDER.name]
        .dropna(subset="total_amount")
        .groupBy(ORDER_MONTH)
        .agg(F.max("total_amount"))
    )
    txn.notes[MAX_TOTALS_METADATA_KEY] = {
        folders[month][0]: str(total) for month, total in max_totals.collect()
    }


def get_top_n_threshold(tables: Tables, n: int) -> Decimal | None:
    """Return a total that at least ``n`` orders meet or exceed, or ``None`` if the metadata does not provide one."""
    if not isinstance(tables, WarehouseState):
        return None
    max_total_by_folder = tables.notes.get(MAX_TOTALS_METADATA_KEY, {})
    current_folders = [
        folder
        for folders in tables.partition_folders(ORDER.name).values()
        for folder in folders
    ]
    max_totals = sorted(
        Decimal(max_total_by_folder[folder])
        for folder in current_folders
        if folder in max_total_by_folder
    )
    return max_totals[-n] if 0 < n <= len(max_totals) else None
