"""Yearly wine statistics: loading wide matrices, reconciling their totals and aligning trade by country."""

from tabulark.plans.wine.products import (
    product_files_load,
    product_hierarchy,
    total_check,
)
from tabulark.plans.wine.trade import trade_alignment, trade_files_load

__all__ = [
    "product_files_load",
    "product_hierarchy",
    "total_check",
    "trade_alignment",
    "trade_files_load",
]
