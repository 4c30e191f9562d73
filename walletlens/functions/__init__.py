"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from walletlens.functions.dates import is_blank, parse_day_first, parse_iso_date
from walletlens.functions.fiscal import fiscal_month, fiscal_quarter, fiscal_year
from walletlens.functions.share import guarded_share, share_flags
from walletlens.functions.text import method_column_name, slug

__all__ = [
    "is_blank",
    "parse_day_first",
    "parse_iso_date",
    "fiscal_month",
    "fiscal_quarter",
    "fiscal_year",
    "guarded_share",
    "share_flags",
    "method_column_name",
    "slug",
]
