"""Display names and search matching for trading pair symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace

from tapeline.functions.columns import ColumnOrName

# Quote currency omitted from a pair's display name.
QUOTE_CURRENCY = "USDT"


def display_name(symbol: ColumnOrName) -> Column:
    """Return the symbol with every occurrence of the quote currency removed."""
    return replace(symbol, lit(QUOTE_CURRENCY), lit(""))


def matches_search(symbol: ColumnOrName, lowercase_term: Column) -> Column:
    """Check whether the symbol or its display name contains the literal term, ignoring case."""
    in_symbol = lower(symbol).contains(lowercase_term)
    return in_symbol | lower(display_name(symbol)).contains(lowercase_term)
