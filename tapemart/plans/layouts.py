"""Record layouts for the FINWIRE and price feeds."""

from tapemart.functions.parsing import (
    to_compact_date,
    to_decimal,
    to_integer,
    to_iso_date,
    to_posting_time,
)
from tapemart.operators.records import Field

# FINWIRE is a fixed-width feed. Every line starts with this header, whose tag determines the body layout.
POSTING_TIME = Field("pts", 1, 15, to_posting_time)
TAG = Field("rec_type", 16, 3)
HEADER = (POSTING_TIME, TAG)

# Tag CMP: a full snapshot of a company, effective from the posting time.
COMPANY = (
    Field("company_name", 19, 60),
    Field("cik", 79, 10),
    Field("status", 89, 4),
    Field("industry_id", 93, 2),
    Field("sp_rating", 95, 4),
    Field("founding_date", 99, 8, to_compact_date, optional=True),
    Field("address_line1", 107, 80),
    Field("address_line2", 187, 80),
    Field("postal_code", 267, 12),
    Field("city", 279, 25),
    Field("state_province", 304, 20),
    Field("country", 324, 24),
    Field("ceo_name", 348, 46),
    Field("description", 394, 150),
)

# Tag SEC: a full snapshot of a security, effective from the posting time.
SECURITY = (
    Field("symbol", 19, 15),
    Field("issue_type", 34, 6),
    Field("status", 40, 4),
    Field("name", 44, 70),
    Field("ex_id", 114, 6),
    Field("sh_out", 120, 13, to_integer),
    Field("first_trade_date", 133, 8, to_compact_date),
    Field("first_exchange_date", 141, 8, to_compact_date),
    Field("dividend", 149, 12, to_decimal),
    Field("co_name_or_cik", 161, 60),
)

# Tag FIN: a quarterly filing.
FINANCIAL = (
    Field("year", 19, 4, to_integer),
    Field("quarter", 23, 1, to_integer),
    Field("quarter_start_date", 24, 8, to_compact_date),
    Field("posting_date", 32, 8, to_compact_date),
    Field("revenue", 40, 17, to_decimal),
    Field("earnings", 57, 17, to_decimal),
    Field("eps", 74, 12, to_decimal),
    Field("diluted_eps", 86, 12, to_decimal),
    Field("margin", 98, 12, to_decimal),
    Field("inventory", 110, 17, to_decimal),
    Field("assets", 127, 17, to_decimal),
    Field("liabilities", 144, 17, to_decimal),
    Field("sh_out", 161, 13, to_integer),
    Field("diluted_sh_out", 174, 13, to_integer),
    Field("co_name_or_cik", 187, 60),
)

LAYOUTS_BY_TAG = {"CMP": COMPANY, "SEC": SECURITY, "FIN": FINANCIAL}

# The price feed is pipe-delimited, with one bar per line and no header or quoting.
PRICE_SEPARATOR = "|"
PRICE_BAR = {
    "dm_date": to_iso_date,
    "dm_s_symb": None,
    "dm_close": to_decimal,
    "dm_high": to_decimal,
    "dm_low": to_decimal,
    "dm_vol": to_decimal,
}
