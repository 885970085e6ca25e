"""DDL schemas for the inputs and for the tables that jobs persist between runs."""

UPLOAD_LINES = "file_name string, batch_no bigint, line_no bigint, line string"
STATUS_TYPE = "st_id string, st_name string"
INDUSTRY = "in_id string, in_name string"
BARS = "dm_date date, dm_s_symb string, dm_close double, dm_high double, dm_low double, dm_vol double"

LANDED_BARS = f"file_name string, batch_no bigint, {BARS}"
REJECTS = f"{UPLOAD_LINES}, bad_field string"

_ADDRESS_FIELDS = """
    address_line1 string, address_line2 string, postal_code string, city string,
    state_province string, country string
"""
_SCD2_FIELDS = (
    "effective_timestamp timestamp_ntz, end_timestamp timestamp_ntz, is_current boolean"
)

FILING_METRICS = """
    quarter_start_date date, posting_date date, revenue double, earnings double, eps double,
    diluted_eps double, margin double, inventory double, assets double, liabilities double,
    sh_out bigint, diluted_sh_out bigint
"""

COMPANY_RECORDS = f"""
    pts timestamp_ntz, company_name string, cik string, status string, industry_id string,
    sp_rating string, founding_date date, {_ADDRESS_FIELDS}, ceo_name string, description string
"""
SECURITY_RECORDS = """
    pts timestamp_ntz, symbol string, issue_type string, status string, name string, ex_id string,
    sh_out bigint, first_trade_date date, first_exchange_date date, dividend double, cik bigint,
    company_name string
"""
FINANCIAL_RECORDS = f"""
    pts timestamp_ntz, year bigint, quarter bigint, {FILING_METRICS}, cik bigint, company_name string
"""

_COMPANY_FIELDS = f"""
    company_id string, status string, name string, industry string, ceo string, {_ADDRESS_FIELDS},
    description string, founding_date date, sp_rating string
"""
COMPANIES = f"{_COMPANY_FIELDS}, {_SCD2_FIELDS}"
SECURITIES = f"""
    symbol string, issue_type string, status string, name string, exchange_id string,
    shares_outstanding bigint, first_trade_date date, first_exchange_date date, dividend double,
    company_name string, company_id string, {_SCD2_FIELDS}
"""
MARKET_52_WEEK = f"""
    fifty_two_week_low double, fifty_two_week_high double, {BARS}, fifty_two_week_low_date date,
    fifty_two_week_high_date date
"""

DIM_COMPANY = (
    f"sk_company_id string, {_COMPANY_FIELDS}, is_lowgrade boolean, {_SCD2_FIELDS}"
)
DIM_SECURITY = f"""
    sk_security_id string, symbol string, issue string, status string, name string,
    exchange_id string, sk_company_id string, shares_outstanding bigint, first_trade_date date,
    first_exchange_date date, dividend double, {_SCD2_FIELDS}
"""
MARKET_FACT = """
    sk_security_id string, sk_company_id string, sk_date_id date, yield double,
    fifty_two_week_high double, sk_fifty_two_week_high_date date, fifty_two_week_low double,
    sk_fifty_two_week_low_date date, closeprice double, dayhigh double, daylow double, volume double
"""
REPORT_MEASURES = """
    fifty_two_week_high_avg double, fifty_two_week_low_avg double, shares_outstanding_avg double,
    fifty_two_week_high_rank bigint, fifty_two_week_low_rank bigint
"""
