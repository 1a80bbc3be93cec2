"""Declared schemas of the landed inputs and of every stored table.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DB, L, TS, B, I = (
    T.StringType(),
    T.DateType(),
    T.DoubleType(),
    T.LongType(),
    T.TimestampType(),
    T.BooleanType(),
    T.IntegerType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- landed inputs -------------------------------------------------------------

COMPANY_LIST = struct(
    ("ticker", S),
    ("company_name", S),
    ("sector", S),
    ("subsector", S),
    ("market_cap_category", S),
    ("is_shariah_compliant", S),
)

LISTING_REGISTER = struct(
    ("listing_id", L),
    ("ticker", S),
    ("listed_on", D),
    ("delisted_on", D),
    ("delisting_reason", S),
)

CORPORATE_ACTIONS = struct(
    ("action_id", L),
    ("ticker", S),
    ("ex_date", D),
    ("announced_at", TS),
    ("action_type", S),
    ("status", S),
    ("cash_amount", DB),
    ("price_factor", DB),
)

BAR_FEED = struct(
    ("ticker", S),
    ("trade_date", D),
    ("open_price", DB),
    ("high_price", DB),
    ("low_price", DB),
    ("close_price", DB),
    ("volume", DB),
    ("load_id", L),
    ("ingested_at", TS),
)

FETCH_LOG = struct(
    ("request_id", L),
    ("load_id", L),
    ("ticker", S),
    ("window_start", D),
    ("window_end", D),
    ("requested_at", TS),
    ("error_text", S),
)

FX_PAYLOADS = struct(
    ("payload_id", L),
    ("requested_at", TS),
    ("base_param", S),
    ("symbols_param", S),
    ("window_start", D),
    ("window_end", D),
    ("http_status", I),
    ("body", S),
)

# Body of a rate response. Currency values are read as text and cast, so an
# integer, a long decimal or a JSON null all survive the parse.
FX_BODY = "struct<base:string, rates:map<string,string>>"
FX_DAY = "map<string,string>"

# --- stored tables ---------------------------------------------------------------

PRICE_BATCH = struct(
    ("load_id", L),
    ("ticker", S),
    ("trade_date", D),
    ("open_price", DB),
    ("high_price", DB),
    ("low_price", DB),
    ("close_price", DB),
    ("volume", L),
    ("ingested_at", TS),
)

RAW_PRICES = struct(
    ("ticker", S),
    ("trade_date", D),
    ("open_price", DB),
    ("high_price", DB),
    ("low_price", DB),
    ("close_price", DB),
    ("volume", L),
    ("ingested_at", TS),
)

RATE_BATCH = struct(
    ("payload_id", L),
    ("rate_date", D),
    ("base_currency", S),
    ("target_currency", S),
    ("rate", DB),
    ("ingested_at", TS),
)

RAW_RATES = struct(
    ("rate_date", D),
    ("base_currency", S),
    ("target_currency", S),
    ("rate", DB),
    ("ingested_at", TS),
)

CHECK_REPORT = struct(
    ("table_name", S),
    ("column_name", S),
    ("check_name", S),
    ("violations", L),
    ("passed", B),
)

RAW_PRICE_COLUMNS = [f.name for f in RAW_PRICES.fields]
RAW_RATE_COLUMNS = [f.name for f in RAW_RATES.fields]
PRICE_BATCH_COLUMNS = [f.name for f in PRICE_BATCH.fields]
RATE_BATCH_COLUMNS = [f.name for f in RATE_BATCH.fields]

FACT_COLUMNS = [
    "ticker",
    "trade_date",
    "company_name",
    "sector",
    "subsector",
    "is_shariah_compliant",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "daily_return_pct",
    "price_range",
    "usd_myr_rate",
    "close_price_usd",
    "is_high_volatility",
]
