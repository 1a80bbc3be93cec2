"""DuckDB statements that state what the queries return, used to test the Spark jobs.

Each ``sql/<query>.sql`` file holds the final ``SELECT`` of one query; the steps
from the landed tables to the raw tables and the company list are the common
table expressions of ``sql/chain.sql``. Statements run with the landed tables as
views under their own names. Reports also read the tables in ``MODELS``, which
have to be registered as views as well.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL = resources.files("quotewise.plans") / "sql"

MODELS = (
    "stg_exchange_rates",
    "fx_daily_rate",
    "fact_daily_prices",
    "sector_performance_monthly",
    "fx_impact_analysis",
    "volatility_signals",
)
