"""From landed exchange-rate responses to raw rate rows.

Each landed response is one row of ``fx_payloads`` whose ``body`` should be a
JSON object ``{"base": ..., "rates": {date: {currency: rate}}}``. Responses are
first classified (``fx_payload_validation``); only usable ones are flattened
(``ingest_fx``). Parsing uses ``from_json`` with a declared schema, so it runs
inside the executors' JVM; the nested map is flattened with two ``explode``s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.functions.numeric import round_half_even
from quotewise.operators.latest import first_and_last

RATE_PLACES = 6
DEFAULT_BASE = "EUR"


def _body_is_one_object(body: F.Column) -> F.Column:
    """True when the text is exactly one JSON object, nothing before or after it."""
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    return F.json_object_keys(body).isNotNull() & (F.size(wrapped) == 1)


def _day_entries(day_text: F.Column) -> F.Column:
    return F.coalesce(F.size(F.from_json(day_text, schemas.FX_DAY)), F.lit(0))


def classify_payloads(fx_payloads: DataFrame) -> DataFrame:
    """Every payload with its parsed body, verdict and entry counts.

    Verdicts, first that applies: ``http_error`` (status not 200), ``malformed``
    (not one JSON object, or ``rates`` missing or not an object), ``no_rates``
    (``rates`` empty), ``ok``.
    """
    body = F.col("body")
    parsed = F.from_json(body, schemas.FX_BODY)
    df = fx_payloads.select(
        "payload_id",
        "requested_at",
        "http_status",
        _body_is_one_object(body).alias("_object"),
        F.coalesce(F.array_contains(F.json_object_keys(body), F.lit("base")), F.lit(False)).alias("_has_base"),
        parsed.alias("_p"),
    )
    rates = F.col("_p.rates")
    verdict = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
        .when(~F.coalesce(F.col("_object"), F.lit(False)) | rates.isNull(), "malformed")
        .when(F.size(rates) == 0, "no_rates")
        .otherwise("ok")
    )
    ok = F.col("verdict") == "ok"
    entries = F.aggregate(F.map_values(rates), F.lit(0), lambda acc, v: acc + _day_entries(v))
    return (
        df.withColumn("verdict", verdict)
        .withColumn("dates", F.when(ok, F.size(rates)).otherwise(0).cast("long"))
        .withColumn("entries", F.when(ok, entries).otherwise(0).cast("long"))
        .withColumn(
            "base_currency",
            F.when(F.col("_has_base"), F.col("_p.base")).otherwise(F.lit(DEFAULT_BASE)),
        )
    )


def fx_payload_validation(fx_payloads: DataFrame) -> DataFrame:
    """One row per landed payload: verdict, number of dates and of date-currency entries."""
    return classify_payloads(fx_payloads).select("payload_id", "verdict", "dates", "entries")


def flatten_usable(classified: DataFrame) -> DataFrame:
    """One row per date-currency entry of each usable payload."""
    days = classified.filter(F.col("verdict") == "ok").select(
        "payload_id",
        "requested_at",
        "base_currency",
        F.explode(F.col("_p.rates")).alias("_day", "_day_text"),
    )
    entries = days.select(
        "payload_id",
        "requested_at",
        "base_currency",
        "_day",
        F.explode(F.from_json("_day_text", schemas.FX_DAY)).alias("target_currency", "_rate_text"),
    )
    return entries.select(
        "payload_id",
        F.col("_day").try_cast("date").alias("rate_date"),
        "base_currency",
        "target_currency",
        round_half_even(F.col("_rate_text").try_cast("double"), RATE_PLACES).alias("rate"),
        F.col("requested_at").alias("ingested_at"),
    )


def ingest_fx(fx_payloads: DataFrame) -> DataFrame:
    """Raw rate batch rows: one per date and currency of every usable payload."""
    return flatten_usable(classify_payloads(fx_payloads))


def fx_revisions(rate_batch: DataFrame) -> DataFrame:
    """Rates quoted differently by different payloads for one date and currency."""
    first, final = first_and_last(["ingested_at", "payload_id"], "rate")
    key = ["rate_date", "base_currency", "target_currency"]
    g = rate_batch.groupBy(*key).agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.count_distinct("rate").alias("distinct_rates"),
        first.alias("first_rate"),
        final.alias("final_rate"),
    )
    return g.filter(F.col("distinct_rates") >= 2).select(
        *key,
        F.col("payloads").cast("long").alias("payloads"),
        F.col("distinct_rates").cast("long").alias("distinct_rates"),
        "first_rate",
        "final_rate",
    )
