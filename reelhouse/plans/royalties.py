"""Which part of the subscription income each content provider earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import as_double
from reelhouse.functions.timestamps import epoch_micros, month_key, parse_timestamp


def provider_revenue_share(transactions: DataFrame, sessions: DataFrame, latest_catalogue: DataFrame) -> DataFrame:
    """Each household's subscription payments of a month, divided among the providers it watched then.

    `sessions` are valid sessions.  Shares follow the time watched.  Titles without a known
    provider, and payments of households that watched nothing that month, count under a NULL
    provider, so the amounts of a tenant, month and currency always add up to the payments.
    Viewing and payments are summed per household and month before they meet.
    """
    known = (F.col("household_id") != "NA") & (F.col("module_type") == "SUBSCRIPTION") & (F.col("billing_state") == "SUCCESS")
    payments = transactions.where(known).distinct().select(
        "brandid", "household_id", month_key(parse_timestamp("create_date")).alias("monthdate"),
        F.col("transaction_currency_code").alias("currency"), as_double("paid").alias("paid"),
    ).where("monthdate is not null and paid > 0").groupBy("brandid", "household_id", "monthdate", "currency").agg(F.sum("paid").alias("paid"))

    watched = sessions.where("business_model_type = 'SUBSCRIPTION' and et > st").groupBy(
        "brandid", "household_id", month_key("st").alias("monthdate"), "media_id",
    ).agg(F.sum(epoch_micros("et") - epoch_micros("st")).alias("time"))
    providers = latest_catalogue.select(F.col("contentid").alias("media_id"), "network")
    by_provider = watched.join(providers, "media_id", "left").groupBy("brandid", "household_id", "monthdate", "network").agg(F.sum("time").alias("time"))
    month = Window.partitionBy("brandid", "household_id", "monthdate")
    shares = by_provider.select(
        F.col("brandid").alias("b"), F.col("household_id").alias("h"), F.col("monthdate").alias("m"), "network",
        (F.col("time") / F.sum("time").over(month)).alias("share"))
    same = F.col("brandid").eqNullSafe(F.col("b")) & (F.col("household_id") == F.col("h")) & (F.col("monthdate") == F.col("m"))
    return payments.join(shares, same, "left").groupBy("brandid", "monthdate", "network", "currency").agg(
        F.sum(F.col("paid") * F.coalesce("share", F.lit(1.0))).alias("amount"))
