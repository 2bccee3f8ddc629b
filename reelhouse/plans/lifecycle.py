"""Subscriber lifecycle: households and entitlements to registration and subscription events.

Every event comes from the first row of a key in a change log, where "first" is the
earliest export day with explicit tie-breakers, so results never depend on input order
or partitioning.  The filter always runs before the ranking: an end event is the first
*matching* row, so the full change history is read, never a de-duplicated snapshot.

`per_tenant=True` adds brandid to every key, which equals one run per tenant; it is how
`fact_useractivity` processes all tenants in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import day_key, keys_from_day_key, parse_timestamp
from reelhouse.operators.relational import asc, first_per_key, union_all
from reelhouse.settings import DEFAULT, Settings

EVENT_COLUMNS = ["userid", "status", "eventtype", "event", "cancellationtype", "producttype", "subscriptionid", "daydate"]

SUBSCRIPTION_KEY = ["household_id", "module_id", "create_date"]

USERACTIVITY_COLUMNS = [
    "brandid", "userid", "hourdate", "status", "eventtype", "event", "cancellationtype", "producttype",
    "daydate", "monthdate", "yeardate", "paymentmethod", "subscriptionid", "origin", "countrycode", "gender",
    "birth", "city", "regioncode", "neighborhood", "zipcode", "email", "genderinferred", "operator",
]

HISTORY_COLUMNS = [
    "source", "user_id", "household_id", "module_type", "module_id", "module_name", "catalog_price",
    "catalog_currency_code", "create_date", "status", "end_date", "cancellation_reason", "cancellation_date",
    "action", "brandid", "daydate",
]


def _keys(keys: list[str], per_tenant: bool) -> list[str]:
    return (["brandid"] + keys) if per_tenant else keys


def _event(df: DataFrame, *, userid: Column, status: Column, eventtype: str, event: Column,
           cancellationtype: Column, producttype: Column, subscriptionid: Column, day: Column,
           per_tenant: bool) -> DataFrame:
    cols = [
        userid.alias("userid"), status.alias("status"), F.lit(eventtype).alias("eventtype"),
        event.alias("event"), cancellationtype.alias("cancellationtype"), producttype.alias("producttype"),
        subscriptionid.alias("subscriptionid"), day.alias("daydate"),
    ]
    return df.select(*cols, *(["brandid"] if per_tenant else []))


# -- households ----------------------------------------------------------------------------

def households_first_seen(households: DataFrame) -> DataFrame:
    """First non-deleted change row of each household: its parsed dates and tenant."""
    rows = households.where(
        F.col("household_id").isNotNull() & F.col("action").isNotNull() & (F.col("action") != F.lit("DELETED"))
    ).withColumns({"create_date": parse_timestamp("create_date"), "update_date": parse_timestamp("update_date")})
    first = first_per_key(rows, ["household_id"], [asc("daydate"), asc("update_date"), asc("create_date"), asc("brandid")])
    return first.select("household_id", "create_date", "update_date", "brandid")


def registration_events(households: DataFrame, per_tenant: bool = False) -> DataFrame:
    """Registration Start (first non-deleted row, on create_date) and End (first DELETED row, on update_date)."""
    rows = households.where(F.col("household_id").isNotNull()).withColumns(
        {"__created": parse_timestamp("create_date"), "__updated": parse_timestamp("update_date")}
    )
    key = _keys(["household_id"], per_tenant)
    starts = first_per_key(
        rows.where(F.col("action").isNotNull() & (F.col("action") != F.lit("DELETED"))),
        key, [asc("daydate"), asc("__created")],
    )
    ends = first_per_key(rows.where(F.col("action") == F.lit("DELETED")), key, [asc("daydate"), asc("__updated")])
    na = F.lit("NA")
    common = dict(userid=F.col("household_id"), status=na, event=F.lit("Registration"), cancellationtype=na,
                  producttype=na, subscriptionid=na, per_tenant=per_tenant)
    return _event(starts, eventtype="Start", day=day_key("__created"), **common).unionByName(
        _event(ends, eventtype="End", day=day_key("__updated"), **common)
    )


# -- entitlement history -------------------------------------------------------------------

def entitlement_history(entitlements: DataFrame, changes: DataFrame) -> DataFrame:
    """Both entitlement feeds as one typed change history (snapshot rows lack the change columns)."""
    snap = entitlements.withColumn("source", F.lit("snapshot"))
    chg = changes.withColumn("source", F.lit("changes"))
    both = snap.unionByName(chg, allowMissingColumns=True)
    return both.select(
        *[
            parse_timestamp(c).alias(c) if c in ("create_date", "end_date", "cancellation_date") else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )


def _keyed_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("household_id").isNotNull())


def _first_of_key(rows: DataFrame, dated_by: str, per_tenant: bool) -> DataFrame:
    order = [asc("daydate"), asc("module_type"), asc("module_name"), asc(dated_by), asc("cancellation_reason")]
    return first_per_key(rows, _keys(SUBSCRIPTION_KEY, per_tenant), order)


def entitlements_first_seen(history: DataFrame) -> DataFrame:
    """First row of each subscription key with its cancellation details."""
    first = _first_of_key(_keyed_history(history), "cancellation_date", False)
    return first.select("household_id", "module_id", "create_date", "cancellation_date", "cancellation_reason")


def entitlements_incremental(changes: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct subscription change rows with the household's registration date.

    households_first_seen has one row per household id, so the left join keeps one
    output row per distinct change row.
    """
    reg = households_first_seen(households).select(
        F.col("household_id").alias("__hh"), F.col("create_date").alias("household_create_date")
    )
    distinct_changes = changes.distinct()
    return distinct_changes.join(reg, F.col("household_id") == F.col("__hh"), "left").select(
        *distinct_changes.columns, "household_create_date"
    )


def subscription_starts(history: DataFrame, per_tenant: bool = False) -> DataFrame:
    """A Start and a StateChange event for the first row of every subscription key.

    Both events come from one pass with `explode`, so the window runs once.
    """
    first = _first_of_key(_keyed_history(history), "create_date", per_tenant)
    pair = F.explode(F.array(
        F.struct(F.lit("Start").alias("t"), F.lit("Subscription").alias("e")),
        F.struct(F.lit("StateChange").alias("t"), F.lit("PayingSubscription").alias("e")),
    ))
    exploded = first.select("*", pair.alias("__ev"))
    out = exploded.select(
        F.col("household_id").alias("userid"),
        F.lit("PayingSubscription").alias("status"),
        F.col("__ev.t").alias("eventtype"),
        F.col("__ev.e").alias("event"),
        F.lit("NA").alias("cancellationtype"),
        F.col("module_type").alias("producttype"),
        F.col("module_name").alias("subscriptionid"),
        day_key("create_date").alias("daydate"),
        *(["brandid"] if per_tenant else []),
    )
    return out


def product_type_changes(starts: DataFrame, per_tenant: bool = False) -> DataFrame:
    """First adoption of each product type by each household (from Start events)."""
    first = first_per_key(
        starts.where(F.col("eventtype") == F.lit("Start")),
        _keys(["userid", "producttype"], per_tenant),
        [asc("daydate"), asc("subscriptionid")],
    )
    return first.withColumns({"eventtype": F.lit("ProductTypeChange"), "event": F.col("producttype")}).select(
        *EVENT_COLUMNS, *(["brandid"] if per_tenant else [])
    )


def subscription_end_events(history: DataFrame, per_tenant: bool = False) -> DataFrame:
    """End events: first INACTIVE row (on end_date) and first cancelled row (on cancellation_date), distinct."""
    keyed = _keyed_history(history)
    inactive = _first_of_key(keyed.where(F.col("status") == F.lit("INACTIVE")), "end_date", per_tenant)
    cancelled = _first_of_key(
        keyed.where(F.col("cancellation_reason").isNotNull() & (F.col("cancellation_reason") != F.lit("NA"))),
        "cancellation_date", per_tenant,
    )
    common = dict(userid=F.col("household_id"), status=F.lit("PayingSubscription"), eventtype="End",
                  event=F.lit("Subscription"), producttype=F.col("module_type"),
                  subscriptionid=F.col("module_name"), per_tenant=per_tenant)
    a = _event(inactive, cancellationtype=F.lit("User"), day=day_key("end_date"), **common)
    b = _event(
        cancelled,
        cancellationtype=F.when(F.col("cancellation_reason") == F.lit("FORCE CANCEL"), F.lit("User")).otherwise(F.lit("Service")),
        day=day_key("cancellation_date"), **common,
    )
    return a.unionByName(b).distinct()


def subscription_events(history: DataFrame, per_tenant: bool = False) -> DataFrame:
    """Starts, state changes, product-type changes and ends as one bag of events."""
    starts = subscription_starts(history, per_tenant)
    return union_all([starts, product_type_changes(starts, per_tenant), subscription_end_events(history, per_tenant)])


def fact_useractivity(households: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The 24-column user-activity fact from registration and subscription events.

    With a tenant in `settings` the inputs are restricted to it; without one every tenant
    is processed at once, each keyed separately, which equals one run per tenant.
    """
    if settings.tenant is not None:
        households = households.where(F.col("brandid") == F.lit(settings.tenant))
        history = history.where(F.col("brandid") == F.lit(settings.tenant))
    events = registration_events(households, per_tenant=True).unionByName(subscription_events(history, per_tenant=True))
    keys = keys_from_day_key("daydate")
    na = F.lit("NA")
    return events.select(
        F.col("brandid"), "userid", keys["hourdate"].alias("hourdate"), "status", "eventtype", "event",
        "cancellationtype", "producttype", "daydate", keys["monthdate"].alias("monthdate"),
        keys["yeardate"].alias("yeardate"), na.alias("paymentmethod"), "subscriptionid",
        F.lit(settings.origin).alias("origin"),
        *[na.alias(c) for c in ["countrycode", "gender", "birth", "city", "regioncode", "neighborhood",
                                "zipcode", "email", "genderinferred", "operator"]],
    )
