"""Dimensions and current-state tables maintained by merging new exports.

Each table is a pure function of the set of rows it has seen, and it keeps the columns
needed to rank a row against later ones.  Merging a new export therefore unions the
existing table's rows of the keys in the new export with the new rows and ranks those again;
all other rows pass through.  The result equals a rebuild from all exports.

Stored tables are plain Parquet, partitioned by a hash of the key: a merge reads and rewrites
only the partitions of the keys it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelhouse.functions.codes import code_from_labels
from reelhouse.functions.timestamps import parse_timestamp
from reelhouse.operators.relational import desc, first_per_key
from reelhouse.settings import DEFAULT, Settings
from reelhouse.sources.sinks import overwrite_partitions, read_table

HOUSEHOLD_DIMENSION_COLUMNS = [
    "brandid", "household_id", "valid_from", "valid_to", "is_current", "is_deleted", "household_external_id",
    "suspension_profile_id", "create_date", "action",
]


#: Partitions of a stored table.  More make small merges cheaper and files smaller.
PARTS = 64


def _merge_into(table: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame], new: DataFrame,
                empty: DataFrame) -> DataFrame:
    """Store merge(rows of the partitions that `new` touches, `new`) in their place; returns the whole table.

    `empty` has the table's columns.
    """
    spark, part = new.sparkSession, F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
    stored = read_table(spark, table, StructType([*empty.schema, StructField("part", IntegerType())]))
    touched = [row["part"] for row in new.select(part.alias("part")).distinct().collect()]  # PARTS at most
    merged = merge(stored.where(F.col("part").isin(touched)).drop("part"), new)
    overwrite_partitions(merged.withColumn("part", part), table, "part")
    return read_table(spark, table, stored.schema).drop("part")


def _split_by_keys(existing: DataFrame, new: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of `existing` whose keys `new` has, and the others (NULL keys match each other)."""
    changed = new.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return existing.join(changed, same, "left_semi"), existing.join(changed, same, "left_anti")


def household_states(households: DataFrame) -> DataFrame:
    """Change rows as dimension states: non-blank id, parsed update_date, identical rows once."""
    return (
        households.distinct()
        .where(F.col("household_id").isNotNull() & (F.regexp_replace("household_id", r"\s", "") != F.lit("")))
        .select(
            "brandid", "household_id",
            parse_timestamp("update_date").alias("valid_from"),
            "household_external_id", "suspension_profile_id",
            parse_timestamp("create_date").alias("create_date"),
            "action",
            F.col("daydate").alias("source_daydate"),
        )
        .where(F.col("valid_from").isNotNull())
    )


def _derive_dimension(states: DataFrame) -> DataFrame:
    one = first_per_key(
        states, ["brandid", "household_id", "valid_from"],
        [desc("source_daydate"), desc("action"), desc("household_external_id"), desc("suspension_profile_id"),
         desc("create_date")],
    )
    w = Window.partitionBy("brandid", "household_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return one.select(
        "brandid", "household_id", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        F.coalesce(F.col("action") == F.lit("DELETED"), F.lit(False)).alias("is_deleted"),
        "household_external_id", "suspension_profile_id", "create_date", "action", "source_daydate",
    )


def household_dimension(households: DataFrame) -> DataFrame:
    """Slowly changing household dimension: one validity interval per household state.

    Keeps `source_daydate` (the export day of each state) for later merges.
    """
    return _derive_dimension(household_states(households))


HOUSEHOLD_KEY = ["brandid", "household_id"]


def _merge_states(existing: DataFrame, states: DataFrame) -> DataFrame:
    touched, others = _split_by_keys(existing, states, HOUSEHOLD_KEY)
    return others.unionByName(_derive_dimension(touched.select(*states.columns).unionByName(states)))


def merge_household_dimension(existing: DataFrame, new_exports: DataFrame) -> DataFrame:
    """Merge new household exports into an existing dimension (same result as a rebuild)."""
    return _merge_states(existing, household_states(new_exports))


def store_household_dimension(new_exports: DataFrame, table: str) -> DataFrame:
    """Merge new household exports into the dimension stored at `table`, and return it.

    Merges into one table must follow one another; merging an export twice changes nothing.
    """
    states = household_states(new_exports)
    return _merge_into(table, HOUSEHOLD_KEY, _merge_states, states, _derive_dimension(states))


STATE_KEY = ["household_id", "module_id", "create_date"]
STATE_COLUMNS = [
    "household_id", "module_id", "create_date", "status", "end_date", "cancellation_reason", "cancellation_date",
    "module_name", "brandid", "first_seen", "last_seen",
]


def _state_candidates(history: DataFrame) -> DataFrame:
    return history.where(F.col("household_id").isNotNull()).select(
        *STATE_KEY, "status", "end_date", "cancellation_reason", "cancellation_date", "module_name", "brandid",
        F.col("daydate").alias("first_seen"), F.col("daydate").alias("last_seen"),
    )


def _rank_states(candidates: DataFrame) -> DataFrame:
    seen = candidates.groupBy(*STATE_KEY).agg(F.min("first_seen").alias("__first"), F.max("last_seen").alias("__last"))
    best = first_per_key(candidates, STATE_KEY, [
        desc("last_seen"),
        F.coalesce(F.col("status") == F.lit("INACTIVE"), F.lit(False)).desc(),
        F.col("cancellation_reason").isNotNull().desc(),
        desc("module_name"),
        desc("status"), desc("end_date"), desc("cancellation_reason"), desc("cancellation_date"), desc("brandid"),
    ])
    cond = [best[k].eqNullSafe(seen[k]) for k in STATE_KEY]
    return best.join(seen, cond).select(
        *[best[k] for k in STATE_KEY], "status", "end_date", "cancellation_reason", "cancellation_date",
        "module_name", "brandid", F.col("__first").alias("first_seen"), F.col("__last").alias("last_seen"),
    )


def subscription_state(history: DataFrame) -> DataFrame:
    """Current state of every subscription key from its latest export (with first and last export days)."""
    return _rank_states(_state_candidates(history))


def _merge_candidates(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    touched, others = _split_by_keys(existing.select(*STATE_COLUMNS), candidates, STATE_KEY)
    return others.unionByName(_rank_states(touched.unionByName(candidates)))


def upsert_subscription_state(existing: DataFrame, new_history: DataFrame) -> DataFrame:
    """Merge new entitlement rows into an existing state table by key (same result as one build)."""
    return _merge_candidates(existing, _state_candidates(new_history))


def store_subscription_state(new_history: DataFrame, table: str) -> DataFrame:
    """Merge new entitlement rows into the state table stored at `table`, and return it.

    Merges into one table must follow one another; merging an export twice changes nothing.
    """
    candidates = _state_candidates(new_history)
    return _merge_into(table, STATE_KEY, _merge_candidates, candidates, _rank_states(candidates))


def device_latest_state(devices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest known state of each device, with its viewing codes."""
    rows = devices.where(F.col("device_id").isNotNull()).withColumn("__upd", parse_timestamp("update_date"))
    latest = first_per_key(rows, ["device_id"], [desc("daydate"), desc("__upd"), desc("action"),
                                                 desc("household_id"), desc("device_udid"),
                                                 desc("device_family_name"), desc("device_brand_name")])
    return latest.select(
        "device_id", "household_id", "device_udid", "device_family_name", "device_brand_name", "action",
        F.coalesce(F.col("action") == F.lit("DELETED"), F.lit(False)).alias("is_deleted"),
        code_from_labels("device_family_name", settings.device_type_codes).alias("devicetype"),
        code_from_labels("device_brand_name", settings.device_brand_codes).alias("device"),
        "daydate",
    )
