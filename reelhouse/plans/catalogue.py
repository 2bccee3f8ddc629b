"""Catalogue layers: nested asset exports to the enriched layer and the catalogue fact.

The first vendor exports nested asset documents; one asset may be exported on
several days with changed titles.  `fact_catalogue` maps every export row;
`latest_catalogue` keeps each asset's latest export so that a join on content
id never multiplies sessions.  The second vendor's documents are mapped into
the same shape by `series_catalogue`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.nested import first_element, meta_value
from reelhouse.functions.numbers import seconds_to_ms
from reelhouse.functions.timestamps import day_key, parse_day_first
from reelhouse.operators.relational import asc, first_per_key
from reelhouse.settings import DEFAULT, Settings

FACT_CATALOGUE_COLUMNS = [
    "contentid", "epg_identifier", "contenttype", "title", "contentduration", "network", "genres",
    "brandid", "daydate", "consumptiontype", "serietitle", "season", "episode", "fulltitle",
    "countrycode", "regioncode",
]


def enriched_catalogue(assets: DataFrame) -> DataFrame:
    """Eight fields pulled from each nested asset export (one row per input row)."""
    meta = F.col("structure.metas.meta")
    return assets.select(
        F.col("_media_id").alias("media_id"),
        F.col("basic.dates.catalog_start").alias("catalog_start"),
        F.col("basic.epg_identifier").alias("epg_identifier"),
        F.col("basic.media_type").alias("media_type"),
        F.col("basic.name.value._VALUE").alias("name"),
        first_element(F.col("files.file"))["_assetDuration"].alias("asset_duration"),
        F.transform(meta, lambda m: m["_name"]).alias("meta_names"),
        F.transform(meta, lambda m: F.transform(m["container"], lambda v: v["value"]["_VALUE"])).alias("meta_values"),
        "brandid",
        "daydate",
    )


def _fact_columns(settings: Settings) -> list[Column]:
    meta = F.col("structure.metas.meta")
    title = F.col("basic.name.value._VALUE")
    return [
        F.col("_media_id").alias("contentid"),
        F.col("basic.epg_identifier").alias("epg_identifier"),
        F.col("basic.media_type").alias("contenttype"),
        title.alias("title"),
        seconds_to_ms(first_element(F.col("files.file"))["_assetDuration"]).alias("contentduration"),
        meta_value(meta, "Provider").alias("network"),
        meta_value(meta, "Genre").alias("genres"),
        F.col("brandid"),
        day_key(parse_day_first(F.col("basic.dates.catalog_start"))).alias("daydate"),
        F.lit("VOD").alias("consumptiontype"),
        F.lit("NA").alias("serietitle"),
        F.lit("NA").alias("season"),
        F.lit("NA").alias("episode"),
        title.alias("fulltitle"),
        F.lit(settings.country).alias("countrycode"),
        F.lit("NA").alias("regioncode"),
    ]


def fact_catalogue(assets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The 16-column catalogue fact, one row per asset export row (no de-duplication).

    daydate is the day the asset became available (catalog_start), not the export day.
    """
    return assets.select(*_fact_columns(settings))


def latest_catalogue(assets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """fact_catalogue restricted to each asset's latest export: one row per content id."""
    mapped = assets.where(F.col("_media_id").isNotNull()).select(
        F.col("daydate").alias("__export_day"), *_fact_columns(settings)
    )
    order = [F.col("__export_day").desc()] + [asc(c) for c in FACT_CATALOGUE_COLUMNS]
    return first_per_key(mapped, ["contentid"], order).drop("__export_day")


def catalogue_change_log(assets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What changed in each asset between consecutive exports (one row per export after the first)."""
    # Rows of one asset on one export day are copies, so one per (asset, day) remains.
    mapped = assets.select(
        F.col("daydate").alias("export_day"), *_fact_columns(settings)
    ).withColumnRenamed("daydate", "catalog_day").dropDuplicates(["contentid", "export_day"])
    w = Window.partitionBy("contentid").orderBy("export_day")
    tracked = {
        "title_changed": "title",
        "contenttype_changed": "contenttype",
        "duration_changed": "contentduration",
        "genres_changed": "genres",
        "network_changed": "network",
        "catalog_day_changed": "catalog_day",
    }
    prev = {c: F.lag(c).over(w) for c in set(tracked.values())}
    out = mapped.select(
        "contentid",
        F.col("export_day").alias("daydate"),
        F.lag("export_day").over(w).alias("previous_daydate"),
        *[(~F.col(c).eqNullSafe(prev[c])).alias(flag) for flag, c in tracked.items()],
    )
    return out.where(F.col("previous_daydate").isNotNull())


def series_catalogue(documents: DataFrame) -> DataFrame:
    """Second vendor's documents in the catalogue fact's shape, with show, season and episode.

    One row per distinct document per export day.
    """
    co = F.col("contentObject")
    meta = co["metadata"]
    is_episode = meta["objectType"] == F.lit("tvShowEpisode")
    episode_struct = co["tvShowEpisode"]
    serie = F.when(is_episode, F.col("embeddedObjects.tvShow.metadata.title"))
    season = F.when(is_episode, F.col("embeddedObjects.tvShowSeason.tvShowSeason.seasonNumber").cast("string"))
    episode = F.when(is_episode, episode_struct["episodeNumber"].cast("string"))
    details = F.when(is_episode, episode_struct["videoDetails"]).otherwise(co["video"]["videoDetails"])
    title = meta["title"]
    fulltitle = F.when(
        is_episode & serie.isNotNull() & season.isNotNull() & episode.isNotNull(),
        F.format_string("%s S-%s E-%s %s", serie, season, episode, title),
    ).otherwise(title)
    return documents.distinct().select(
        F.get(meta["ids"], 0).alias("contentid"),
        title.alias("title"),
        F.when(is_episode, F.lit("episode")).otherwise(meta["subtype"]).alias("contenttype"),
        F.coalesce(serie, F.lit("NA")).alias("serietitle"),
        F.coalesce(season, F.lit("NA")).alias("season"),
        F.coalesce(episode, F.lit("NA")).alias("episode"),
        fulltitle.alias("fulltitle"),
        F.coalesce(
            (details["duration"].try_cast("double") * F.lit(1000)).try_cast("bigint"), F.lit(0).cast("bigint")
        ).alias("contentduration"),
        F.get(details["genres"], 0).alias("genres"),
        "brandid",
        "daydate",
    )
