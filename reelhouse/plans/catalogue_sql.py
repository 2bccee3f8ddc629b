"""DuckDB statements stating what the catalogue jobs return."""

from reelhouse.plans.duckdb_text import day_first, day_key, meta

_FACT_SELECT = f"""
  _media_id AS contentid, basic.epg_identifier AS epg_identifier, basic.media_type AS contenttype,
  basic.name.value._VALUE AS title,
  coalesce(CAST(files.file[1]._assetDuration AS BIGINT) * 1000, 0) AS contentduration,
  {meta('Provider')} AS network, {meta('Genre')} AS genres, brandid,
  {day_key(day_first('basic.dates.catalog_start'))} AS daydate,
  'VOD' AS consumptiontype, 'NA' AS serietitle, 'NA' AS season, 'NA' AS episode,
  basic.name.value._VALUE AS fulltitle, 'LK' AS countrycode, 'NA' AS regioncode
"""

FACT_CATALOGUE_SQL = f"SELECT {_FACT_SELECT} FROM catalogue_assets"

LATEST_CATALOGUE_SQL = f"""
SELECT contentid, epg_identifier, contenttype, title, contentduration, network, genres, brandid, daydate,
       consumptiontype, serietitle, season, episode, fulltitle, countrycode, regioncode
FROM (
  SELECT *, row_number() OVER (PARTITION BY contentid ORDER BY export_day DESC,
      contentid, epg_identifier NULLS FIRST, contenttype NULLS FIRST, title NULLS FIRST,
      contentduration NULLS FIRST, network NULLS FIRST, genres NULLS FIRST, brandid NULLS FIRST,
      daydate NULLS FIRST) AS rn
  FROM (SELECT daydate AS export_day, {_FACT_SELECT} FROM catalogue_assets WHERE _media_id IS NOT NULL)
) WHERE rn = 1
"""

ENRICHED_CATALOGUE_SQL = """
SELECT _media_id AS media_id, basic.dates.catalog_start AS catalog_start, basic.epg_identifier AS epg_identifier,
       basic.media_type AS media_type, basic.name.value._VALUE AS name,
       files.file[1]._assetDuration AS asset_duration,
       list_transform(structure.metas.meta, lambda m: m._name) AS meta_names,
       list_transform(structure.metas.meta, lambda m: list_transform(m.container, lambda v: v.value._VALUE)) AS meta_values,
       brandid, daydate
FROM catalogue_assets
"""

CATALOGUE_CHANGE_LOG_SQL = f"""
WITH m AS (
  SELECT DISTINCT ON (contentid, export_day) * FROM (
    SELECT daydate AS export_day, {_FACT_SELECT} FROM catalogue_assets)
), l AS (
  SELECT contentid, export_day AS daydate,
    lag(export_day) OVER w AS previous_daydate,
    title IS DISTINCT FROM lag(title) OVER w AS title_changed,
    contenttype IS DISTINCT FROM lag(contenttype) OVER w AS contenttype_changed,
    contentduration IS DISTINCT FROM lag(contentduration) OVER w AS duration_changed,
    genres IS DISTINCT FROM lag(genres) OVER w AS genres_changed,
    network IS DISTINCT FROM lag(network) OVER w AS network_changed,
    daydate IS DISTINCT FROM lag(daydate) OVER w AS catalog_day_changed
  FROM m WINDOW w AS (PARTITION BY contentid ORDER BY export_day)
)
SELECT * FROM l WHERE previous_daydate IS NOT NULL
"""

SERIES_CATALOGUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM vendor_documents),
x AS (
  SELECT contentObject.metadata.ids[1] AS contentid, contentObject.metadata.title AS title,
    contentObject.metadata.objectType = 'tvShowEpisode' AS ep,
    contentObject.metadata.subtype AS subtype,
    embeddedObjects.tvShow.metadata.title AS st,
    CAST(embeddedObjects.tvShowSeason.tvShowSeason.seasonNumber AS VARCHAR) AS sn,
    CAST(contentObject.tvShowEpisode.episodeNumber AS VARCHAR) AS en,
    CASE WHEN contentObject.metadata.objectType = 'tvShowEpisode' THEN contentObject.tvShowEpisode.videoDetails
         ELSE contentObject.video.videoDetails END AS vd,
    brandid, daydate
  FROM d
)
SELECT contentid, title,
  CASE WHEN ep THEN 'episode' ELSE subtype END AS contenttype,
  coalesce(CASE WHEN ep THEN st END, 'NA') AS serietitle,
  coalesce(CASE WHEN ep THEN sn END, 'NA') AS season,
  coalesce(CASE WHEN ep THEN en END, 'NA') AS episode,
  CASE WHEN ep AND st IS NOT NULL AND sn IS NOT NULL AND en IS NOT NULL
       THEN st || ' S-' || sn || ' E-' || en || ' ' || title ELSE title END AS fulltitle,
  coalesce(CAST(TRY_CAST(vd.duration AS DOUBLE) * 1000 AS BIGINT), 0) AS contentduration,
  vd.genres[1] AS genres, brandid, daydate
FROM x
"""
