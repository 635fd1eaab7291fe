"""Reference SQL (DuckDB dialect) for listener engagement, recommendations and catalogue checks.

Like :mod:`tunestack.plans.reference_sql`, each statement restates a query
straight from the landed tables, and the tests compare the two.
"""

from __future__ import annotations

from tunestack.plans.erasure import SHARED_ACCOUNT
from tunestack.plans.reference_sql import statement
from tunestack.schemas import DIM_ALBUM, DIM_ARTIST, DIM_TRACK, FEATURE_NAMES

_KNOWN = "FROM plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL"

LISTENER_YEAR_REVIEW = statement(f"""
WITH p AS (SELECT *, year(played_at)::INTEGER AS year, min(year(played_at)) OVER (PARTITION BY listener_id, track_id) AS first_year {_KNOWN}),
j AS (SELECT p.*, t.artist_id, t.duration_ms, g.genres FROM p LEFT JOIN dim_track t USING (track_id)
      LEFT JOIN dim_artist g ON g.artist_id = t.artist_id),
totals AS (SELECT listener_id, year, count(*)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS tracks,
      count(DISTINCT CASE WHEN first_year = year THEN track_id END)::BIGINT AS new_tracks,
      count(DISTINCT artist_id)::BIGINT AS artists, coalesce(sum(duration_ms), 0)::BIGINT AS listened_ms FROM j GROUP BY ALL),
top_track AS (SELECT listener_id, year, track_id FROM j GROUP BY listener_id, year, track_id
      QUALIFY row_number() OVER (PARTITION BY listener_id, year ORDER BY count(*) DESC, track_id) = 1),
top_artist AS (SELECT listener_id, year, artist_id FROM j WHERE artist_id IS NOT NULL GROUP BY listener_id, year, artist_id
      QUALIFY row_number() OVER (PARTITION BY listener_id, year ORDER BY count(*) DESC, artist_id) = 1),
heard AS (SELECT listener_id, year, unnest(list_distinct(genres)) AS genre FROM j),
top_genre AS (SELECT listener_id, year, genre FROM heard WHERE genre IS NOT NULL GROUP BY listener_id, year, genre
      QUALIFY row_number() OVER (PARTITION BY listener_id, year ORDER BY count(*) DESC, genre) = 1),
days AS (SELECT DISTINCT listener_id, year, played_at::DATE AS day FROM j),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY listener_id, year ORDER BY day)::INTEGER AS run FROM days),
streaks AS (SELECT listener_id, year, count(*) AS n FROM runs GROUP BY listener_id, year, run)
SELECT listener_id, year, plays, tracks, new_tracks, artists, listened_ms, top_track.track_id AS top_track_id,
  top_artist.artist_id AS top_artist_id, top_genre.genre AS top_genre,
  (SELECT max(n) FROM streaks s WHERE s.listener_id = totals.listener_id AND s.year = totals.year)::INTEGER AS longest_streak
FROM totals JOIN top_track USING (listener_id, year) LEFT JOIN top_artist USING (listener_id, year)
LEFT JOIN top_genre USING (listener_id, year)
""", ["plays", "dim_track", "dim_artist"])

LISTENER_RETENTION = statement("""
WITH months AS (SELECT DISTINCT listener_id, date_trunc('month', played_at)::DATE AS month FROM plays WHERE played_at IS NOT NULL),
firsts AS (SELECT listener_id, min(month) AS cohort_month FROM months GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size, count(*) AS active,
  count(*)::DOUBLE / cohort_size AS share FROM months JOIN firsts USING (listener_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
""", ["plays"])

SKIPPED_TRACKS = statement("""
SELECT listener_id, track_id, played_at, date_diff('second', played_at, (SELECT min(n.played_at) FROM plays n
  WHERE n.listener_id = p.listener_id AND n.played_at > p.played_at))::INTEGER AS seconds_to_next
FROM plays p WHERE track_id IS NOT NULL AND played_at IS NOT NULL AND seconds_to_next <= 30
""", ["plays"])

PLAYS_WITH_CHART_RANK = statement("""
WITH moments AS (SELECT listener_id, track_id, played_at, TIMESTAMP '1970-01-01' + to_seconds(min(played_sec)) AS played_utc
  FROM play_elements WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL)
SELECT p.listener_id, p.track_id, p.played_at,
  min(h.rank) FILTER (h.time_range = 'short_term') AS short_rank,
  min(h.rank) FILTER (h.time_range = 'medium_term') AS medium_rank,
  min(h.rank) FILTER (h.time_range = 'long_term') AS long_rank
FROM moments p LEFT JOIN hist_version h ON h.listener_id = p.listener_id AND h.track_id = p.track_id
  AND h.valid_from <= p.played_utc AND p.played_utc < h.valid_to GROUP BY ALL
""", ["play_elements", "hist_version"])

WEEKLY_TOP_50 = statement(f"""
WITH chart AS (SELECT date_trunc('week', played_at)::DATE AS week_start, track_id, count(*) AS plays,
  count(DISTINCT listener_id) AS listeners,
  row_number() OVER (PARTITION BY date_trunc('week', played_at)::DATE ORDER BY count(*) DESC, track_id)::INTEGER AS position
  {_KNOWN} GROUP BY date_trunc('week', played_at)::DATE, track_id QUALIFY position <= 50)
SELECT c.week_start, c.position, c.track_id, c.plays, c.listeners,
  max(b.position) FILTER (b.week_start = c.week_start - 7) AS previous_position,
  min(b.position) AS peak_position, count(*)::INTEGER AS weeks_on_chart
FROM chart c JOIN chart b ON b.track_id = c.track_id AND b.week_start <= c.week_start GROUP BY ALL
""", ["plays"])

RECOMMEND_TRACKS = statement("""
WITH sets AS (SELECT DISTINCT listener_id, track_id FROM hist_drop WHERE is_current AND time_range = 'long_term'),
sizes AS (SELECT listener_id, count(*) AS n FROM sets GROUP BY ALL),
shared AS (SELECT a.listener_id AS l, b.listener_id AS o, count(*) AS n FROM sets a JOIN sets b
  ON a.track_id = b.track_id AND a.listener_id <> b.listener_id GROUP BY ALL),
neighbours AS (SELECT l, o, s.n / (x.n + y.n - s.n) AS jaccard FROM shared s JOIN sizes x ON x.listener_id = l
  JOIN sizes y ON y.listener_id = o QUALIFY row_number() OVER (PARTITION BY l ORDER BY jaccard DESC, o) <= 10),
offers AS (SELECT l AS listener_id, track_id, round(sum(jaccard), 9) AS score, count(*)::INTEGER AS neighbours
  FROM neighbours JOIN sets ON sets.listener_id = o GROUP BY ALL),
popularity AS (SELECT track_id, count(*) AS n FROM sets GROUP BY ALL)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY score DESC, n DESC, track_id)::INTEGER AS position,
  track_id, score, neighbours FROM offers o JOIN popularity USING (track_id)
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.listener_id = o.listener_id AND s.track_id = o.track_id)
  AND NOT EXISTS (SELECT 1 FROM plays p WHERE p.listener_id = o.listener_id AND p.track_id = o.track_id)
QUALIFY position <= 50
""", ["hist_drop", "plays"])

CHART_STABILITY_BY_RANGE = statement("""
WITH newest AS (SELECT listener_id, time_range, max(snapshot_at) AS newest_at FROM accepted GROUP BY ALL)
SELECT time_range, count(*) AS stays, count(*) FILTER (is_current) AS open_stays,
  sum(epoch(CASE WHEN is_current THEN newest_at ELSE valid_to END - valid_from) / 86400) / count(*) AS mean_days
FROM hist_version JOIN newest USING (listener_id, time_range) GROUP BY time_range
""", ["hist_version", "accepted"])

ALBUM_ARTIST_AGREEMENT = statement("""
WITH answers AS (SELECT DISTINCT response_id, fetched_at, json_extract(payload, '$.albums[*]') AS albums FROM album_lookups
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.albums') = 'ARRAY' END),
versions AS (SELECT response_id, fetched_at, i, json_extract_string(albums[i], '$.id') AS album_id,
  json_extract_string(albums[i], '$.artists[0].id') AS album_artist_id
  FROM (SELECT *, unnest(generate_series(1, len(albums))) AS i FROM answers)),
albums AS (SELECT * FROM versions WHERE album_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at, response_id, i) = 1)
SELECT a.album_id, album_artist_id, count(t.track_id) AS tracks, count(*) FILTER (t.artist_id = album_artist_id) AS same_artist,
  count(*) FILTER (t.artist_id <> album_artist_id) AS other_artist
FROM albums a LEFT JOIN dim_track t ON t.album_id = a.album_id GROUP BY ALL
""", ["dim_track"])


def _stale_columns(table: str, key: str, flat: str, columns: list[str], known: str = "true") -> str:
    """Rows of ``table`` whose columns differ from the latest version in ``flat``."""
    latest = (f"(SELECT * FROM {flat} QUALIFY row_number() OVER "
              f"(PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1)")
    return " UNION ALL ".join(
        f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, "
        f"count(*) FILTER ({known} AND d.{c} IS DISTINCT FROM {'v.artist_ids[1]' if c == 'artist_id' else f'v.{c}'}) AS stale "
        f"FROM {table} d LEFT JOIN {latest} v ON v.{key} = d.{key}" for c in columns)


STALE_DIMENSION_VALUES = statement(" UNION ALL ".join([
    _stale_columns("dim_track", "track_id", "tracks_flat", [c for c in DIM_TRACK.fieldNames()[1:] if c not in FEATURE_NAMES]),
    _stale_columns("dim_track", "track_id", "features_flat", FEATURE_NAMES, "v.track_id IS NOT NULL"),
    _stale_columns("dim_artist", "artist_id", "artists_flat", DIM_ARTIST.fieldNames()[1:]),
    _stale_columns("dim_album", "album_id", "albums_flat", DIM_ALBUM.fieldNames()[1:]),
]), ["dim_track", "dim_artist", "dim_album", "tracks_flat", "features_flat", "artists_flat", "albums_flat"])

ERASE_LISTENER = statement(" UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) FILTER (listener_id = {SHARED_ACCOUNT}) AS removed, "
    f"count(*) FILTER (listener_id <> {SHARED_ACCOUNT}) AS kept FROM {source}"
    for name, source in {"chart_pages": "chart_pages", "play_polls": "play_polls", "fact_top_50": "hist_drop",
                         "fact_top_50_stage": "latest", "fact_recently_played": "plays"}.items()
), ["hist_drop", "latest", "plays"])

ENGAGEMENT_SQL = {
    "listener_year_review": LISTENER_YEAR_REVIEW,
    "listener_retention": LISTENER_RETENTION,
    "skipped_tracks": SKIPPED_TRACKS,
    "plays_with_chart_rank": PLAYS_WITH_CHART_RANK,
    "weekly_top_50": WEEKLY_TOP_50,
    "recommend_tracks": RECOMMEND_TRACKS,
    "chart_stability_by_range": CHART_STABILITY_BY_RANGE,
    "album_artist_agreement": ALBUM_ARTIST_AGREEMENT,
    "stale_dimension_values": STALE_DIMENSION_VALUES,
    "erase_listener": ERASE_LISTENER,
}
