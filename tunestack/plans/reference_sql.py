"""Reference SQL (DuckDB dialect) for the warehouse queries.

Each statement restates what a query returns, straight from the landed
tables registered as views under their own names, with DuckDB's JSON reader
and no shared code with the Spark plans.  The tests run both and compare.
Statements are assembled from named common table expressions, each listing
the ones it reads.
"""

from __future__ import annotations

# Instant text must name its offset; DuckDB would read a bare one in its own zone.
_INSTANT = r"regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)$')"


def _instant_seconds(text: str) -> str:
    cond = _INSTANT.format(t=text)
    return f"CASE WHEN {cond} THEN floor(epoch(TRY_CAST({text} AS TIMESTAMPTZ)))::BIGINT END"


def _release_date(t: str) -> str:
    return (
        f"CASE WHEN {t} = '0000' OR left({t}, 4) = '0000' THEN NULL "
        f"WHEN regexp_full_match({t}, '\\d{{4}}') THEN try_strptime({t} || '-01-01', '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}') THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"
    )


def _ok(table: str, path: str) -> str:
    if path == "$":
        test = "json_type(payload) = 'ARRAY'"
    else:
        test = f"json_type(payload, '{path}') = 'ARRAY'"
    return (
        f"SELECT DISTINCT * FROM {table} WHERE payload IS NOT NULL "
        f"AND CASE WHEN json_valid(payload) THEN {test} ELSE false END"
    )


_TRACK_JSON = (
    '{"tracks":[{"id":"VARCHAR","name":"VARCHAR","duration_ms":"INTEGER","explicit":"BOOLEAN",'
    '"popularity":"INTEGER","album":{"id":"VARCHAR"},"artists":[{"id":"VARCHAR"}]}]}'
)
_FEATURES = [
    ("danceability", "DOUBLE"), ("energy", "DOUBLE"), ("key", "INTEGER"), ("loudness", "DOUBLE"),
    ("mode", "INTEGER"), ("speechiness", "DOUBLE"), ("acousticness", "DOUBLE"),
    ("instrumentalness", "DOUBLE"), ("liveness", "DOUBLE"), ("valence", "DOUBLE"),
    ("tempo", "DOUBLE"), ("time_signature", "INTEGER"),
]
_FEATURE_JSON = "[{" + ",".join(['"id":"VARCHAR"'] + [f'"{n}":"{t}"' for n, t in _FEATURES]) + "}]"
_FEATURE_COLS = ", ".join(n for n, _ in _FEATURES)
_ARTIST_JSON = '{"artists":[{"id":"VARCHAR","name":"VARCHAR","genres":["VARCHAR"],"popularity":"INTEGER"}]}'
_ALBUM_JSON = (
    '{"albums":[{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER","release_date":"VARCHAR",'
    '"total_tracks":"INTEGER","tracks":{"items":[{"id":"VARCHAR"}]}}]}'
)
_OPEN = "TIMESTAMP '2099-12-31 00:00:00'"

# name -> (body, names of the expressions it reads)
CTES: dict[str, tuple[str, list[str]]] = {
    "pages_ok": (_ok("chart_pages", "$.items"), []),
    "page_pick": (
        "SELECT *, from_json(payload, '{\"items\":[{\"id\":\"VARCHAR\"}]}').items AS items FROM pages_ok "
        "QUALIFY row_number() OVER (PARTITION BY listener_id, time_range, fetched_at, page_offset "
        "ORDER BY response_id) = 1",
        ["pages_ok"],
    ),
    "chart_rows": (
        "SELECT listener_id, time_range, fetched_at AS snapshot_at, (page_offset + i)::INTEGER AS rank, "
        "items[i].id AS track_id FROM (SELECT *, unnest(generate_series(1, len(items))) AS i FROM page_pick)",
        ["page_pick"],
    ),
    "accepted": (
        "SELECT * FROM chart_rows QUALIFY NOT bool_or(track_id IS NULL) "
        "OVER (PARTITION BY listener_id, time_range, snapshot_at)",
        ["chart_rows"],
    ),
    "kept": (
        "SELECT * FROM (SELECT *, lag(track_id) OVER (PARTITION BY listener_id, time_range, rank "
        "ORDER BY snapshot_at) AS prev FROM accepted) WHERE prev IS NULL OR prev <> track_id",
        ["accepted"],
    ),
    "hist_version": (
        "SELECT listener_id, track_id, rank, time_range, nxt IS NULL AS is_current, snapshot_at AS valid_from, "
        f"coalesce(nxt, {_OPEN}) AS valid_to FROM (SELECT *, lead(snapshot_at) OVER "
        "(PARTITION BY listener_id, time_range, rank ORDER BY snapshot_at) AS nxt FROM kept)",
        ["kept"],
    ),
    "hist_drop": (
        "SELECT * FROM hist_version QUALIFY valid_from = min(valid_from) OVER "
        "(PARTITION BY listener_id, time_range, rank, track_id)",
        ["hist_version"],
    ),
    "latest": (
        "SELECT * FROM accepted QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY listener_id, time_range)",
        ["accepted"],
    ),
    "polls_ok": (_ok("play_polls", "$.items"), []),
    "play_el": (
        "SELECT response_id, listener_id, fetched_at, i::INTEGER AS position, items[i].track.id AS track_id, "
        f"{_instant_seconds('items[i].played_at')} AS played_sec FROM (SELECT *, unnest(generate_series(1, len(items))) AS i "
        "FROM (SELECT *, from_json(payload, '{\"items\":[{\"track\":{\"id\":\"VARCHAR\"},\"played_at\":\"VARCHAR\"}]}')"
        ".items AS items FROM polls_ok))",
        ["polls_ok"],
    ),
    "play_elements": (
        "SELECT *, timezone('America/Chicago', to_timestamp(played_sec)) AS played_at FROM play_el",
        ["play_el"],
    ),
    "plays": (
        "SELECT DISTINCT listener_id, track_id, played_at FROM play_elements "
        "WHERE track_id IS NOT NULL AND played_at IS NOT NULL "
        "UNION ALL SELECT listener_id, track_id, played_at FROM play_elements "
        "WHERE track_id IS NULL OR played_at IS NULL",
        ["play_elements"],
    ),
    "tracks_flat": (
        "SELECT response_id, i::INTEGER AS position, fetched_at, t[i].id AS track_id, "
        "coalesce(list_transform(t[i].artists, lambda x: x.id), []::VARCHAR[]) AS artist_ids, "
        "t[i].name AS name, t[i].duration_ms AS duration_ms, t[i].explicit AS explicit, "
        "t[i].popularity AS popularity, t[i].album.id AS album_id "
        "FROM (SELECT *, unnest(generate_series(1, len(t))) AS i FROM "
        f"(SELECT *, from_json(payload, '{_TRACK_JSON}').tracks AS t FROM ({_ok('track_lookups', '$.tracks')}))) "
        "WHERE t[i] IS NOT NULL",
        [],
    ),
    "features_flat": (
        "SELECT response_id, i::INTEGER AS position, fetched_at, f[i].id AS track_id, "
        + ", ".join(f"f[i].{n} AS {n}" for n, _ in _FEATURES)
        + " FROM (SELECT *, unnest(generate_series(1, len(f))) AS i FROM "
        f"(SELECT *, from_json(payload, '{_FEATURE_JSON}') AS f FROM ({_ok('feature_lookups', '$')}))) "
        "WHERE f[i] IS NOT NULL",
        [],
    ),
    "artists_flat": (
        "SELECT response_id, i::INTEGER AS position, fetched_at, a[i].id AS artist_id, a[i].name AS name, "
        "coalesce(a[i].genres, []::VARCHAR[]) AS genres, a[i].popularity AS popularity "
        "FROM (SELECT *, unnest(generate_series(1, len(a))) AS i FROM "
        f"(SELECT *, from_json(payload, '{_ARTIST_JSON}').artists AS a FROM ({_ok('artist_lookups', '$.artists')}))) "
        "WHERE a[i] IS NOT NULL",
        [],
    ),
    "albums_flat": (
        "SELECT response_id, i::INTEGER AS position, fetched_at, a[i].id AS album_id, a[i].name AS name, "
        f"a[i].popularity AS popularity, {_release_date('a[i].release_date')} AS release_date, "
        "a[i].total_tracks AS total_tracks, "
        "coalesce(list_transform(a[i].tracks.items, lambda x: x.id), []::VARCHAR[]) AS track_ids "
        "FROM (SELECT *, unnest(generate_series(1, len(a))) AS i FROM "
        f"(SELECT *, from_json(payload, '{_ALBUM_JSON}').albums AS a FROM ({_ok('album_lookups', '$.albums')}))) "
        "WHERE a[i] IS NOT NULL",
        [],
    ),
    "dim_track": (
        "SELECT t.track_id, t.artist_ids[1] AS artist_id, t.artist_ids, t.name, t.duration_ms, t.explicit, "
        "t.popularity, t.album_id, " + ", ".join(f"f.{n}" for n, _ in _FEATURES) + " FROM "
        "(SELECT * FROM tracks_flat WHERE track_id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY track_id ORDER BY fetched_at, response_id, position) = 1) t LEFT JOIN "
        "(SELECT * FROM features_flat WHERE track_id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY track_id ORDER BY fetched_at, response_id, position) = 1) f USING (track_id)",
        ["tracks_flat", "features_flat"],
    ),
    "dim_artist": (
        "SELECT artist_id, name, genres, popularity FROM artists_flat WHERE artist_id IN "
        "(SELECT artist_id FROM dim_track WHERE artist_id IS NOT NULL) "
        "QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at, response_id, position) = 1",
        ["artists_flat", "dim_track"],
    ),
    "dim_album": (
        "SELECT album_id, name, popularity, release_date, total_tracks, track_ids FROM albums_flat "
        "WHERE album_id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY album_id ORDER BY fetched_at, response_id, position) = 1",
        ["albums_flat"],
    ),
    "report": (
        "SELECT h.listener_id, t.name AS track_name, ar.name AS artist_name, al.name AS album_name, h.rank, "
        "h.time_range, (t.duration_ms // 1000)::INTEGER AS duration_s, t.popularity AS track_popularity, "
        "ar.popularity AS artist_popularity, al.popularity AS album_popularity, t.danceability, t.energy, "
        "t.loudness, t.mode, t.speechiness, t.acousticness, t.instrumentalness, t.liveness, t.tempo, "
        "t.time_signature, t.valence, sk.key_alpha AS song_key, al.release_date, ar.genres AS artist_genres "
        "FROM hist_drop h LEFT JOIN dim_track t ON h.track_id = t.track_id "
        "LEFT JOIN dim_artist ar ON t.artist_id = ar.artist_id LEFT JOIN dim_album al ON t.album_id = al.album_id "
        "LEFT JOIN song_keys sk ON t.key = sk.key WHERE h.is_current",
        ["hist_drop", "dim_track", "dim_artist", "dim_album"],
    ),
}


def _resolve(names: list[str]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in CTES[n][1]:
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    return order


def statement(select: str, uses: list[str]) -> str:
    """A full statement: the CTEs ``select`` reads, then ``select`` itself."""
    ctes = _resolve(uses)
    if not ctes:
        return select
    head = "WITH " + ",\n".join(f"{n} AS ({CTES[n][0]})" for n in ctes)
    body = select.lstrip()
    if body.upper().startswith("WITH "):
        return head + ",\n" + body[5:]
    return head + "\n" + body


_SLOT = "listener_id, time_range, rank"
_PAIR = "listener_id, time_range"
_TABLES = [
    ("chart_pages", "$.items"), ("play_polls", "$.items"), ("track_lookups", "$.tracks"),
    ("feature_lookups", "$"), ("artist_lookups", "$.artists"), ("album_lookups", "$.albums"),
]


def _malformed(path: str) -> str:
    test = "json_type(payload) = 'ARRAY'" if path == "$" else f"json_type(payload, '{path}') = 'ARRAY'"
    return f"(payload IS NULL OR NOT CASE WHEN json_valid(payload) THEN {test} ELSE false END)"


def _entries(path: str) -> str:
    p = "json_array_length(payload)" if path == "$" else f"json_array_length(payload, '{path}')"
    return p


def _validate() -> str:
    parts = []
    for t, path in _TABLES:
        parts.append(
            f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t})::BIGINT AS rows, "
            f"(SELECT count(DISTINCT response_id) FROM {t})::BIGINT AS responses, "
            f"((SELECT count(*) FROM {t}) - (SELECT count(DISTINCT response_id) FROM {t}))::BIGINT AS duplicate_rows, "
            f"(SELECT count(DISTINCT response_id) FROM {t} WHERE {_malformed(path)})::BIGINT AS malformed, "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT DISTINCT response_id, "
            f"CASE WHEN NOT {_malformed(path)} THEN {_entries(path)} END AS n FROM {t}))::BIGINT AS entries"
        )
    return "\nUNION ALL\n".join(parts)


def _quarantine() -> str:
    parts = []
    for t, path in _TABLES:
        listener = "listener_id" if t in ("chart_pages", "play_polls") else "NULL::BIGINT"
        parts.append(
            f"SELECT DISTINCT '{t}' AS \"table\", response_id, {listener} AS listener_id, fetched_at, "
            f"CASE WHEN payload IS NULL THEN 'null' ELSE 'invalid' END AS reason FROM {t} WHERE {_malformed(path)}"
        )
    return "\nUNION ALL\n".join(parts)


def _top_tracks(plays_src: str, windows: str | None = None) -> str:
    """Top-50 per (listener, range) among plays before as_of."""
    return (
        "SELECT listener_id, time_range, rank::INTEGER AS rank, track_id, plays::BIGINT AS plays FROM ("
        "SELECT *, row_number() OVER (PARTITION BY listener_id, time_range ORDER BY plays DESC, track_id) AS rank FROM ("
        f"SELECT listener_id, time_range, track_id, count(*) AS plays FROM ({plays_src}) GROUP BY ALL)) WHERE rank <= 50"
    )


_PLAY_WINDOWS = (
    "SELECT p.listener_id, r.time_range, p.track_id FROM plays p, "
    "(VALUES ('short_term'), ('medium_term'), ('long_term')) r(time_range) "
    "WHERE p.track_id IS NOT NULL AND p.played_at IS NOT NULL AND p.played_at < TIMESTAMP '2025-04-01 00:00:00' "
    "AND (r.time_range = 'long_term' OR (r.time_range = 'short_term' AND p.played_at >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 28 DAY) "
    "OR (r.time_range = 'medium_term' AND p.played_at >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 6 MONTH))"
)

_AGREEMENT_PLAYS = (
    "SELECT p.listener_id, w.time_range, p.track_id FROM plays p JOIN "
    "(SELECT DISTINCT listener_id, time_range, snapshot_at AS as_of FROM latest) w USING (listener_id) "
    "WHERE p.track_id IS NOT NULL AND p.played_at IS NOT NULL AND p.played_at < w.as_of "
    "AND (w.time_range = 'long_term' OR (w.time_range = 'short_term' AND p.played_at >= w.as_of - INTERVAL 28 DAY) "
    "OR (w.time_range = 'medium_term' AND p.played_at >= w.as_of - INTERVAL 6 MONTH))"
)

_MISSING = (
    "SELECT 'track' AS kind, track_id AS id, first_seen FROM refs WHERE track_id NOT IN (SELECT track_id FROM dim_track) "
    "UNION ALL SELECT 'features', track_id, NULL FROM dim_track WHERE track_id NOT IN "
    "(SELECT track_id FROM features_flat WHERE track_id IS NOT NULL) "
    "UNION ALL SELECT DISTINCT 'artist', artist_id, NULL::TIMESTAMP FROM dim_track WHERE artist_id IS NOT NULL "
    "AND artist_id NOT IN (SELECT artist_id FROM dim_artist) "
    "UNION ALL SELECT DISTINCT 'album', album_id, NULL::TIMESTAMP FROM dim_track WHERE album_id IS NOT NULL "
    "AND album_id NOT IN (SELECT album_id FROM dim_album)"
)

_REFS = (
    "SELECT track_id, min(t) AS first_seen, bool_or(c) AS in_charts, bool_or(NOT c) AS in_plays FROM ("
    "SELECT track_id, snapshot_at AS t, true AS c FROM chart_rows UNION ALL "
    "SELECT track_id, fetched_at, false FROM play_elements) WHERE track_id IS NOT NULL GROUP BY track_id"
)

_SESSION_ROWS = (
    "SELECT *, sum(CASE WHEN prev IS NULL OR played_at > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY listener_id ORDER BY played_at, track_id NULLS LAST ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    "SELECT *, lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at, track_id NULLS LAST) AS prev, "
    "lag(track_id) OVER (PARTITION BY listener_id ORDER BY played_at, track_id NULLS LAST) AS prev_track "
    "FROM plays WHERE played_at IS NOT NULL)"
)


def _q() -> dict[str, str]:
    q: dict[str, str] = {}
    s = statement
    q["validate_landed_payloads"] = _validate()
    q["quarantine_malformed_payloads"] = _quarantine()
    q["flatten_top_tracks"] = s("SELECT * FROM chart_rows", ["chart_rows"])
    q["flatten_plays"] = s(
        "SELECT response_id, listener_id, fetched_at, position, track_id, played_at FROM play_elements", ["play_elements"]
    )
    q["flatten_tracks"] = s(
        "SELECT response_id, position, fetched_at, track_id, artist_ids[1] AS artist_id, artist_ids, name, "
        "duration_ms, explicit, popularity, album_id FROM tracks_flat", ["tracks_flat"])
    q["flatten_audio_features"] = s("SELECT * FROM features_flat", ["features_flat"])
    q["flatten_artists"] = s("SELECT * FROM artists_flat", ["artists_flat"])
    q["flatten_albums"] = s("SELECT * FROM albums_flat", ["albums_flat"])
    q["parse_release_dates"] = s(
        "SELECT release_text, " + _release_date("release_text") + " AS release_date FROM (SELECT DISTINCT a[i].release_date "
        "AS release_text FROM (SELECT *, unnest(generate_series(1, len(a))) AS i FROM "
        f"(SELECT from_json(payload, '{_ALBUM_JSON}').albums AS a FROM ({_ok('album_lookups', '$.albums')}))) "
        "WHERE a[i] IS NOT NULL AND a[i].release_date IS NOT NULL)", [])
    q["build_dim_track"] = s("SELECT * FROM dim_track", ["dim_track"])
    q["build_dim_artist"] = s("SELECT * FROM dim_artist", ["dim_artist"])
    q["build_dim_album"] = s("SELECT * FROM dim_album", ["dim_album"])
    q["chart_history_backfill"] = s("SELECT * FROM hist_drop", ["hist_drop"])
    q["chart_history_versioned"] = s("SELECT * FROM hist_version", ["hist_version"])
    q["merge_latest_snapshot"] = q["chart_history_backfill"]
    q["replay_snapshots_in_order"] = q["chart_history_backfill"]
    q["stage_latest_snapshots"] = s(
        f"SELECT listener_id, track_id, rank, time_range, true AS is_current, snapshot_at AS valid_from, "
        f"{_OPEN} AS valid_to FROM latest", ["latest"])
    q["top_50_report"] = s("SELECT * FROM report", ["report"])
    q["report_gap_counts"] = s(
        "SELECT time_range, count(*)::BIGINT AS rows, count(*) FILTER (WHERE track_name IS NULL)::BIGINT AS null_track_name, "
        "count(*) FILTER (WHERE artist_name IS NULL)::BIGINT AS null_artist_name, "
        "count(*) FILTER (WHERE album_name IS NULL)::BIGINT AS null_album_name, "
        "count(*) FILTER (WHERE song_key IS NULL)::BIGINT AS null_song_key FROM report GROUP BY time_range", ["report"])
    q["rejected_snapshots"] = s(
        f"SELECT {_PAIR}, snapshot_at, count(*)::INTEGER AS items, count(*) FILTER (WHERE track_id IS NULL)::INTEGER AS null_ids "
        "FROM chart_rows GROUP BY ALL HAVING count(*) FILTER (WHERE track_id IS NULL) > 0", ["chart_rows"])
    q["chart_as_of"] = s(
        f"SELECT {_SLOT}, track_id, valid_from FROM hist_drop WHERE valid_from <= TIMESTAMP '2025-01-15 00:00:00' "
        "AND TIMESTAMP '2025-01-15 00:00:00' < valid_to", ["hist_drop"])
    q["double_current_tracks"] = s(
        f"SELECT {_PAIR}, track_id, list_sort(list(rank)) AS ranks, count(*)::INTEGER AS n FROM hist_drop "
        "WHERE is_current GROUP BY ALL HAVING count(*) >= 2", ["hist_drop"])
    q["chart_reentries"] = s(
        f"SELECT {_SLOT}, track_id, count(*)::INTEGER AS versions, min(valid_from) AS first_valid_from, "
        "max(valid_from) AS last_valid_from FROM hist_version GROUP BY ALL HAVING count(*) >= 2", ["hist_version"])
    q["orphaned_slots"] = s(
        f"SELECT o.listener_id, o.time_range, o.rank, o.last_valid_to, b.blocked_track_id FROM "
        f"(SELECT {_SLOT}, max(valid_to) AS last_valid_to FROM hist_drop GROUP BY ALL HAVING NOT bool_or(is_current)) o "
        f"LEFT JOIN (SELECT {_SLOT}, arg_max(track_id, snapshot_at) AS blocked_track_id FROM accepted GROUP BY ALL) b "
        "USING (listener_id, time_range, rank)", ["hist_drop", "accepted"])
    q["history_summary"] = s(
        f"WITH o AS (SELECT x.listener_id, x.time_range, x.rank, count(*) AS o FROM hist_drop x JOIN hist_drop y "
        "ON x.listener_id = y.listener_id AND x.time_range = y.time_range AND x.rank = y.rank "
        "AND x.valid_from < y.valid_from AND y.valid_from < x.valid_to GROUP BY ALL) "
        f"SELECT {_PAIR}, count(*)::INTEGER AS slots, sum(r)::BIGINT AS history_rows, sum(c)::BIGINT AS current_rows, "
        "count(*) FILTER (WHERE c = 0)::INTEGER AS slots_without_current, max(c)::INTEGER AS max_current_per_slot, "
        "coalesce(sum(o.o), 0)::BIGINT AS overlaps FROM ("
        f"SELECT {_SLOT}, count(*) AS r, count(*) FILTER (WHERE is_current) AS c FROM hist_drop GROUP BY ALL) "
        "LEFT JOIN o USING (listener_id, time_range, rank) GROUP BY ALL", ["hist_drop"])
    q["chart_tenure"] = s(
        f"SELECT {_PAIR}, track_id, count(DISTINCT snapshot_at)::INTEGER AS snapshots, min(rank)::INTEGER AS best_rank, "
        "min(snapshot_at) AS first_charted, max(snapshot_at) AS last_charted, "
        "min(rank) FILTER (WHERE snapshot_at = lt)::INTEGER AS current_rank FROM "
        f"(SELECT *, max(snapshot_at) OVER (PARTITION BY {_PAIR}) AS lt FROM accepted) GROUP BY ALL", ["accepted"])
    q["chart_movers"] = s(
        f"SELECT {_PAIR}, track_id, prev_rank, curr_rank, (prev_rank - curr_rank)::INTEGER AS move, "
        "CASE WHEN prev_rank IS NULL THEN 'new' WHEN curr_rank IS NULL THEN 'dropped' WHEN prev_rank > curr_rank THEN 'up' "
        "WHEN prev_rank < curr_rank THEN 'down' ELSE 'same' END AS status FROM ("
        f"SELECT {_PAIR}, track_id, min(rank) FILTER (WHERE k = 2)::INTEGER AS prev_rank, "
        "min(rank) FILTER (WHERE k = 1)::INTEGER AS curr_rank FROM "
        f"(SELECT *, dense_rank() OVER (PARTITION BY {_PAIR} ORDER BY snapshot_at DESC) AS k FROM accepted) "
        "WHERE k <= 2 GROUP BY ALL)", ["accepted"])
    q["chart_churn"] = s(
        "WITH m AS (SELECT DISTINCT listener_id, time_range, snapshot_at, track_id, "
        f"dense_rank() OVER (PARTITION BY {_PAIR} ORDER BY snapshot_at) AS k FROM accepted), "
        f"sz AS (SELECT {_PAIR}, k, snapshot_at, count(*) AS size FROM m GROUP BY ALL) "
        "SELECT c.listener_id, c.time_range, c.snapshot_at, c.size::INTEGER AS size, "
        "(SELECT count(*) FROM m x WHERE x.listener_id = c.listener_id AND x.time_range = c.time_range AND x.k = c.k "
        "AND NOT EXISTS (SELECT 1 FROM m y WHERE y.listener_id = x.listener_id AND y.time_range = x.time_range "
        "AND y.k = c.k - 1 AND y.track_id = x.track_id))::INTEGER AS entered, "
        "(SELECT count(*) FROM m x WHERE x.listener_id = c.listener_id AND x.time_range = c.time_range AND x.k = c.k - 1 "
        "AND NOT EXISTS (SELECT 1 FROM m y WHERE y.listener_id = x.listener_id AND y.time_range = x.time_range "
        "AND y.k = c.k AND y.track_id = x.track_id))::INTEGER AS \"left\", "
        "CASE WHEN c.size > 0 THEN (SELECT count(*) FROM m x WHERE x.listener_id = c.listener_id AND "
        "x.time_range = c.time_range AND x.k = c.k AND NOT EXISTS (SELECT 1 FROM m y WHERE y.listener_id = x.listener_id "
        "AND y.time_range = x.time_range AND y.k = c.k - 1 AND y.track_id = x.track_id)) / c.size END::DOUBLE AS churn "
        "FROM sz c WHERE c.k > 1", ["accepted"])
    q["chart_vs_plays_agreement"] = s(
        "WITH a AS (SELECT DISTINCT listener_id, time_range, track_id FROM latest), "
        f"b AS (SELECT DISTINCT listener_id, time_range, track_id FROM ({_top_tracks(_AGREEMENT_PLAYS)})), "
        "c AS (SELECT listener_id, time_range, "
        "(SELECT count(*) FROM a x WHERE x.listener_id = p.listener_id AND x.time_range = p.time_range)::INTEGER AS chart_size, "
        "(SELECT count(*) FROM b x WHERE x.listener_id = p.listener_id AND x.time_range = p.time_range)::INTEGER AS computed_size, "
        "(SELECT count(*) FROM a x JOIN b y USING (listener_id, time_range, track_id) WHERE x.listener_id = p.listener_id "
        "AND x.time_range = p.time_range)::INTEGER AS overlap FROM (SELECT DISTINCT listener_id, time_range FROM a) p) "
        "SELECT *, CASE WHEN chart_size + computed_size - overlap > 0 THEN overlap / (chart_size + computed_size - overlap) "
        "END::DOUBLE AS jaccard FROM c", ["latest", "plays"])
    q["new_tracks_in_charts"] = s(
        "SELECT f.listener_id, f.track_id, f.first_charted, f.first_range, coalesce(EXISTS (SELECT 1 FROM plays p "
        "WHERE p.listener_id = f.listener_id AND p.track_id = f.track_id AND p.played_at < f.first_charted), false) "
        "AS played_before FROM (SELECT listener_id, track_id, min(snapshot_at) AS first_charted, "
        "arg_min(time_range, (snapshot_at, CASE time_range WHEN 'short_term' THEN 0 WHEN 'medium_term' THEN 1 ELSE 2 END)) "
        "AS first_range FROM accepted GROUP BY ALL) f", ["accepted", "plays"])
    q["chart_audio_profile"] = s(
        f"SELECT {_PAIR}, count(*)::INTEGER AS tracks, count(t.danceability)::INTEGER AS with_features, "
        "avg(t.danceability) AS avg_danceability, avg(t.energy) AS avg_energy, avg(t.valence) AS avg_valence, "
        "avg(t.tempo) AS avg_tempo, avg(t.acousticness) AS avg_acousticness, avg(t.explicit::INTEGER)::DOUBLE AS explicit_share "
        "FROM hist_drop h LEFT JOIN dim_track t USING (track_id) WHERE h.is_current GROUP BY ALL", ["hist_drop", "dim_track"])
    q["genre_chart_share"] = s(
        f"SELECT {_PAIR}, genre, count(*)::INTEGER AS rows_with_genre, (count(*) / any_value(total))::DOUBLE AS share FROM "
        f"(SELECT {_PAIR}, count(*) OVER (PARTITION BY {_PAIR}) AS total, unnest(list_distinct(artist_genres)) AS genre "
        "FROM report) GROUP BY ALL", ["report"])
    q["artist_chart_share"] = s(
        f"SELECT {_PAIR}, t.artist_id, count(DISTINCT h.track_id)::INTEGER AS tracks, min(h.rank)::INTEGER AS best_rank, "
        "(count(DISTINCT h.track_id) / any_value(tot.n))::DOUBLE AS share FROM hist_drop h JOIN dim_track t USING (track_id) "
        f"JOIN (SELECT {_PAIR}, count(DISTINCT track_id) AS n FROM hist_drop WHERE is_current GROUP BY ALL) tot "
        "USING (listener_id, time_range) WHERE h.is_current AND t.artist_id IS NOT NULL GROUP BY ALL",
        ["hist_drop", "dim_track"])
    q["listener_taste_drift"] = s(
        "WITH c AS (SELECT * FROM hist_drop WHERE is_current AND time_range IN ('short_term', 'long_term')), "
        "st AS (SELECT DISTINCT listener_id, track_id FROM c WHERE time_range = 'short_term'), "
        "lt AS (SELECT DISTINCT listener_id, track_id FROM c WHERE time_range = 'long_term'), "
        "e AS (SELECT listener_id, avg(energy) FILTER (WHERE time_range = 'short_term') - "
        "avg(energy) FILTER (WHERE time_range = 'long_term') AS energy_gap FROM c LEFT JOIN dim_track USING (track_id) GROUP BY ALL) "
        "SELECT listener_id, (SELECT count(*) FROM st WHERE st.listener_id = l.listener_id)::INTEGER AS short_tracks, "
        "(SELECT count(*) FROM lt WHERE lt.listener_id = l.listener_id)::INTEGER AS long_tracks, "
        "(SELECT count(*) FROM st JOIN lt USING (listener_id, track_id) WHERE st.listener_id = l.listener_id)::INTEGER AS shared, "
        "((SELECT count(*) FROM st JOIN lt USING (listener_id, track_id) WHERE st.listener_id = l.listener_id) / "
        "(SELECT count(*) FROM st WHERE st.listener_id = l.listener_id))::DOUBLE AS overlap, e.energy_gap "
        "FROM (SELECT DISTINCT listener_id FROM st INTERSECT SELECT DISTINCT listener_id FROM lt) l LEFT JOIN e USING (listener_id)",
        ["hist_drop", "dim_track"])
    q["top_tracks_from_plays"] = s(_top_tracks(_PLAY_WINDOWS), ["plays"])
    q["refresh_top_tracks"] = q["top_tracks_from_plays"]
    q["latest_plays"] = s(
        "SELECT listener_id, recency::INTEGER AS recency, track_id, played_at FROM (SELECT *, row_number() OVER "
        "(PARTITION BY listener_id ORDER BY played_at DESC, track_id ASC NULLS LAST) AS recency FROM plays "
        "WHERE played_at IS NOT NULL) WHERE recency <= 50", ["plays"])
    q["listening_sessions"] = s(
        "SELECT listener_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*)::BIGINT AS plays, "
        f"count(DISTINCT track_id)::BIGINT AS distinct_tracks FROM ({_SESSION_ROWS}) GROUP BY listener_id, sid", ["plays"])
    q["next_track_transitions"] = s(
        "SELECT prev_track AS from_track_id, track_id AS to_track_id, count(*)::BIGINT AS transitions, "
        f"count(DISTINCT listener_id)::BIGINT AS listeners FROM ({_SESSION_ROWS}) WHERE prev IS NOT NULL "
        "AND played_at <= prev + INTERVAL 30 MINUTE AND prev_track IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL",
        ["plays"])
    q["daily_listening"] = s(
        "SELECT listener_id, played_at::DATE AS play_date, count(*)::BIGINT AS plays, count(DISTINCT p.track_id)::BIGINT "
        "AS distinct_tracks, coalesce(sum(t.duration_ms), 0)::BIGINT AS listened_ms, "
        "count(*) FILTER (WHERE t.track_id IS NULL)::BIGINT AS unknown_tracks FROM plays p LEFT JOIN dim_track t "
        "ON p.track_id = t.track_id WHERE played_at IS NOT NULL GROUP BY ALL", ["plays", "dim_track"])
    q["hourly_listening"] = s(
        "SELECT isodow(played_at)::INTEGER AS weekday, hour(played_at)::INTEGER AS hour, count(*)::BIGINT AS plays, "
        "count(DISTINCT listener_id)::BIGINT AS listeners FROM plays WHERE played_at IS NOT NULL GROUP BY ALL", ["plays"])
    q["plays_per_track"] = s(
        "SELECT p.track_id, any_value(t.name) AS name, count(*)::BIGINT AS plays, count(DISTINCT listener_id)::BIGINT AS listeners, "
        "min(played_at) AS first_played, max(played_at) AS last_played FROM plays p LEFT JOIN dim_track t "
        "USING (track_id) WHERE p.track_id IS NOT NULL GROUP BY p.track_id", ["plays", "dim_track"])
    q["listener_track_counts"] = s(
        "SELECT listener_id, track_id, count(*)::BIGINT AS plays, min(played_at) AS first_played, max(played_at) AS last_played, "
        "count(DISTINCT played_at::DATE)::INTEGER AS active_days FROM plays WHERE track_id IS NOT NULL GROUP BY ALL", ["plays"])
    q["top_listeners"] = s(
        "SELECT position::INTEGER AS position, listener_id, plays, distinct_tracks, share FROM (SELECT listener_id, "
        "count(*)::BIGINT AS plays, count(DISTINCT track_id)::BIGINT AS distinct_tracks, "
        "(count(*) / (SELECT count(*) FROM plays))::DOUBLE AS share, row_number() OVER (ORDER BY count(*) DESC, listener_id) "
        "AS position FROM plays GROUP BY listener_id) WHERE position <= 100", ["plays"])
    q["release_decade_mix"] = s(
        "SELECT listener_id, decade, count(*)::BIGINT AS plays, (count(*) / any_value(tot))::DOUBLE AS share FROM ("
        "SELECT p.listener_id, (floor(year(al.release_date) / 10) * 10)::INTEGER AS decade, "
        "count(*) OVER (PARTITION BY p.listener_id) AS tot FROM plays p LEFT JOIN dim_track t ON p.track_id = t.track_id "
        "LEFT JOIN dim_album al ON t.album_id = al.album_id) GROUP BY ALL", ["plays", "dim_track", "dim_album"])
    q["genre_play_share"] = s(
        "SELECT listener_id, genre, count(*)::BIGINT AS plays, (count(*) / any_value(tot))::DOUBLE AS share FROM ("
        "SELECT p.listener_id, tot, unnest(list_distinct(ar.genres)) AS genre FROM (SELECT *, count(*) OVER "
        "(PARTITION BY listener_id) AS tot FROM plays) p JOIN dim_track t ON p.track_id = t.track_id "
        "JOIN dim_artist ar ON t.artist_id = ar.artist_id) GROUP BY ALL", ["plays", "dim_track", "dim_artist"])
    q["dst_merged_plays"] = s(
        "SELECT listener_id, track_id, played_at, count(DISTINCT played_sec)::INTEGER AS instants, "
        "timezone('UTC', to_timestamp(min(played_sec))) AS earliest_utc, timezone('UTC', to_timestamp(max(played_sec))) "
        "AS latest_utc FROM play_elements WHERE track_id IS NOT NULL AND played_sec IS NOT NULL GROUP BY ALL "
        "HAVING count(DISTINCT played_sec) >= 2", ["play_elements"])
    q["late_plays"] = s(
        "SELECT * FROM (SELECT listener_id, track_id, played_at, timezone('UTC', to_timestamp(min(played_sec))) AS played_utc, "
        "min(fetched_at) AS first_reported, floor((epoch(min(fetched_at)) - min(played_sec)) / 86400)::INTEGER AS delay_days "
        "FROM play_elements WHERE track_id IS NOT NULL AND played_sec IS NOT NULL GROUP BY ALL) WHERE delay_days > 28",
        ["play_elements"])
    q["poll_coverage_gaps"] = s(
        "SELECT listener_id, response_id, fetched_at, previous_fetched_at, timezone('UTC', to_timestamp(oldest)) AS "
        "oldest_play_utc FROM (SELECT p.response_id, p.listener_id, p.fetched_at, lag(p.fetched_at) OVER "
        "(PARTITION BY p.listener_id ORDER BY p.fetched_at, p.response_id) AS previous_fetched_at, "
        "json_array_length(p.payload, '$.items') AS n, (SELECT min(played_sec) FROM play_el e WHERE "
        "e.response_id = p.response_id) AS oldest FROM polls_ok p) WHERE previous_fetched_at IS NOT NULL AND n >= 50 "
        "AND timezone('UTC', to_timestamp(oldest)) > previous_fetched_at", ["polls_ok", "play_el"])
    q["poll_redundancy"] = s(
        "SELECT listener_id, count(*)::INTEGER AS polls, sum(json_array_length(payload, '$.items'))::BIGINT AS elements, "
        "coalesce(any_value(k.kept), 0)::BIGINT AS kept, CASE WHEN sum(json_array_length(payload, '$.items')) > 0 THEN "
        "1 - coalesce(any_value(k.kept), 0) / sum(json_array_length(payload, '$.items')) END::DOUBLE AS redundancy "
        "FROM polls_ok LEFT JOIN (SELECT listener_id, count(*) AS kept FROM plays GROUP BY ALL) k USING (listener_id) "
        "GROUP BY listener_id", ["polls_ok", "plays"])
    q["listener_activity"] = s(
        "WITH ids AS (SELECT listener_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen FROM "
        "(SELECT listener_id, fetched_at FROM play_polls UNION ALL SELECT listener_id, fetched_at FROM chart_pages) GROUP BY ALL) "
        "SELECT i.listener_id, (SELECT count(*) FROM polls_ok x WHERE x.listener_id = i.listener_id)::BIGINT AS polls, "
        "(SELECT count(*) FROM plays x WHERE x.listener_id = i.listener_id)::BIGINT AS plays, "
        "(SELECT count(DISTINCT (time_range, snapshot_at)) FROM accepted x WHERE x.listener_id = i.listener_id)::BIGINT AS snapshots, "
        "first_seen, last_seen, (SELECT count(*) FROM hist_drop x WHERE x.listener_id = i.listener_id AND is_current)::BIGINT "
        "AS current_chart_rows FROM ids i", ["polls_ok", "plays", "accepted", "hist_drop"])
    q["distinct_referenced_ids"] = s(_REFS, ["chart_rows", "play_elements"])
    q["track_popularity_changes"] = s(
        "SELECT track_id, count(*)::BIGINT AS versions, arg_min(popularity, (fetched_at, response_id, position)) AS first_popularity, "
        "arg_max(popularity, (fetched_at, response_id, position)) AS last_popularity, min(popularity) AS min_popularity, "
        "max(popularity) AS max_popularity, count(DISTINCT popularity) > 1 AS changed FROM tracks_flat "
        "WHERE track_id IS NOT NULL GROUP BY track_id", ["tracks_flat"])
    q["album_completeness"] = s(
        "SELECT album_id, len(track_ids)::INTEGER AS listed, total_tracks, (total_tracks - len(track_ids))::INTEGER AS unlisted, "
        "(SELECT count(DISTINCT x) FROM (SELECT unnest(a.track_ids) AS x) WHERE x IN (SELECT track_id FROM dim_track))::INTEGER "
        "AS known, (SELECT count(*) FROM dim_track t WHERE t.album_id = a.album_id)::BIGINT AS pointing_back FROM dim_album a",
        ["dim_album", "dim_track"])
    q["album_artists"] = s(
        "SELECT a.album_id, coalesce(list_sort(list(DISTINCT t.artist_id) FILTER (WHERE t.artist_id IS NOT NULL)), "
        "[]::VARCHAR[]) AS artist_ids, len(coalesce(list(DISTINCT t.artist_id) FILTER (WHERE t.artist_id IS NOT NULL), "
        "[]))::INTEGER AS n_artists, count(DISTINCT t.track_id)::INTEGER AS tracks_known FROM dim_album a "
        "LEFT JOIN (SELECT album_id, unnest(track_ids) AS track_id FROM dim_album) m USING (album_id) "
        "LEFT JOIN dim_track t ON m.track_id = t.track_id GROUP BY a.album_id", ["dim_album", "dim_track"])
    q["artist_track_bridge"] = s(
        "SELECT track_id, i::INTEGER AS artist_position, artist_ids[i] AS artist_id, i = 1 AS is_primary FROM "
        "(SELECT *, unnest(generate_series(1, len(artist_ids))) AS i FROM dim_track) WHERE artist_ids[i] IS NOT NULL",
        ["dim_track"])
    q["song_key_distribution"] = s(
        "SELECT sk.key_alpha AS song_key, t.mode, count(*)::BIGINT AS tracks, count(*) FILTER (WHERE t.explicit)::BIGINT "
        "AS explicit_tracks FROM dim_track t LEFT JOIN song_keys sk ON t.key = sk.key GROUP BY ALL", ["dim_track"])
    q["lookup_batches"] = s(
        f"WITH refs AS ({_REFS}), miss AS ({_MISSING}) SELECT kind, ((n - 1) // CASE kind WHEN 'track' THEN 50 "
        "WHEN 'features' THEN 100 WHEN 'artist' THEN 50 ELSE 20 END + 1)::INTEGER AS batch_no, "
        "((n - 1) % CASE kind WHEN 'track' THEN 50 WHEN 'features' THEN 100 WHEN 'artist' THEN 50 ELSE 20 END + 1)::INTEGER "
        "AS position, id FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY first_seen NULLS FIRST, id) AS n FROM miss)",
        ["chart_rows", "play_elements", "dim_track", "features_flat", "dim_artist", "dim_album"])
    q["missing_dimension_keys"] = s(
        f"WITH refs AS ({_REFS}), miss AS ({_MISSING}) SELECT kind, id, CASE kind "
        "WHEN 'features' THEN 1 "
        "WHEN 'track' THEN (SELECT count(*) FROM chart_rows c WHERE c.track_id = m.id) + "
        "(SELECT count(*) FROM play_elements e WHERE e.track_id = m.id) "
        "WHEN 'artist' THEN (SELECT count(*) FROM dim_track t WHERE t.artist_id = m.id) "
        "ELSE (SELECT count(*) FROM dim_track t WHERE t.album_id = m.id) END::BIGINT AS \"references\" FROM miss m",
        ["chart_rows", "play_elements", "dim_track", "features_flat", "dim_artist", "dim_album"])
    q["late_snapshots"] = s(
        "WITH l AS (SELECT listener_id, time_range, fetched_at AS snapshot_at, min(landed_at) AS landed_at FROM pages_ok "
        "GROUP BY ALL), s AS (SELECT * FROM l WHERE EXISTS (SELECT 1 FROM chart_rows c WHERE "
        "c.listener_id = l.listener_id AND c.time_range = l.time_range AND c.snapshot_at = l.snapshot_at)) "
        "SELECT a.listener_id, a.time_range, a.snapshot_at, a.landed_at, max(b.snapshot_at) AS overtaken_by FROM s a "
        "JOIN s b ON a.listener_id = b.listener_id AND a.time_range = b.time_range AND b.snapshot_at > a.snapshot_at "
        "AND b.landed_at < a.landed_at GROUP BY ALL", ["pages_ok", "chart_rows"])
    prior = (
        "WITH st AS (SELECT * FROM latest), pa AS (SELECT * FROM accepted a WHERE NOT EXISTS (SELECT 1 FROM st "
        "WHERE st.listener_id = a.listener_id AND st.time_range = a.time_range AND st.snapshot_at = a.snapshot_at)), "
        "pk AS (SELECT * FROM (SELECT *, lag(track_id) OVER (PARTITION BY listener_id, time_range, rank ORDER BY snapshot_at) "
        "AS prev FROM pa) WHERE prev IS NULL OR prev <> track_id), "
        "pv AS (SELECT listener_id, track_id, rank, time_range, nxt IS NULL AS is_current, snapshot_at AS valid_from, "
        f"coalesce(nxt, {_OPEN}) AS valid_to FROM (SELECT *, lead(snapshot_at) OVER (PARTITION BY listener_id, time_range, rank "
        "ORDER BY snapshot_at) AS nxt FROM pk)), "
        "prior AS (SELECT * FROM pv QUALIFY valid_from = min(valid_from) OVER (PARTITION BY listener_id, time_range, rank, track_id)) "
    )
    q["changed_slots"] = s(
        prior + "SELECT p.listener_id, p.time_range, p.rank, p.track_id AS old_track_id, p.valid_from AS old_valid_from, "
        "st.track_id AS new_track_id, st.snapshot_at AS expire_at FROM prior p JOIN st ON p.listener_id = st.listener_id "
        "AND p.time_range = st.time_range AND p.rank = st.rank WHERE p.is_current AND p.track_id <> st.track_id",
        ["latest", "accepted"])
    q["new_versions"] = s(
        prior + "SELECT st.listener_id, st.time_range, st.rank, st.track_id, st.snapshot_at, EXISTS (SELECT 1 FROM prior p "
        "WHERE p.listener_id = st.listener_id AND p.time_range = st.time_range AND p.rank = st.rank "
        "AND p.track_id = st.track_id) AS blocked FROM st WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.is_current "
        "AND p.listener_id = st.listener_id AND p.time_range = st.time_range AND p.rank = st.rank AND p.track_id = st.track_id)",
        ["latest", "accepted"])
    q["artist_play_share"] = s(
        "SELECT p.listener_id, t.artist_id, count(*)::BIGINT AS plays, (count(*) / any_value(tot.n))::DOUBLE AS share "
        "FROM plays p JOIN dim_track t ON p.track_id = t.track_id JOIN (SELECT listener_id, count(*) AS n FROM plays "
        "GROUP BY ALL) tot ON tot.listener_id = p.listener_id WHERE t.artist_id IS NOT NULL GROUP BY ALL",
        ["plays", "dim_track"])
    q["listener_chart_diversity"] = s(
        f"SELECT {_PAIR}, count(*)::INTEGER AS tracks, count(DISTINCT t.artist_id)::INTEGER AS distinct_artists, "
        "(SELECT count(DISTINCT g) FROM (SELECT unnest(ar2.genres) AS g FROM hist_drop h2 "
        "JOIN dim_track t2 ON h2.track_id = t2.track_id JOIN dim_artist ar2 ON t2.artist_id = ar2.artist_id "
        "WHERE h2.is_current AND h2.listener_id = h.listener_id AND h2.time_range = h.time_range))::INTEGER "
        "AS distinct_genres FROM hist_drop h LEFT JOIN dim_track t ON h.track_id = t.track_id "
        "WHERE h.is_current GROUP BY ALL", ["hist_drop", "dim_track", "dim_artist"])
    q["refresh_charts"] = q["chart_history_backfill"]
    q["refresh_plays"] = s("SELECT * FROM plays", ["plays"])
    q["nightly_refresh"] = q["top_50_report"]
    q["load_dimensions"] = s(
        "SELECT 'dim_track' AS \"table\", (SELECT count(*) FROM dim_track)::BIGINT AS rows UNION ALL "
        "SELECT 'dim_artist', (SELECT count(*) FROM dim_artist)::BIGINT UNION ALL "
        "SELECT 'dim_album', (SELECT count(*) FROM dim_album)::BIGINT", ["dim_track", "dim_artist", "dim_album"])
    first = "QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, response_id, position) = 1"
    dim = (
        "SELECT t.track_id, t.artist_ids[1] AS artist_id, t.artist_ids, t.name, t.duration_ms, t.explicit, t.popularity, "
        "t.album_id, " + ", ".join(f"f.{n}" for n, _ in _FEATURES) + " FROM (SELECT * FROM tracks_flat WHERE track_id IS NOT "
        "NULL AND fetched_at {op} TIMESTAMP '2025-01-01 00:00:00' " + first + ") t LEFT JOIN (SELECT * FROM features_flat WHERE "
        "track_id IS NOT NULL AND fetched_at {op} TIMESTAMP '2025-01-01 00:00:00' " + first + ") f USING (track_id)"
    )
    q["insert_new_tracks"] = s(
        f"WITH target AS ({dim.format(op='<')}), batch AS ({dim.format(op='>=')}) "
        "SELECT * FROM batch WHERE track_id NOT IN (SELECT track_id FROM target)", ["tracks_flat", "features_flat"])
    q["append_new_plays"] = s(
        "WITH cut AS (SELECT TIMESTAMP '2025-01-01 00:00:00' AS c), "
        "old_ids AS (SELECT DISTINCT response_id FROM play_polls, cut WHERE landed_at < c), "
        "old_el AS (SELECT e.* FROM play_elements e WHERE e.response_id IN (SELECT response_id FROM old_ids)), "
        "new_el AS (SELECT e.* FROM play_elements e WHERE e.response_id NOT IN (SELECT response_id FROM old_ids) "
        "AND e.response_id IN (SELECT response_id FROM play_polls, cut WHERE landed_at >= c)), "
        "existing AS (SELECT DISTINCT listener_id, track_id, played_at FROM old_el WHERE track_id IS NOT NULL "
        "AND played_at IS NOT NULL) "
        "SELECT DISTINCT listener_id, track_id, played_at FROM new_el n WHERE track_id IS NOT NULL AND played_at IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM existing x WHERE x.listener_id = n.listener_id AND x.track_id = n.track_id "
        "AND x.played_at = n.played_at) "
        "UNION ALL SELECT listener_id, track_id, played_at FROM new_el WHERE track_id IS NULL OR played_at IS NULL",
        ["play_elements"])
    return {k: v for k, v in q.items() if v is not None}


REFERENCE_SQL: dict[str, str] = _q()
