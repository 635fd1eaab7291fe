"""Warehouse jobs: load dimensions, refresh charts and plays, publish the report.

Each job takes the landing root (landed tables) and the warehouse root.  All
tables a job writes become visible together under one commit id (see
:mod:`tunestack.sources.warehouse`), so a job stopped at any point can simply
be run again: what it committed stays, what it did not is redone, and
nothing is written twice.  When no warehouse root is given, a fresh one is
made under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas
from tunestack.operators import dimensions, flatten, history, plays
from tunestack.plans import chart_store, maintenance, report_store
from tunestack.plans.landing import Landing
from tunestack.plans.maintenance import KeyCheckFailed
from tunestack.session import file_parts, parts_to_parse, scratch_dir
from tunestack.sources import landed
from tunestack.sources.warehouse import Warehouse, new_id

QUARANTINE = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])
INGESTED = T.StructType([T.StructField("response_id", T.LongType())])
AWAITED = T.StructType([T.StructField("track_id", T.StringType())])
VALIDATION = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("responses", T.LongType()), T.StructField("duplicate_rows", T.LongType()),
    T.StructField("malformed", T.LongType()), T.StructField("entries", T.LongType()),
])
DIMENSIONS = {"dim_track": "track_id", "dim_artist": "artist_id", "dim_album": "album_id"}


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """The warehouse at ``root``, or a fresh one under the session's checkpoint folder."""
    return Warehouse(spark, root or scratch_dir(spark, "warehouse"))


def _written_batch(wh: Warehouse, table: str, commit_id: str, schema: T.StructType) -> DataFrame:
    return wh.spark.read.schema(schema).parquet(wh.path(table, f"batch={commit_id}"))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- quarantine

def write_quarantine(wh: Warehouse, spark: SparkSession, landing: str, tables: list[str], commit_id: str,
                     checked: DataFrame | None = None) -> None:
    """Append malformed responses not yet quarantined, payload included; ``checked`` may pass the landed responses' check."""
    bad = landed.quarantine(spark, landing, tables, with_payload=True, checked=checked)
    have = wh.read_batches("quarantine", QUARANTINE).select("table", "response_id")
    wh.write_batch("quarantine", _conform(bad.join(have, ["table", "response_id"], "left_anti"), QUARANTINE), commit_id)


# ---------------------------------------------------------------- dimensions

def stage_dimensions(wh: Warehouse, lnd: Landing, commit_id: str,
                     track_ids: DataFrame | None = None) -> None:
    """Write the dimension rows for unseen keys under ``commit_id`` (not committed).

    With ``track_ids`` only those tracks, their primary artists and their
    albums are loaded; otherwise everything the lookups returned.
    """
    have_t = wh.read_batches("dim_track")
    have_ar = wh.read_batches("dim_artist")
    have_al = wh.read_batches("dim_album")
    tracks = lnd.dim_track
    albums = lnd.dim_album
    if track_ids is not None:
        tracks = tracks.join(track_ids.select("track_id").distinct(), "track_id", "left_semi")
    wh.write_batch("dim_track", _conform(dimensions.insert_if_absent(have_t, tracks, ["track_id"]), schemas.DIM_TRACK), commit_id)
    add_t = _written_batch(wh, "dim_track", commit_id, schemas.DIM_TRACK)
    all_t = have_t.unionByName(add_t)
    if track_ids is not None:
        albums = albums.join(all_t.select("album_id").distinct(), "album_id", "left_semi")
    add_ar = dimensions.insert_if_absent(have_ar, dimensions.build_dim_artist(all_t, lnd.artists, lnd.artist_versions), ["artist_id"])
    add_al = dimensions.insert_if_absent(have_al, albums, ["album_id"])
    wh.write_batch("dim_artist", _conform(add_ar, schemas.DIM_ARTIST), commit_id)
    wh.write_batch("dim_album", _conform(add_al, schemas.DIM_ALBUM), commit_id)
    # Keys are checked on what was written, before anything is committed.  Of the rows
    # that were there, only those with a new row's key can break it.
    checks = []
    for name, have in (("dim_track", have_t), ("dim_artist", have_ar), ("dim_album", have_al)):
        key = DIMENSIONS[name]
        added = _written_batch(wh, name, commit_id, schemas.WAREHOUSE[name]).select(key)
        bad = dimensions.key_violations(have.select(key).join(added, key, "left_semi").unionByName(added), [key])
        checks.append(bad.select(F.lit(name).alias("table")))
    bad = checks[0].unionByName(checks[1]).unionByName(checks[2]).limit(1).collect()
    if bad:
        raise KeyCheckFailed(f"{bad[0]['table']}: duplicate or null key")


def read_dim_track(wh: Warehouse) -> DataFrame:
    """The track dimension with the features that arrived after their track."""
    return dimensions.fill_features(wh.read_batches("dim_track"), wh.read_batches("track_features"))


def month_of(time: str) -> Column:
    """The month of a time or day as a number such as 202503."""
    return F.year(time) * 100 + F.month(time)


def write_plays(wh: Warehouse, plays_: DataFrame, commit_id: str) -> None:
    """Append plays to the log, in a folder for each month of play, and their daily counts to ``play_days``."""
    rows = _conform(plays_, schemas.FACT_PLAYS).withColumn("month", month_of("played_at"))
    wh.write_batch("fact_recently_played", rows.sortWithinPartitions("month", "played_at"), commit_id, by="month")
    written = _written_batch(wh, "fact_recently_played", commit_id, schemas.FACT_PLAYS)
    wh.write_batch("play_days", plays.track_days(written), commit_id)


def stage_plays(wh: Warehouse, polls: DataFrame, zone: str, commit_id: str) -> DataFrame:
    """Write what landed polls add to the play log and to the quarantine under ``commit_id`` (not committed).

    Returns their plays.  Payloads are parsed once: a malformed poll goes along as one
    element without a play, and only distinct plays are kept on disk.  Copies of polls
    ingested before add nothing, whether the caller left them out or not.
    """
    parsed = landed.with_entries(polls, "play_polls")
    bad = F.when(F.col("malformed"), F.struct(*QUARANTINE.fieldNames()[1:])).alias("bad")
    nothing = F.array(F.lit(None)).cast(parsed.schema["entries"].dataType)
    elements = flatten.play_elements(
        parsed.select("response_id", "listener_id", "fetched_at", F.coalesce("entries", nothing).alias("entries"), bad), zone, ("bad",))
    # Kept by column: the steps below read them several times, and few columns each.
    kept = scratch_dir(wh.spark, "polled-plays")
    found = plays.keyed_plays(elements, ("bad",)).distinct()
    with file_parts(polls.sparkSession, parts_to_parse(polls.sparkSession)):
        found.write.parquet(kept)
    found = wh.spark.read.schema(found.schema).parquet(kept)

    ingested = wh.read_batches("ingested_polls", INGESTED)
    malformed = found.where(F.col("bad").isNotNull()).select(F.lit("play_polls").alias("table"), "bad.*")
    have = wh.read_batches("quarantine", QUARANTINE).select("table", "response_id")
    wh.write_batch("quarantine", _conform(malformed.join(have, ["table", "response_id"], "left_anti"), QUARANTINE), commit_id)
    ids = polls.select("response_id").distinct().join(ingested, "response_id", "left_anti")
    wh.write_batch("ingested_polls", ids.join(malformed, "response_id", "left_anti"), commit_id)

    # Known plays are matched with the log itself, the others by the poll that they came from.
    unknown = found.where(F.col("response_id").isNotNull() & F.col("bad").isNull()).join(ingested, "response_id", "left_anti")
    batch = found.where(F.col("response_id").isNull()).select(*plays.PLAY_KEY).unionByName(unknown.select(*plays.PLAY_KEY))
    write_plays(wh, plays.new_plays(plays_in_months_of(wh, batch), batch), commit_id)
    return batch


def unseen_polls(wh: Warehouse, polls: DataFrame) -> DataFrame:
    """Landed polls that no load has ingested."""
    return polls.join(wh.read_batches("ingested_polls", INGESTED), "response_id", "left_anti")


def plays_in_months_of(wh: Warehouse, times: DataFrame, column: str = "played_at") -> DataFrame:
    """The play log in the months that ``times`` has; no other month's files are read."""
    months = [r["month"] for r in times.select(month_of(column).alias("month")).distinct().collect() if r["month"]]
    log = wh.read_batches("fact_recently_played", maintenance.MONTHLY_PLAYS)
    return log.where(F.col("month").isin(months)).drop("month")


def stage_played_tracks(wh: Warehouse, lnd: Landing, batch: DataFrame, commit_id: str) -> None:
    """Load dimensions for the tracks of new plays and for those still without a lookup.

    A lookup may land long after its play.  Tracks that none has answered are kept
    as the small table ``awaited_tracks``, so the play log itself is not read for them.
    """
    awaited = wh.read_latest("awaited_tracks", AWAITED)
    if awaited is None:
        awaited = wh.read_batches("fact_recently_played").select("track_id")
    wanted = awaited.unionByName(batch.select("track_id")).where(F.col("track_id").isNotNull()).distinct().checkpoint()
    stage_dimensions(wh, lnd, commit_id, wanted)
    have = wh.read_batches("dim_track").unionByName(_written_batch(wh, "dim_track", commit_id, schemas.DIM_TRACK))
    wh.write_version("awaited_tracks", wanted.join(have, "track_id", "left_anti"), commit_id)


def dimension_sizes(wh: Warehouse) -> DataFrame:
    parts = [wh.read_batches(t).select(F.lit(t).alias("table"), F.lit(1).alias("_one")) for t in DIMENSIONS]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sizes = u.groupBy("table").agg(F.count("_one").cast("long").alias("rows"))
    names = wh.spark.createDataFrame([(t,) for t in DIMENSIONS], "table string")
    return names.join(sizes, "table", "left").select("table", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def load_dimensions(spark: SparkSession, landing: str, warehouse: str | None = None, source: Landing | None = None) -> DataFrame:
    """Insert unseen keys of the three dimensions; returns (table, rows) after the load."""
    wh = open_warehouse(spark, warehouse)
    cid = new_id()
    stage_dimensions(wh, source or Landing(spark, landing), cid)
    wh.commit(cid)
    return dimension_sizes(wh)


# ---------------------------------------------------------------- charts

def refresh_charts(spark: SparkSession, landing: str, warehouse: str | None = None,
                   reentry: str = "drop", source: Landing | None = None) -> DataFrame:
    """Chart job: quarantine, stage the latest snapshots, reject null-id ones, load dimensions, renew fact_top_50.

    Only pages that the warehouse has not seen change the history.  Returns the history as written.
    """
    wh = open_warehouse(spark, warehouse)
    lnd = source or Landing(spark, landing)
    cid = new_id()
    write_quarantine(wh, spark, landing, ["chart_pages"], cid, lnd.responses)
    first = not wh.batch_ids(chart_store.PAGES)
    kept = wh.read_batches(chart_store.PAGES, schemas.CHART_PAGES).select("response_id")
    folded = chart_store.fold_pages(wh, lnd.raw("chart_pages").join(kept, "response_id", "left_anti"), cid, reentry)
    # A first load folds every landed page, so its snapshots are all there are.
    accepted = history.accepted_snapshots(folded) if first else lnd.pin("accepted_snapshots").accepted_snapshots
    latest = history.newest_snapshots(accepted)
    wh.write_version("fact_top_50_stage", _conform(history.stage(flatten.snapshot_rows(latest)), schemas.FACT_CHART), cid)
    stage_dimensions(wh, lnd, cid, flatten.snapshot_rows(accepted).select("track_id"))
    wh.commit(cid)
    return chart_store.read_history(wh)


# ---------------------------------------------------------------- plays

def refresh_plays(spark: SparkSession, landing: str, warehouse: str | None = None, source: Landing | None = None) -> DataFrame:
    """Play job: quarantine, append unseen plays to fact_recently_played, load dimensions.

    Responses already ingested are skipped whole, so a rerun adds nothing and
    plays without a track id or time are added once per element.  Returns the
    whole fact as written.
    """
    wh = open_warehouse(spark, warehouse)
    lnd = source or Landing(spark, landing)
    cid = new_id()
    stage_played_tracks(wh, lnd, stage_plays(wh, unseen_polls(wh, lnd.raw("play_polls")), lnd.zone, cid), cid)
    wh.commit(cid)
    return wh.read_batches("fact_recently_played")


# ---------------------------------------------------------------- report

def publish_report(spark: SparkSession, landing: str, wh: Warehouse, view: str = "top_50") -> DataFrame:
    """The report over the written warehouse tables.

    It is kept as the warehouse table ``view``, which any session can read with
    ``Warehouse.read_slices``, and registered in this session under the same name.
    Only the parts whose charts or dimension rows changed since the last publication are written.
    """
    out = report_store.publish(wh, view, read_dim_track(wh), landed.read_landed(spark, landing, "song_keys"))
    out.createOrReplaceTempView(view)
    return out


def nightly_refresh(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """One warehouse run: validate, quarantine, load dimensions, refresh charts and plays, publish.

    Fails (raises) when a landed table is missing or a key check fails.
    """
    wh = open_warehouse(spark, warehouse)
    cid = new_id()
    for t in landed.PAYLOAD_TABLES + ["song_keys"]:
        landed.read_landed(spark, landing, t).schema  # a missing table raises here
    lnd = Landing(spark, landing).pin("responses", "dim_track", "dim_album", "artist_versions")
    wh.write_version("landing_validation", _conform(landed.validate(spark, landing, checked=lnd.responses), VALIDATION), cid)
    write_quarantine(wh, spark, landing, landed.PAYLOAD_TABLES, cid, lnd.responses)
    stage_dimensions(wh, lnd, cid)
    wh.commit(cid)
    refresh_charts(spark, landing, wh.root, source=lnd)
    refresh_plays(spark, landing, wh.root, source=lnd)
    maintenance.require_keys(wh)
    return publish_report(spark, landing, wh)


def audit_warehouse_keys(spark: SparkSession, landing: str, warehouse: str | None = None) -> DataFrame:
    """Check the declared key of every table of a warehouse; without one, one is first built from ``landing``."""
    wh = open_warehouse(spark, warehouse)
    if warehouse is None:
        lnd = Landing(spark, landing).pin("dim_track", "dim_album", "artist_versions")
        load_dimensions(spark, landing, wh.root, lnd)
        refresh_charts(spark, landing, wh.root, source=lnd)
        refresh_plays(spark, landing, wh.root, lnd)
    return maintenance.audit_keys(wh)
