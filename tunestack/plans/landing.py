"""The landed tables of one landing root and the frames every query starts from.

Each property builds its DataFrame once per :class:`Landing`, so a query that
needs, say, both the chart history and the play log shares one plan for each
and Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.time import DEFAULT_ZONE
from tunestack.operators import dimensions, flatten, history, plays
from tunestack.sources import landed


class Landing:
    """Frames derived from the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.root = root
        self.zone = zone

    def pin(self, *names: str) -> "Landing":
        """Compute the named frames once, to the checkpoint folder, for a job that reads them often.

        Pin base frames before any frame built on them is first used.
        """
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint()
        return self

    def raw(self, table: str) -> DataFrame:
        return landed.read_landed(self.spark, self.root, table)

    def well_formed(self, table: str, distinct: bool = True) -> DataFrame:
        return landed.well_formed(self.spark, self.root, table, distinct)

    def parsed(self, table: str, distinct: bool = True) -> DataFrame:
        return landed.parsed(self.spark, self.root, table, distinct)

    @cached_property
    def responses(self) -> DataFrame:
        """What the check of every landed payload finds."""
        return landed.responses(self.spark, self.root)

    # ------------------------------------------------------------ charts
    @cached_property
    def chart_rows(self) -> DataFrame:
        """flatten_top_tracks over distinct well-formed chart pages."""
        # Page deduplication also removes re-delivered copies, so no extra pass.
        # Hash-partitioning the parsed pages by (listener, range) once serves the
        # page pick, the snapshot check and the slot windows, whose keys all
        # extend it; a pair holds one listener's chart history, a bounded group.
        return flatten.flatten_top_tracks(self.chart_pages)

    @cached_property
    def chart_pages(self) -> DataFrame:
        return self.parsed("chart_pages", distinct=False).repartition("listener_id", "time_range")

    @cached_property
    def accepted(self) -> DataFrame:
        return history.accepted_rows(self.chart_rows)

    @cached_property
    def accepted_snapshots(self) -> DataFrame:
        """The accepted chart rows with each snapshot as one row."""
        return history.accepted_snapshots(flatten.chart_snapshots(self.chart_pages))

    def history(self, reentry: str = "drop") -> DataFrame:
        return history.backfill(self.accepted, reentry)

    @cached_property
    def history_drop(self) -> DataFrame:
        return self.history("drop")

    @cached_property
    def all_time_tracks(self) -> DataFrame:
        """Distinct (listener_id, track_id) of the current all-time charts."""
        current = self.history_drop.where(F.col("is_current") & (F.col("time_range") == "long_term"))
        return current.select("listener_id", "track_id").distinct()

    # ------------------------------------------------------------ plays
    @cached_property
    def polls(self) -> DataFrame:
        return self.well_formed("play_polls")

    @cached_property
    def play_elements(self) -> DataFrame:
        """Elements of distinct well-formed polls."""
        return flatten.play_elements(self.parsed("play_polls"), self.zone)

    @cached_property
    def play_copies(self) -> DataFrame:
        """Elements of all well-formed polls, plays repeated as often as they were reported."""
        return flatten.play_elements(self.parsed("play_polls", distinct=False), self.zone)

    @cached_property
    def plays(self) -> DataFrame:
        """The deduplicated play log (listener_id, track_id, played_at)."""
        return plays.dedupe_plays(self.play_copies)

    # ------------------------------------------------------------ catalogue
    @cached_property
    def tracks(self) -> DataFrame:
        return flatten.flatten_tracks(self.parsed("track_lookups"))

    @cached_property
    def features(self) -> DataFrame:
        return flatten.flatten_audio_features(self.parsed("feature_lookups"))

    @cached_property
    def artists(self) -> DataFrame:
        return flatten.flatten_artists(self.parsed("artist_lookups"))

    @cached_property
    def albums(self) -> DataFrame:
        return flatten.flatten_albums(self.parsed("album_lookups"))

    @cached_property
    def album_credits(self) -> DataFrame:
        return flatten.album_credits(self.parsed("album_lookups"))

    # A dimension keeps the first version of each key, which re-delivered copies do not change.
    @cached_property
    def dim_track(self) -> DataFrame:
        tracks = flatten.flatten_tracks(self.parsed("track_lookups", distinct=False))
        return dimensions.build_dim_track(tracks, flatten.flatten_audio_features(self.parsed("feature_lookups", distinct=False)))

    @cached_property
    def artist_versions(self) -> DataFrame:
        return dimensions.artist_versions(flatten.flatten_artists(self.parsed("artist_lookups", distinct=False)))

    @cached_property
    def dim_artist(self) -> DataFrame:
        return dimensions.build_dim_artist(self.dim_track, self.artists, self.artist_versions)

    @cached_property
    def dim_album(self) -> DataFrame:
        return dimensions.build_dim_album(flatten.flatten_albums(self.parsed("album_lookups", distinct=False)))

    @cached_property
    def song_keys(self) -> DataFrame:
        return self.raw("song_keys")

    # ------------------------------------------------------------ helpers
    @cached_property
    def poll_summaries(self) -> DataFrame:
        """Distinct well-formed polls with their element count and oldest instant."""
        from tunestack.functions import instant_seconds

        oldest = F.array_min(F.transform("entries", lambda e: instant_seconds(e["played_at"])))
        return self.polls.select(
            "response_id", "listener_id", "fetched_at",
            F.size("entries").cast("long").alias("n_entries"),
            oldest.alias("oldest_sec"),
        )
