"""Landed API responses: reading, response deduplication and payload parsing.

Each landed table is one row per API response.  A re-delivered response
repeats its whole row, so ``response_id`` identifies a response.  Payloads are
JSON text, parsed once to a variant and read with the schemas of :mod:`tunestack.schemas`; a
payload that is NULL, does not parse, or lacks its top-level array is
*malformed* and is kept out of every load (see :func:`quarantine`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas

PAYLOAD_TABLES = [
    "chart_pages",
    "play_polls",
    "track_lookups",
    "feature_lookups",
    "artist_lookups",
    "album_lookups",
]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landed table with its explicit schema.

    A missing table raises, so a run never silently loads nothing.
    """
    return spark.read.schema(schemas.LANDED[table]).parquet(table_path(root, table))


def with_entries(df: DataFrame, table: str) -> DataFrame:
    """Parse ``payload`` into ``entries`` (its top-level array) and flag malformed rows.

    Adds ``entries`` (array of the table's element struct, NULL when malformed),
    ``malformed`` (boolean) and ``reason`` ('null' or 'invalid', NULL when fine).
    Only syntax, repeated names in one object and the top-level array decide: a
    value that its column's type cannot hold becomes NULL and leaves its entry in place.
    """
    # As the only value of an object, the payload must be one whole JSON value.
    value = F.try_parse_json(F.concat(F.lit('{"payload":'), F.col("payload"), F.lit("}")))
    name = schemas.TOP_ARRAY[table]
    path = f"$.payload.{name}" if name else "$.payload"
    entries = F.try_variant_get(value, path, T.ArrayType(schemas.ELEMENT[table]).simpleString())
    malformed = F.col("entries").isNull()
    reason = F.when(F.col("payload").isNull(), F.lit("null")).when(malformed, F.lit("invalid"))
    return df.withColumn("entries", entries).withColumns({"malformed": malformed, "reason": reason})


def parsed(spark: SparkSession, root: str, table: str, distinct: bool = True) -> DataFrame:
    """Responses with ``entries`` parsed, NULL for malformed ones; not filtered.

    Re-delivered copies repeat the whole row, so a distinct over the parsed columns
    leaves one row per response, and payload texts never cross the network.

    Exploding ``entries`` with an outer generator and dropping the empty rows
    afterwards skips malformed responses while the JSON is parsed once per
    row (a filter on the parse, or the filter Spark infers for an inner
    generator, would repeat it).
    """
    df = with_entries(read_landed(spark, root, table), table).drop("malformed", "reason", "payload")
    return df.distinct() if distinct else df


def well_formed(spark: SparkSession, root: str, table: str, distinct: bool = True) -> DataFrame:
    """Well-formed responses of a landed table with their parsed ``entries``."""
    return parsed(spark, root, table, distinct).where(F.col("entries").isNotNull())


def entry_count() -> Column:
    return F.coalesce(F.size("entries"), F.lit(0)).cast("long")


def responses(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """What a check of landed rows finds: one short row for each, with the payload only where it is malformed."""
    parts = []
    for table in tables or PAYLOAD_TABLES:
        df = read_landed(spark, root, table)
        listener = F.col("listener_id") if "listener_id" in df.columns else F.lit(None).cast("long")
        parts.append(with_entries(df, table).select(
            F.lit(table).alias("table"), "response_id", listener.alias("listener_id"), "fetched_at", "malformed", "reason",
            F.when(F.col("malformed"), F.col("payload")).alias("payload"),
            F.when(~F.col("malformed"), entry_count()).alias("n_entries")))
    return reduce(DataFrame.unionByName, parts)


def validate(spark: SparkSession, root: str, tables: list[str] | None = None, checked: DataFrame | None = None) -> DataFrame:
    """Per landed table: rows, distinct responses, copies, malformed responses, entries.

    ``checked`` may pass :func:`responses` already computed, here and in :func:`quarantine`.
    """
    checked = responses(spark, root, tables) if checked is None else checked
    parts = []
    for table in tables or PAYLOAD_TABLES:
        per_response = checked.where(F.col("table") == table).groupBy("response_id").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("malformed").alias("malformed"),
            F.max("n_entries").alias("entries"),
        )
        parts.append(
            per_response.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("responses"),
                F.count(F.when(F.col("malformed"), True)).cast("long").alias("malformed"),
                F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("entries"),
            ).select(
                F.lit(table).alias("table"),
                "rows",
                "responses",
                (F.col("rows") - F.col("responses")).alias("duplicate_rows"),
                "malformed",
                "entries",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine(spark: SparkSession, root: str, tables: list[str] | None = None,
               with_payload: bool = False, checked: DataFrame | None = None) -> DataFrame:
    """Every distinct malformed response, one row per (table, response_id)."""
    checked = responses(spark, root, tables) if checked is None else checked
    cols = ["table", "response_id", "listener_id", "fetched_at", "reason"] + ["payload"] * with_payload
    wanted = F.col("table").isin(tables or PAYLOAD_TABLES)
    return checked.where(wanted & F.col("malformed")).select(*cols).distinct()
