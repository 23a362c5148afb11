"""The load stage: landed JSON objects to the merged song table.

Staging parses every non-empty object body, types its fields strictly,
drops records without a name, collapses duplicates and renders the artist
lists; it is checkpointed once and then feeds both the merge and the counts.
The merge (see :mod:`rillet.operators.merge`) produces the whole new table,
which is published as a new snapshot; the table switches to it only after
the write succeeded, so a failure anywhere keeps the previous version.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.functions import (field_text, key_from_path, lists_as_flat_text, lists_as_json_text, now_literal,
                              object_location, release_date_precision, shift_seconds, summary_text, variant_json)
from rillet.functions.clock import as_timestamp
from rillet.functions.dates import normalize_release_date
from rillet.operators import merge as M
from rillet.operators import staging as S
from rillet.session import scratch_path
from rillet.sources import song_table, tables
from rillet.sources.tables import SONG_DATA_COLUMNS

DEFAULT_NOW = dt.datetime(2024, 6, 1, 0, 0, 0)
RECENT_SECONDS = 10
SONG_COLUMNS = SONG_DATA_COLUMNS + ["updated_at"]


class AmbiguousMergeError(ValueError):
    """A target row would match several staged rows."""


# ---------------------------------------------------------------- staging queries

def _objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_landed_objects(spark, base_dir)


def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.typed_fields(S.object_records(_objects(spark, base_dir)))


def scan_landed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty landed object as one semi-structured record; a body that is not an object fails."""
    recs = S.object_records(_objects(spark, base_dir))
    is_object = F.schema_of_variant(F.col("record")).startswith("OBJECT")
    checked = F.when(is_object, variant_json("record")).otherwise(
        F.raise_error(F.concat(F.lit("landed object is not a JSON object: "), F.col("path"))).cast("string"))
    return recs.select("path", checked.alias("record"))


def typed_song_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed song columns extracted from each landed body with strict casts."""
    return _typed(spark, base_dir).drop("has_name")


def drop_unnamed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records whose name is present and not null; an empty name stays."""
    return S.named_records(_typed(spark, base_dir)).select("path", "name")


def _groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.duplicate_groups(S.named_records(_typed(spark, base_dir)))


def collapse_duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records equal on the eleven scalar song fields, one row per group with its member count."""
    return _groups(spark, base_dir).select(*S.GROUP_FIELDS, "members")


def collected_artist_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per duplicate group: the members' artist and artist id lists, aligned and sorted."""
    return _groups(spark, base_dir).select(
        "uri", "name", "members",
        F.transform("pairs", lambda p: p["artists"]).alias("artists"),
        F.transform("pairs", lambda p: p["artist_ids"]).alias("artist_ids"))


def artist_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged group: the collected artist lists rendered in JSON and flat styles."""
    g = _groups(spark, base_dir)
    artists = F.transform("pairs", lambda p: p["artists"])
    ids = F.transform("pairs", lambda p: p["artist_ids"])
    return g.select("uri", "name",
                    lists_as_json_text(artists).alias("artists_json"),
                    lists_as_flat_text(artists).alias("artists_flat"),
                    lists_as_json_text(ids).alias("artist_ids_json"),
                    lists_as_flat_text(ids).alias("artist_ids_flat"))


def normalized_release_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed record's release date text, its date (month and year padded) and precision."""
    recs = S.object_records(_objects(spark, base_dir))
    raw = field_text("record", "release_date")
    return (recs.select("path", raw.alias("raw"))
            .select("path", "raw", normalize_release_date("raw").alias("release_date"),
                    release_date_precision("raw").alias("precision")))


def staged_rows(objects: DataFrame, year_only: str = "pad") -> DataFrame:
    return S.stage(objects, year_only)


def staged_song_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load's staging table: typed, named, de-duplicated rows with artist texts and dates."""
    return S.stage(_objects(spark, base_dir))


def count_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the number of rows the load stages."""
    return S.stage(_objects(spark, base_dir)).agg(F.count("*").cast("bigint").alias("loaded"))


# ---------------------------------------------------------------- merge queries

def _target_and_staged(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = S.stage(_objects(spark, base_dir)).checkpoint(eager=True)
    return tables.read_song_table(spark, base_dir), staged


def changed_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each song table row paired with each staged row of equal uri, with the change rule's verdicts."""
    target, staged = _target_and_staged(spark, base_dir)
    return M.matched_pairs(target, staged).select(
        F.col("t.uri").alias("uri"), F.col("t.updated_at").alias("target_updated_at"),
        F.col("s.popularity").alias("staged_popularity"),
        M.changed(False).alias("changed"), M.changed(True).alias("changed_null_safe"))


def song_changes_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data column: matched pairs that differ with both sides non-null, and null-safely."""
    target, staged = _target_and_staged(spark, base_dir)
    pairs = M.matched_pairs(target, staged)
    aggs = []
    for c in M.CHANGE_COLUMNS:
        aggs.append(F.count_if(M.column_differs(F.col(f"t.{c}"), F.col(f"s.{c}"))).alias(f"{c}__strict"))
        aggs.append(F.count_if(M.column_differs(F.col(f"t.{c}"), F.col(f"s.{c}"), True)).alias(f"{c}__safe"))
    counts = pairs.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__strict`, `{c}__safe`" for c in M.CHANGE_COLUMNS)
    return counts.selectExpr(f"stack({len(M.CHANGE_COLUMNS)}, {stacked}) as (column_name, differ, differ_null_safe)") \
        .select("column_name", F.col("differ").cast("bigint"), F.col("differ_null_safe").cast("bigint"))


def ambiguous_merge_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uris with several staged or several target rows, and whether the load must fail on them."""
    target, staged = _target_and_staged(spark, base_dir)
    return M.ambiguous_keys(target, staged).select(
        "uri", F.col("staged_rows").cast("bigint"), F.col("target_rows").cast("bigint"), "fails")


def _check_unambiguous(target: DataFrame, staged: DataFrame) -> None:
    bad = M.ambiguous_keys(target, staged).where(F.col("fails"))
    if not bad.isEmpty():
        example = bad.select("uri").first()[0]
        raise AmbiguousMergeError(f"song table rows would match several staged rows, e.g. uri {example!r}")


def merged_table(spark: SparkSession, base_dir: str, now=DEFAULT_NOW, null_safe: bool = False) -> DataFrame:
    target, staged = _target_and_staged(spark, base_dir)
    _check_unambiguous(target, staged)
    return M.merge_songs(target, staged, now, null_safe)


def merge_updates(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Song table rows the load overwrites, with their new values and both stamps."""
    target, staged = _target_and_staged(spark, base_dir)
    _check_unambiguous(target, staged)
    pairs = M.matched_pairs(target, staged).where(M.changed(False))
    return pairs.select(F.col("t.uri").alias("uri"), F.col("s.name").alias("name"), F.col("s.album").alias("album"),
                        F.col("s.popularity").alias("popularity"), F.col("s.artists").alias("artists"),
                        F.col("s.release_date").alias("release_date"),
                        F.col("t.updated_at").alias("old_updated_at"), now_literal(now).alias("updated_at"))


def merge_inserts(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Staged rows the load inserts because no song table row shares their uri."""
    return (merged_table(spark, base_dir, now).where(F.col("outcome") == "inserted").select(*SONG_COLUMNS))


def merge_change_counts(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Exact outcome counts of one load: staged, inserted, updated (both rules), unchanged, untouched, after."""
    target, staged = _target_and_staged(spark, base_dir)
    _check_unambiguous(target, staged)
    merged = M.merge_songs(target, staged, now)
    n_staged = staged.count()
    counts = merged.agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("changed_null_safe")).alias("updated_null_safe"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
        F.count_if(F.col("outcome") == "target_only").alias("target_only"),
        F.count("*").alias("after"))
    return counts.select(F.lit(n_staged).cast("bigint").alias("staged"),
                         *[F.col(c).cast("bigint") for c in
                           ["inserted", "updated", "updated_null_safe", "unchanged", "target_only", "after"]])


# ---------------------------------------------------------------- the load job

@dataclass
class LoadResult:
    """One load run: the table as published and its counts."""

    table: DataFrame
    loaded: int
    inserted: int
    changed: int
    unchanged: int
    target_only: int
    updated: int
    rows_after: int
    snapshot: str

    @property
    def summary(self) -> str:
        return (f"Procedure completed successfully. Loaded: {self.loaded} records. "
                f"Updated: {self.updated} records.")


def load_songs(spark: SparkSession, objects: DataFrame | None, table: str, snapshot_root: str, now=None,
               staged: DataFrame | None = None, null_safe: bool = False, year_only: str = "pad",
               style: str = "json", recent_seconds: int = RECENT_SECONDS) -> LoadResult:
    """Stage ``objects``, merge them into catalog table ``table`` and publish a new snapshot.

    The table is created (empty, under ``snapshot_root``) when the catalog
    lacks it.  ``now`` is the run's clock (read once when omitted).  Pass ``staged`` to
    reuse a staging table already checkpointed.  Staging errors and ambiguous
    merges raise before anything is written; a failed write leaves the table
    on its previous snapshot.  The counts are observed during the write, so
    the merged rows are computed once.
    """
    now = as_timestamp(now) if now is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    song_table.ensure_song_table(spark, table, f"{snapshot_root.rstrip('/')}/initial")
    if staged is None:
        staged = S.stage(objects, year_only, style).checkpoint(eager=True)
    target = spark.table(table)
    _check_unambiguous(target, staged)
    merged = M.merge_songs(target, staged, now, null_safe)
    cutoff = shift_seconds(now_literal(now), -recent_seconds)
    obs = Observation("song_table_load")
    observed = merged.observe(
        obs,
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "updated").alias("changed"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
        F.count_if(F.col("outcome") == "target_only").alias("target_only"),
        F.count_if(F.col("updated_at") >= cutoff).alias("updated"),
        F.count("*").alias("rows_after"))
    folder = song_table.publish_snapshot(spark, table, observed.select(*SONG_COLUMNS), snapshot_root)
    m = obs.get
    return LoadResult(table=spark.table(table), loaded=staged.count(), inserted=m["inserted"],
                      changed=m["changed"], unchanged=m["unchanged"], target_only=m["target_only"],
                      updated=m["updated"], rows_after=m["rows_after"], snapshot=folder)


def working_table(spark: SparkSession, base_dir: str, name: str = "songs") -> tuple[str, str]:
    """Register the given song table under a fresh catalog name; return it and a snapshot folder.

    The given files are only read: new versions go to a scratch folder.
    """
    root = scratch_path(spark, name)
    table = root.rsplit("/", 1)[-1].replace("-", "_")
    song_table.register_table(spark, table, tables.table_path(base_dir, "song_table"))
    return table, root


def load_song_table(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Run the song table load over the landing store; return the whole new table."""
    table, root = working_table(spark, base_dir)
    return load_songs(spark, _objects(spark, base_dir), table, root, now).table


def load_summary(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """One load's counts and its summary sentence."""
    table, root = working_table(spark, base_dir)
    r = load_songs(spark, _objects(spark, base_dir), table, root, now)
    row = [(r.loaded, r.updated, r.inserted, r.changed, r.unchanged)]
    df = spark.createDataFrame(row, "loaded bigint, updated bigint, inserted bigint, changed bigint, unchanged bigint")
    return df.withColumn("summary", summary_text(F.col("loaded"), F.col("updated")))


def publish_song_table_snapshot(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Publish the merged table as a new snapshot and return the table as read afterwards."""
    table, root = working_table(spark, base_dir)
    load_songs(spark, _objects(spark, base_dir), table, root, now)
    return spark.table(table)


def repeated_daily_loads(spark: SparkSession, base_dir: str, days: int = 3, first_now=DEFAULT_NOW) -> DataFrame:
    """Run the load on consecutive days over the same landing store; one row per day's effect."""
    table, root = working_table(spark, base_dir)
    staged = S.stage(_objects(spark, base_dir)).checkpoint(eager=True)
    rows = []
    for day in range(1, days + 1):
        now = as_timestamp(first_now) + dt.timedelta(days=day - 1)
        r = load_songs(spark, None, table, root, now, staged=staged)
        rows.append((day, r.inserted, r.changed, r.unchanged, r.rows_after))
    return spark.createDataFrame(rows, "day int, inserted bigint, updated bigint, unchanged bigint, rows_after bigint")


def ensure_song_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The song table's rows, creating an empty fourteen-column table only when it is absent."""
    root = scratch_path(spark, "songs")
    table = root.rsplit("/", 1)[-1].replace("-", "_")
    path = tables.table_path(base_dir, "song_table")
    if song_table.path_exists(spark, path):
        return song_table.register_table(spark, table, path).select(*SONG_COLUMNS)
    return song_table.ensure_song_table(spark, table, root).select(*SONG_COLUMNS)


# ---------------------------------------------------------------- song table queries

def _cutoff(song: DataFrame, now) -> object:
    if now is None:
        return shift_seconds(song.select(F.max("updated_at")).scalar(), -RECENT_SECONDS)
    return shift_seconds(now_literal(now), -RECENT_SECONDS)


def recently_stamped_songs(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Song table rows stamped at or after ten seconds before ``now`` (default: the latest stamp)."""
    song = tables.read_song_table(spark, base_dir)
    return song.where(F.col("updated_at") >= _cutoff(song, now)).select("uri", "name", "updated_at")


def count_recently_updated(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """One row: song table rows stamped at or after ten seconds before ``now``."""
    song = tables.read_song_table(spark, base_dir)
    return song.agg(F.count_if(F.col("updated_at") >= _cutoff(song, now)).cast("bigint").alias("updated"))


# ---------------------------------------------------------------- landing store profiles

def release_date_precision_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct uris per release date precision in the landing store."""
    recs = S.object_records(_objects(spark, base_dir))
    prec = release_date_precision(field_text("record", "release_date"), null_label="null")
    return (recs.select(prec.alias("precision"), field_text("record", "uri").alias("uri"))
            .groupBy("precision")
            .agg(F.count("*").alias("records"), F.count_distinct("uri").alias("distinct_uris"))
            .select("precision", F.col("records").cast("bigint"), F.col("distinct_uris").cast("bigint")))


ISSUES = ["doubled_slash", "double_extension", "empty_body", "shared_key", "other"]


def landed_path_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed objects off the canonical layout, with empty bodies or sharing a key, with the first issue."""
    objects = _objects(spark, base_dir).select("path", (F.col("body") == "").alias("empty"),
                                               key_from_path("path").alias("key"))
    per_key = objects.groupBy("key").agg(F.count("*").alias("objects_with_key"))
    joined = objects.join(per_key, "key")
    issue = (F.when(F.col("path").contains("//"), F.lit("doubled_slash"))
             .when(F.col("path").endswith(".json.json"), F.lit("double_extension"))
             .when(F.col("empty"), F.lit("empty_body"))
             .when(F.col("objects_with_key") > 1, F.lit("shared_key"))
             .when(F.col("path") != object_location(F.col("key")), F.lit("other")))
    return (joined.select("path", "key", issue.alias("issue"), F.col("objects_with_key").cast("bigint"))
            .where(F.col("issue").isNotNull()))


def landed_vs_table_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct uris only landed, only in the song table, or in both; plus song table rows without uri."""
    landed = (S.object_records(_objects(spark, base_dir)).select(field_text("record", "uri").alias("uri"))
              .where(F.col("uri").isNotNull()).distinct().withColumn("_l", F.lit(True)))
    song = tables.read_song_table(spark, base_dir)
    table_uris = song.where(F.col("uri").isNotNull()).select("uri").distinct().withColumn("_t", F.lit(True))
    sides = (landed.join(table_uris, "uri", "full_outer")
             .select(F.when(F.col("_t").isNull(), "landed_only").when(F.col("_l").isNull(), "table_only")
                     .otherwise("both").alias("side")))
    counts = sides.agg(F.count_if(F.col("side") == "landed_only").alias("landed_only"),
                       F.count_if(F.col("side") == "table_only").alias("table_only"),
                       F.count_if(F.col("side") == "both").alias("both"))
    nulls = song.agg(F.count_if(F.col("uri").isNull()).alias("table_null"))
    out = counts.selectExpr("stack(3, 'landed_only', landed_only, 'table_only', table_only, 'both', both) as (side, uris)")
    out2 = nulls.selectExpr("'table_null' as side", "table_null as uris")
    return out.unionByName(out2).select("side", F.col("uris").cast("bigint"))

