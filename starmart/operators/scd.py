"""Slowly changing dimensions: type 2 (one row per version) and type 3 (prior value on the row).

Both are pure functions ``(dimension, changes) -> dimension``. They never modify a table in
place: callers write the result to a new location, so a failed run leaves the previous
dimension intact and a rerun gives the same result.

Change feeds may hold redelivered copies, late arrivals and changes of unknown keys. A change
is identified by (natural key, change date, change sequence); copies sharing an identity count
once (the row with the largest ``change_id`` wins), so applying a feed twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, max_key
from starmart.sources.storage import materialise

OPEN_END = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class VersionSpec:
    """How a type 2 dimension is laid out."""

    natural_key: str
    attributes: tuple[str, ...]
    surrogate_key: str
    start: str = "rowstartdate"
    end: str = "rowenddate"
    flag: str = "current_flag"
    seq: str = "change_seq"
    change_date: str = "change_date"
    change_id: str = "change_id"

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.natural_key, *self.attributes, self.flag, self.start, self.end, self.seq]


def _day(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).cast("date")


def first_versions(
    members: DataFrame, spec: VersionSpec, as_of: dt.date | str | Column | None, last_key: int = 0
) -> DataFrame:
    """Open one current version per member, valid from ``as_of`` (today when None), keyed after ``last_key``."""
    start = F.current_date() if as_of is None else _day(as_of)
    keyed = assign_keys(members, [spec.natural_key, *spec.attributes], spec.surrogate_key, last_key)
    return keyed.select(
        spec.surrogate_key,
        spec.natural_key,
        *spec.attributes,
        F.lit("Y").alias(spec.flag),
        start.alias(spec.start),
        F.lit(OPEN_END).alias(spec.end),
        F.lit(0).cast("long").alias(spec.seq),
    )


def changed_rows(changes: DataFrame, change_date: str = "change_date") -> DataFrame:
    """Rows that record a change: staged rows dated ``OPEN_END``, or not dated, are unchanged."""
    return changes.where(F.col(change_date) != F.lit(OPEN_END))


def latest_copies(changes: DataFrame, identity: Sequence[str], change_id: str = "change_id") -> DataFrame:
    """One row per change identity: the copy with the largest ``change_id``."""
    others = [c for c in changes.columns if c not in identity]
    picked = changes.groupBy(*identity).agg(F.max_by(F.struct(*others), F.col(change_id)).alias("_c"))
    return picked.select(*identity, *[F.col(f"_c.{c}").alias(c) for c in others])


def replays(changes: DataFrame, identity: Sequence[str], change_id: str = "change_id") -> DataFrame:
    """The rows ``latest_copies`` does not apply.

    Of the rows sharing an identity one row of the largest ``change_id`` is applied; every
    other row is a replay. A window over one identity holds only the copies of one change.
    """
    w = Window.partitionBy(*identity).orderBy(F.col(change_id).desc())
    return changes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > 1).drop("_rank")


def _recompute_validity(versions: DataFrame, spec: VersionSpec) -> DataFrame:
    """End each version where the next one of its key starts; the last is current and open.

    A long history is cut into months: versions are ordered within a month, and a month's last one ends
    where the key's next month with a version begins. No task holds a whole history, only a month of
    it, or one row per month.
    """
    month = [spec.natural_key, "_month"]
    rows = versions.withColumn("_month", F.trunc(spec.start, "month"))
    following = F.lead("_first").over(Window.partitionBy(spec.natural_key).orderBy("_month"))
    months = rows.groupBy(*month).agg(F.min(spec.start).alias("_first")).select(*month, following.alias("_later"))
    within = Window.partitionBy(*month).orderBy(F.col(spec.start), F.col(spec.seq))
    rows = rows.withColumn("_next", F.lead(spec.start).over(within)).join(months, month, "left")
    end = F.coalesce("_next", "_later")
    return rows.select(
        spec.surrogate_key,
        spec.natural_key,
        *spec.attributes,
        F.when(end.isNull(), F.lit("Y")).otherwise(F.lit("N")).alias(spec.flag),
        spec.start,
        F.coalesce(end, F.lit(OPEN_END)).alias(spec.end),
        spec.seq,
    )


def keyed_versions(
    dim: DataFrame,
    changes: DataFrame,
    spec: VersionSpec,
    last_key: int | None = None,
    by_date_first: bool = False,
) -> DataFrame:
    """The versions that ``changes`` add to ``dim``, with their new surrogate keys.

    Copies of one change count once (largest ``change_id``); a change whose (key, date,
    sequence) is already a version of ``dim`` is dropped. Keys continue after ``last_key`` (the
    largest key of ``dim`` when not given) in (key, date, sequence) order, or in (date, key,
    sequence) order with ``by_date_first``, which numbers each day's versions after all earlier
    days' ones, exactly as applying the days one after another would.
    """
    identity = [spec.natural_key, spec.change_date, spec.seq]
    distinct_changes = latest_copies(
        changed_rows(changes, spec.change_date).select(*identity, *spec.attributes, spec.change_id), identity, spec.change_id
    )
    candidates = distinct_changes.select(
        spec.natural_key,
        *spec.attributes,
        F.col(spec.change_date).cast("date").alias(spec.start),
        F.col(spec.seq).cast("long").alias(spec.seq),
    )
    existing = dim.select(spec.natural_key, spec.start, spec.seq)
    new_versions = candidates.join(existing, [spec.natural_key, spec.start, spec.seq], "left_anti")
    order = [spec.start, spec.natural_key, spec.seq] if by_date_first else [spec.natural_key, spec.start, spec.seq]
    return assign_keys(
        new_versions,
        order,
        spec.surrogate_key,
        start=max_key(dim, spec.surrogate_key) if last_key is None else last_key,
    ).withColumn(spec.flag, F.lit("N")).withColumn(spec.end, F.lit(OPEN_END)).select(*spec.columns)


def merge_versions(dim: DataFrame, versions: DataFrame, spec: VersionSpec) -> DataFrame:
    """Add keyed versions to ``dim`` and re-window only the keys they touch.

    A version whose (key, start, sequence) is already in ``dim`` is skipped, so merging the same
    versions twice changes nothing. Every key's versions end where the next one starts; the last
    one is current and open-ended. Untouched keys pass through unchanged.
    """
    fresh = versions.join(dim.select(spec.natural_key, spec.start, spec.seq), [spec.natural_key, spec.start, spec.seq], "left_anti")
    touched = fresh.select(spec.natural_key).distinct()
    affected = dim.join(touched, spec.natural_key, "left_semi").select(*spec.columns)
    untouched = dim.join(touched, spec.natural_key, "left_anti").select(*spec.columns)
    redone = _recompute_validity(affected.unionByName(fresh.select(*spec.columns)), spec)
    return untouched.unionByName(redone)


def apply_scd2(dim: DataFrame, changes: DataFrame, spec: VersionSpec, last_key: int | None = None) -> DataFrame:
    """Turn dated changes into versions of a type 2 dimension.

    ``changes`` holds the natural key, the attributes, ``change_date``, ``change_seq`` and
    ``change_id``. Each distinct change opens a version starting on its date (attributes are not
    compared, so an unchanged copy still makes a version); one whose (key, date, sequence) is
    already a version is ignored. Only keys that receive a version are re-windowed; all other
    rows pass through untouched. Existing keys never change; new versions are numbered above
    the largest existing key in (key, date, sequence) order.
    """
    return merge_versions(dim, keyed_versions(dim, changes, spec, last_key), spec)


def replace_version(
    dim: DataFrame,
    spec: VersionSpec,
    key_value: str,
    values: Mapping[str, object] | DataFrame,
    day: dt.date | str,
    seq: int | None = None,
) -> DataFrame:
    """Close the current version of one key on ``day`` and open a new one with ``values``.

    ``values`` maps every attribute to its new value, or is a one-row DataFrame of them. Without
    ``seq``, the version follows those that the key already has on that day.
    """
    if seq is None:
        same_day = dim.where((F.col(spec.natural_key) == key_value) & (F.col(spec.start) == _day(day)))
        seq = int(same_day.agg(F.max(spec.seq)).first()[0] or 0) + 1
    if isinstance(values, DataFrame):
        change = values.select(*spec.attributes)
    else:
        spark = dim.sparkSession
        schema = dim.select(*spec.attributes).schema
        change = spark.createDataFrame([tuple(values[a] for a in spec.attributes)], schema)
    change = change.select(
        F.lit(key_value).alias(spec.natural_key),
        *spec.attributes,
        _day(day).alias(spec.change_date),
        F.lit(seq).cast("long").alias(spec.seq),
        F.lit(0).cast("long").alias(spec.change_id),
    )
    return apply_scd2(dim, change, spec)


def apply_extract(dim: DataFrame, extract: DataFrame, spec: VersionSpec, day: dt.date | str) -> DataFrame:
    """Bring a type 2 dimension up to date from a full extract without change marks.

    ``extract`` has one row per natural key. Where any attribute differs from the key's current version
    (NULL equals NULL), that version ends on ``day`` and a new one with the extract's values starts; a
    key new to the dimension gets only the latter. All other rows stay as they are, those of keys
    missing from the extract too. Applying the same extract again changes nothing.
    """
    values = [spec.natural_key, *spec.attributes]
    current = dim.where(F.col(spec.flag) == "Y").select(
        F.col(spec.natural_key).alias("_key"),
        F.struct(*values).alias("_now"),
        F.when(F.col(spec.start) == _day(day), F.col(spec.seq)).otherwise(0).alias("_seq"),
    )
    matched = extract.select(*values).join(current, F.col(spec.natural_key) == F.col("_key"), "left")
    # Stored, since the closed versions and the new ones must come from the same comparison.
    different = materialise(
        matched.where(~F.struct(*values).eqNullSafe(F.col("_now"))).select(
            *values,
            _day(day).alias(spec.start),
            (F.coalesce("_seq", F.lit(0)) + 1).cast("long").alias(spec.seq),
        )
    )
    opened = assign_keys(different, [spec.natural_key], spec.surrogate_key, start=max_key(dim, spec.surrogate_key))
    opened = opened.withColumns({spec.flag: F.lit("Y"), spec.end: F.lit(OPEN_END)}).select(*spec.columns)
    replaced = different.select(F.col(spec.natural_key).alias("_key"), F.lit("Y").alias("_flag"))
    kept = dim.join(replaced, (F.col(spec.natural_key) == F.col("_key")) & (F.col(spec.flag) == F.col("_flag")), "left")
    closed = F.col("_key").isNotNull()
    kept = kept.withColumns(
        {
            spec.end: F.when(closed, _day(day)).otherwise(F.col(spec.end)),
            spec.flag: F.when(closed, F.lit("N")).otherwise(F.col(spec.flag)),
        }
    )
    return kept.select(*spec.columns).unionByName(opened)


def versions_of(dim: DataFrame, spec: VersionSpec, keys: DataFrame) -> DataFrame:
    """All versions of the keys listed in ``keys`` (a one-column DataFrame), in version order."""
    wanted = keys.select(F.col(keys.columns[0]).alias(spec.natural_key)).distinct()
    return dim.join(wanted, spec.natural_key, "left_semi").orderBy(spec.natural_key, spec.start, spec.seq)


def version_as_of(dim: DataFrame, spec: VersionSpec, day: dt.date | str) -> DataFrame:
    """The version of each key valid on ``day``: start <= day < end (zero-length versions never are)."""
    d = _day(day)
    return dim.where((F.col(spec.start) <= d) & (d < F.col(spec.end)))


# ---------------------------------------------------------------- type 3


@dataclass(frozen=True)
class PriorValueSpec:
    """How a type 3 dimension keeps the original and the present value of one attribute."""

    natural_key: str
    tracked: str
    previous: str = "previous_city"
    present: str = "present_city"
    change_date: str = "change_date"
    seq: str = "change_seq"
    change_id: str = "change_id"
    unknown: str = "Unknown"

    @property
    def state(self) -> tuple[str, str, str]:
        """Columns that remember the winning change of each key."""
        return ("applied_change_date", "applied_change_seq", "applied_change_id")


def apply_scd3(dim: DataFrame, changes: DataFrame, spec: PriorValueSpec, keep_state: bool = False) -> DataFrame:
    """Record each key's winning change: previous = the row's own value, present = the change's value.

    The winning change has the greatest (date, sequence, change_id); arrival order and copies do
    not matter. Changes of keys missing from the dimension, and rows without a change, are ignored. When ``dim`` carries the
    state columns of an earlier application, a change older than the recorded winner never
    overwrites it. The tracked column itself is never updated.
    """
    d_date, d_seq, d_id = spec.state
    order = F.struct(F.col(spec.change_date), F.col(spec.seq), F.col(spec.change_id))
    best = (
        changed_rows(changes, spec.change_date)
        .join(dim.select(spec.natural_key), spec.natural_key, "left_semi")
        .groupBy(spec.natural_key)
        .agg(
            F.max_by(
                F.struct(
                    F.col(spec.tracked).alias("value"),
                    F.col(spec.change_date).alias("d"),
                    F.col(spec.seq).alias("s"),
                    F.col(spec.change_id).alias("i"),
                ),
                order,
            ).alias("_w")
        )
    )
    has_state = d_date in dim.columns
    base = dim if has_state else dim.withColumns(
        {d_date: F.lit(None).cast("date"), d_seq: F.lit(None).cast("long"), d_id: F.lit(None).cast("long")}
    )
    joined = base.join(best, spec.natural_key, "left")
    old = F.struct(F.col(d_date), F.col(d_seq), F.col(d_id))
    new = F.struct(F.col("_w.d"), F.col("_w.s"), F.col("_w.i"))
    wins = F.col("_w").isNotNull() & (F.col(d_date).isNull() | (new > old))
    out_cols = [c for c in dim.columns if c not in spec.state]
    updated = joined.select(
        *[
            F.when(wins, F.col(spec.tracked)).otherwise(F.col(c)).alias(c)
            if c == spec.previous
            else F.when(wins, F.col("_w.value")).otherwise(F.col(c)).alias(c)
            if c == spec.present
            else F.col(c)
            for c in out_cols
        ],
        F.when(wins, F.col("_w.d")).otherwise(F.col(d_date)).alias(d_date),
        F.when(wins, F.col("_w.s")).otherwise(F.col(d_seq)).alias(d_seq),
        F.when(wins, F.col("_w.i")).otherwise(F.col(d_id)).alias(d_id),
    )
    return updated if keep_state else updated.drop(*spec.state)
