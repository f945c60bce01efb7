"""Attaching the zone dimension, and carrying aggregates back to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The zone lookup is broadcast to every task only when it is proven to hold at
# most this many rows; a larger dimension falls back to a shuffled join.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a job that reads at most ``max_rows + 1`` rows, so the check stays
    cheap even when the table is large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else as is."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the columns named in ``mapping`` under their new names."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def _role_zones(zones: DataFrame, role: str, key: str) -> DataFrame:
    return project_columns(
        zones,
        {
            "location_id": key,
            "borough": f"{role}_borough",
            "zone": f"{role}_zone",
            "service_zone": f"{role}_service_zone",
        },
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the pickup zone: adds ``pickup_borough``, ``pickup_zone`` and
    ``pickup_service_zone``; an id without a zone gives nulls and keeps the trip."""
    side = small_side(_role_zones(zones, "pickup", "pu_location_id"), broadcast_max_rows)
    return trips.join(side, "pu_location_id", "left")


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the drop-off zone: adds the three ``dropoff_`` columns."""
    side = small_side(_role_zones(zones, "dropoff", "do_location_id"), broadcast_max_rows)
    return trips.join(side, "do_location_id", "left")


def enrich_trips(trips: DataFrame, zones: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """All trip columns, in their order, plus pickup and drop-off zone columns.

    The lookup's size is checked once; when it is small, both joins are
    broadcast hash joins, so the trips are never shuffled and a hot pickup zone
    cannot skew a task.  The row count is kept when lookup ids are unique.
    """
    bounded = has_at_most(zones, broadcast_max_rows)
    pick = _role_zones(zones, "pickup", "pu_location_id")
    drop = _role_zones(zones, "dropoff", "do_location_id")
    if bounded:
        pick, drop = F.broadcast(pick), F.broadcast(drop)
    joined = trips.join(pick, "pu_location_id", "left").join(drop, "do_location_id", "left")
    order = list(trips.columns) + [c for c in pick.columns + drop.columns if c not in trips.columns]
    return joined.select(*order)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, so a group
    whose key is null (such as trips without a zone) keeps its statistics.

    The result has ``left``'s columns followed by ``right``'s non-key columns.
    Spark plans null-safe equality as an ordinary hash or broadcast join key.
    """
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def attach_statistics(df: DataFrame, stats: DataFrame, by: Sequence[str], per_fleet: bool = False) -> DataFrame:
    """Carry aggregate columns of ``stats`` back to every row of ``df``.

    An equi-join on the grouping keys ``by`` (for a whole-table statistic, group
    by a key the rows share, such as ``taxi_type``).  With ``per_fleet=True``
    the statistics have at most one row per fleet, a bound that holds by
    construction, and are broadcast: joining a fleet's trips on the fleet key
    with a shuffle would send all of them to one task.  Otherwise Spark's
    adaptive planner broadcasts ``stats`` when it is small at run time, and
    splits skewed partitions when it is not.
    """
    if not by:
        raise ValueError("attach_statistics needs grouping keys")
    return join_on_keys(df, F.broadcast(stats) if per_fleet else stats, list(by))
