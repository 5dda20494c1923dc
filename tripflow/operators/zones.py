"""Zone lookup joins and the zone-pair trip matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trips import strip_quotes

# A lookup larger than this is joined by shuffle instead of being broadcast.
BROADCAST_ROW_LIMIT = 1_000_000

DEFAULT_ROLES = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when `df` has at most `max_rows` rows; reads no more than that many."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` marked for broadcast when its size is within the limit, else unchanged,
    so the join falls back to a shuffle join (or to adaptive execution's choice)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def attach_zones(trips: DataFrame, zones: DataFrame, roles: dict[str, str] | None = None,
                 fields: tuple[str, ...] = ("Zone",), max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-joins the lookup once per role on `LocationID`.

    Each role adds `<role>_<field>` columns.  A NULL or unknown id keeps the trip
    with NULL fields; an id listed twice in the lookup multiplies the trip, since
    the lookup declares no key.  Both joins share one broadcast of the lookup.
    """
    roles = roles or DEFAULT_ROLES
    lookup = bounded_broadcast(zones.select("LocationID", *fields), max_rows)
    out = trips
    for role, key in roles.items():
        side = lookup.select(
            F.col("LocationID").alias(f"_{role}_id"),
            *[F.col(f).alias(f"{role}_{f.lower()}") for f in fields],
        )
        out = out.join(side, out[key] == side[f"_{role}_id"], "left").drop(f"_{role}_id")
    return out


def pair_counts(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips per ordered pair of zone ids, and per value of the `by` columns."""
    return trips.groupBy(*by, "pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("trips"))


def matrix_of_pairs(pairs: DataFrame, zones: DataFrame, merge_quoted: bool = False) -> DataFrame:
    """The trip matrix from counts per id pair (`pulocationid`, `dolocationid`, `trips`)."""
    named = attach_zones(pairs, zones)
    clean = [strip_quotes(F.col(c)).alias(c) for c in ("pickup_zone", "dropoff_zone")]
    if merge_quoted:
        named = named.select(*clean, "trips")
    summed = named.groupBy("pickup_zone", "dropoff_zone").agg(F.sum("trips").alias("trip_count"))
    return summed if merge_quoted else summed.select(*clean, "trip_count")


def trip_matrix(trips: DataFrame, zones: DataFrame, merge_quoted: bool = False) -> DataFrame:
    """Trips per ordered pair of pickup and dropoff zone names.

    Trips are counted per id pair first, so names are looked up once per pair and not
    once per trip; an id listed twice in the lookup still counts its trips twice.
    Groups on the raw names and removes double quotes only afterwards, so a quoted
    and a bare spelling stay separate rows with equal labels; `merge_quoted=True`
    strips first and merges them.  Ids sharing a name are counted together and
    unmatched ids form a NULL group.
    """
    return matrix_of_pairs(pair_counts(trips), zones, merge_quoted)


def publish_matrix(spark: SparkSession, name: str, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Publishes the trip matrix of two tables as the session's view `name`, replacing it if it exists."""
    trip_matrix(trips, zones).createOrReplaceTempView(name)
    return spark.table(name)


def publish_trips_with_zones(spark: SparkSession, name: str, trips_table: str, zones_table: str,
                             roles: dict[str, str] | None = None,
                             fields: tuple[str, ...] = ("Borough", "Zone", "service_zone")) -> DataFrame:
    """Publishes every trip with the lookup's fields for each role as the permanent view `name`.

    Both tables must be in the catalog.  The view holds no data: dates loaded later and
    changed zone names show at once, in every session on that catalog.  Trips keep their
    columns; each role adds `<role>_<field>`, with double quotes removed from the zone
    name.  Unknown ids give NULL, and an id listed twice gives the trip twice.
    """
    columns, joins = ["trips.*"], []
    for role, key in (roles or DEFAULT_ROLES).items():
        for field in fields:
            value = f"{role}.{field}"
            columns.append(f"translate({value}, '\"', '') AS {role}_zone" if field == "Zone" else f"{value} AS {role}_{field.lower()}")
        joins.append(f"LEFT JOIN {zones_table} AS {role} ON {role}.LocationID = trips.{key}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {trips_table} AS trips {' '.join(joins)}")
    return spark.table(name)
