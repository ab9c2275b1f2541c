"""Jobs over taxi ride and fare CSV lines (``ride_lines``, ``fare_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.render import DRIVER_REPORT, render
from tidewater.operators import taxi
from tidewater.operators.quality import clean_text, require_present
from tidewater.operators.graph import connected_components
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

RIDE_COLUMNS = ["line_id", "driver_id", "is_start", "end_time", "start_time", "minutes", "ride_id", "taxi_id"]
FARE_COLUMNS = ["line_id", "driver_id", "ride_id", "taxi_id", "payment_type", "total_fare", "total_amount"]


def ride_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "ride_lines").select("line_id", "file_name", "line")


def fare_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fare_lines").select("line_id", "file_name", "line")


def ride_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rides with their typed columns and file_name."""
    return taxi.valid_rides(ride_lines(spark, base_dir)).select(*RIDE_COLUMNS, "file_name")


def fare_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded fares with their typed columns."""
    return taxi.loaded_fares(fare_lines(spark, base_dir)).select(*FARE_COLUMNS)


def split_bad_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ride record as valid or rejected, with the first reason that applies."""
    return taxi.classify_rides(ride_lines(spark, base_dir)).select("line_id", "status", "reason")


def rejected_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected ride records with line_id, line and reason, for the quarantine."""
    return (taxi.classify_rides(ride_lines(spark, base_dir))
            .filter(F.col("status") == taxi.REJECTED).select("line_id", "line", "reason"))


def ingest_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ride table with durations; records whose times do not parse are left out."""
    return ride_rows(spark, base_dir).select(*RIDE_COLUMNS)


def normalize_ride_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides with ISO times rewritten to the standard text form before validation."""
    return (taxi.valid_rides(ride_lines(spark, base_dir), normalize_iso=True)
            .select(*RIDE_COLUMNS, "normalized"))


def ingest_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fare table; the total keeps its original text next to its decimal value."""
    return fare_rows(spark, base_dir)


def short_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare lines with fewer than eight fields, for the quarantine."""
    return (taxi.classify_fares(fare_lines(spark, base_dir))
            .filter(~F.col("loaded")).select("line_id", "line"))


def require_fare_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare records that lack a driver id or a total."""
    d = taxi.missing_fare_fields(fare_lines(spark, base_dir))
    return d.filter(F.col("missing_driver") | F.col("missing_total")).select(
        "line_id", "missing_driver", "missing_total")


def incomplete_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare lines without a driver id or a total, with line_id, line and what is missing."""
    d = taxi.missing_fare_fields(fare_lines(spark, base_dir)).filter("missing_driver or missing_total")
    what = F.array_compact(F.array(F.when(F.col("missing_driver"), "driver_id"), F.when(F.col("missing_total"), "total_fare")))
    return d.select("line_id", "line", F.array_join(what, ",").alias("missing"))


def checked_fares(spark: SparkSession, base_dir: str, on_error: str = "reject") -> DataFrame:
    """Fares that have both a driver id and a total, so reports never rest on
    incomplete records.

    ``require_fare_fields`` reports the others.  They are rejected, or stop the
    job when ``on_error`` is ``fail``.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError(f"on_error is reject or fail, not {on_error}")
    if on_error == "fail" and not require_fare_fields(spark, base_dir).isEmpty():
        raise ValueError("fares without a driver id or a total")
    return (fare_rows(spark, base_dir).filter((F.col("driver_id") != "") & (F.col("total_fare") != ""))
            .select("line_id", "driver_id", "ride_id", "taxi_id", "payment_type", "total_fare", "total_amount"))


def clean_payment_types(spark: SparkSession, base_dir: str, default: str = "UNKNOWN") -> DataFrame:
    """Presence, length and upper-cased value of each fare's payment type."""
    d = clean_text(fare_rows(spark, base_dir), "payment_type", default, upper=True)
    return d.select("line_id", "payment_type", "present", "length", "cleaned")


def latest_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's last valid ride by arrival order, with taxi and file."""
    return taxi.latest_per_key(ride_rows(spark, base_dir), ["driver_id"], "line_id",
                               ["is_start", "minutes", "ride_id", "taxi_id", "file_name"])


def latest_ride_per_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's last valid ride record (greatest line_id)."""
    return latest_rides(spark, base_dir).select("driver_id", "line_id", "is_start", "minutes", "ride_id")


def driver_state_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The driver table after merging every batch of ride files.

    ``tidewater.sources.tables.merge_latest`` merges one batch at a time into
    a stored table; folding all batches gives exactly this result.
    """
    return latest_rides(spark, base_dir).select("driver_id", "line_id", "is_start", "minutes", "ride_id",
                                                "taxi_id", "file_name")


def _fares_with_minutes(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    last = latest_rides(spark, base_dir).select("driver_id", "minutes")
    fares = fare_rows(spark, base_dir).select("line_id", "driver_id", "total_fare")
    return fares.join(last, "driver_id", how).select("line_id", "driver_id", "minutes", "total_fare")


def fares_with_ride_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loaded fare with the minutes of its driver's last valid ride (null if none)."""
    return _fares_with_minutes(spark, base_dir, "left")


def matched_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares whose driver has a valid ride, with that ride's minutes."""
    return _fares_with_minutes(spark, base_dir, "inner")


def driver_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver with a valid ride: last ride's minutes and last fare's total text."""
    last_ride = latest_rides(spark, base_dir).select("driver_id", "minutes")
    last_fare = taxi.latest_per_key(fare_rows(spark, base_dir), ["driver_id"], "line_id", ["total_fare"])
    return last_ride.join(last_fare.select("driver_id", "total_fare"), "driver_id", "left").select(
        "driver_id", "minutes", "total_fare")


def driver_report_lines(report: DataFrame) -> DataFrame:
    """The driver report as text lines; null prints as 'null'."""
    return report.select(render(DRIVER_REPORT, "driver_id", "minutes", "total_fare").alias("line"))


def driver_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """True per-driver totals of ride minutes and fare income; each ride and
    fare counts once and both sides are summed before they are matched."""
    rides = ride_rows(spark, base_dir)
    drivers = rides.select("driver_id").distinct()
    ends = taxi.once_per_id(rides.filter(F.col("is_start") == "END").select("line_id", "ride_id", "driver_id", "minutes"),
                            "ride_id", "line_id")
    ride_sums = ends.groupBy("driver_id").agg(F.count(F.lit(1)).alias("rides"),
                                              F.sum("minutes").cast("bigint").alias("total_minutes"))
    fares = taxi.once_per_id(fare_rows(spark, base_dir).select("line_id", "ride_id", "driver_id", "total_amount"),
                             "ride_id", "line_id")
    fare_sums = fares.groupBy("driver_id").agg(F.sum("total_amount").cast("decimal(18,2)").alias("total_income"))
    return (drivers.join(ride_sums, "driver_id", "left").join(fare_sums, "driver_id", "left")
            .select("driver_id", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
                    "total_minutes", "total_income"))


def fare_totals_by_payment_type(spark: SparkSession, base_dir: str, default: str = "UNKNOWN") -> DataFrame:
    """Fare counts and income per cleaned payment type."""
    d = clean_text(fare_rows(spark, base_dir), "payment_type", default, upper=True)
    return (d.groupBy(F.col("cleaned").alias("payment_type"))
             .agg(F.count(F.lit(1)).alias("fares"), F.count("total_amount").alias("priced"),
                  F.sum("total_amount").cast("decimal(18,2)").alias("income")))


def driver_taxi_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers grouped into fleet pools through shared taxis, transitively."""
    edges = ride_rows(spark, base_dir).filter(F.col("taxi_id").isNotNull()).select("driver_id", "taxi_id")
    labels = connected_components(edges, "driver_id", "taxi_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    taxis = (edges.join(labels, "driver_id").groupBy("label")
             .agg(F.count_distinct("taxi_id").alias("taxis")))
    return (labels.join(sizes, "label").join(taxis, "label")
            .select("driver_id", F.col("label").alias("group_id"), "group_size", "taxis"))


def _fit_pairs(spark: SparkSession, base_dir: str, max_minutes: int = 300) -> DataFrame:
    """(ride_id, driver_id, x = minutes, y = total) for completed rides of
    0..max_minutes matched by ride id to fares with a non-negative total."""
    rides = ride_rows(spark, base_dir)
    rides = rides.filter((F.col("is_start") == "END") & F.col("minutes").between(0, max_minutes)
                         & F.col("ride_id").isNotNull())
    rides = taxi.latest_per_key(rides, ["ride_id"], "line_id", ["driver_id", "minutes"])
    fares = fare_rows(spark, base_dir).filter(F.col("ride_id").isNotNull() & (F.col("total_amount") >= 0))
    fares = taxi.latest_per_key(fares, ["ride_id"], "line_id", ["total_amount"])
    return rides.select("ride_id", "driver_id", F.col("minutes").cast("double").alias("x")).join(
        fares.select("ride_id", F.col("total_amount").cast("double").alias("y")), "ride_id")


def stray_fares(spark: SparkSession, base_dir: str, max_minutes: int = 300, sigmas: float = 3.0) -> DataFrame:
    """Matched rides whose fare strays from the least-squares line by more
    than ``sigmas`` times the line's root-mean-square error: ride_id,
    driver_id, minutes, total, expected total and residual."""
    pairs = _fit_pairs(spark, base_dir, max_minutes)
    fit = _fit(pairs).first()
    # Without varying minutes there is no line, and nothing strays from it.
    expected = F.lit(fit.intercept) + F.lit(fit.slope) * F.col("x")
    d = pairs.withColumn("expected", expected.cast("double")).withColumn("residual", F.col("y") - F.col("expected"))
    return (d.filter(F.abs(F.col("residual")) > F.lit(sigmas) * F.lit(fit.error))
             .select("ride_id", "driver_id", F.col("x").cast("bigint").alias("minutes"), F.col("y").alias("total"),
                     "expected", "residual"))


def _fit(pairs: DataFrame) -> DataFrame:
    """Least-squares line of y against x in one pass: n, intercept, slope, r2 and
    ``error``, the root of the mean squared distance from the line."""
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"),
                      F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                      F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.try_divide("cxy", "vx")  # null when all rides take equally long
    return stats.select("n", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
                        F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy")).alias("r2"),
                        F.sqrt(F.greatest(F.col("vy") - slope * F.col("cxy"), F.lit(0.0))).alias("error"))


def fare_from_minutes_fit(spark: SparkSession, base_dir: str, max_minutes: int = 300) -> DataFrame:
    """Least-squares line of fare total against ride minutes, with its r squared."""
    return _fit(_fit_pairs(spark, base_dir, max_minutes)).drop("error")


def approx_ride_minutes_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ride minutes per UTC day."""
    rides = ride_rows(spark, base_dir).filter(F.col("is_start") == "END")
    return (rides.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("rides"), F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("day", "rides", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def unmatched_rides_and_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed rides without a fare and fares without a completed ride, by ride id."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return (df.filter(F.col("ride_id").isNotNull()).groupBy("ride_id")
                  .agg(F.count(F.lit(1)).alias(f"{prefix}_copies"),
                       F.max_by("driver_id", "line_id").alias(f"{prefix}_driver")))
    rides = side(ride_rows(spark, base_dir).filter(F.col("is_start") == "END"), "r")
    fares = side(fare_rows(spark, base_dir), "f")
    both = rides.join(fares, "ride_id", "full_outer")
    one_sided = both.filter(F.col("r_copies").isNull() | F.col("f_copies").isNull())
    return one_sided.select(
        "ride_id",
        F.when(F.col("f_copies").isNull(), F.lit("ride_without_fare")).otherwise(F.lit("fare_without_ride")).alias("side"),
        F.coalesce("r_driver", "f_driver").alias("driver_id"),
        F.coalesce("r_copies", "f_copies").alias("copies"))


def driver_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver and UTC day of the ride's start: completed rides (one per
    ride id), their minutes, and the fares and income of those rides.  Each
    side is aggregated per ride id before matching, so nothing is counted twice."""
    rides = ride_rows(spark, base_dir).filter((F.col("is_start") == "END") & F.col("ride_id").isNotNull())
    rides = taxi.latest_per_key(rides, ["ride_id"], "line_id", ["driver_id", "start_time", "minutes"])
    fares = fare_rows(spark, base_dir).filter(F.col("ride_id").isNotNull())
    fares = taxi.latest_per_key(fares, ["ride_id"], "line_id", ["total_amount"])
    paired = rides.join(fares.select("ride_id", "total_amount", F.lit(1).alias("_tw_fare")), "ride_id", "left")
    return (paired.groupBy("driver_id", F.to_date("start_time").alias("day"))
                  .agg(F.count(F.lit(1)).alias("rides"), F.sum("minutes").cast("bigint").alias("minutes"),
                       F.count("_tw_fare").alias("fares"),
                       F.sum("total_amount").cast("decimal(18,2)").alias("income")))
