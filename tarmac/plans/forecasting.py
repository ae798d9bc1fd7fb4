"""Learning from booking history: seat demand forecasts and check-in propensity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.booking import class_or_invalid, flight_key_present, is_valid_booking
from tarmac.session import ensure_checkpoint_dir
from tarmac.tables import read_table, unique_bookings


def forecast_demand(bookings: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the seats demanded per route and travel day, ``horizon_days`` before it.

    A route's booking curve (the share of its seats already booked at the
    horizon) is learned only from its travel days that had ended before the
    forecast was due, and from records received by the end of those days.
    A route without such history takes the curve of all routes, and the first
    days of all, which have none, are forecast as the seats known.
    """
    b = bookings.where(flight_key_present() & is_valid_booking())
    day = F.unix_date("travel_date")
    lead = day - F.floor(F.unix_seconds("received_at") / 86400)
    seats_if = lambda known: F.coalesce(F.sum(F.when(known, F.col("npass"))), F.lit(0)).cast("double")
    per_day = b.groupBy("source", "dest", "travel_date", day.alias("day")).agg(
        seats_if(lead >= horizon_days).alias("known"), seats_if(lead >= 0).alias("in_time"),
        F.sum("npass").cast("double").alias("actual"))

    past = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -horizon_days - 1)
    route_past = (Window.partitionBy("source", "dest").orderBy("day")
                  .rangeBetween(Window.unboundedPreceding, -horizon_days - 1))
    share = lambda w: F.when(F.sum("in_time").over(w) > 0, F.sum("known").over(w) / F.sum("in_time").over(w))
    # one row per travel day
    all_routes = (per_day.groupBy("day").agg(F.sum("known").alias("known"), F.sum("in_time").alias("in_time"))
                  .select("day", share(past).alias("share_of_all")))
    curve = F.coalesce(F.nullif("share", F.lit(0.0)), F.nullif("share_of_all", F.lit(0.0)), F.lit(1.0))
    return (per_day.withColumn("share", share(route_past)).join(all_routes, "day")
            .select("source", "dest", "travel_date", F.col("known").cast("bigint").alias("seats_known"),
                    F.round(F.col("known") / curve, 2).alias("forecast_seats"),
                    F.col("actual").cast("bigint").alias("actual_seats"))
            .withColumn("abs_error", F.abs(F.col("forecast_seats") - F.col("actual_seats"))))


def demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 14) -> DataFrame:
    """Forecast of every route and travel day in the bookings, beside the final demand.

    Columns: source, dest, travel_date, seats_known, forecast_seats,
    actual_seats, abs_error.
    """
    return forecast_demand(unique_bookings(
        read_table(spark, data_dir, "bookings"), "source", "dest", "travel_date", "requested_class",
        "npass", "received_at"), horizon_days)


def checkin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored check-in record's reservation with booking and flight features."""
    chk = read_table(spark, data_dir, "stored_checkins").groupBy("reservation_id").agg(
        F.bool_or("check_in").alias("check_in"))
    res = read_table(spark, data_dir, "stored_reservations")
    book = unique_bookings(read_table(spark, data_dir, "bookings"), "age", "npass", "booking_sec",
                           "travel_date", "received_at", "requested_class").select(
        "passenger_id", "age", "npass", "booking_sec", "travel_date", "received_at",
        class_or_invalid().alias("requested"))
    joined = (res.join(chk, "reservation_id")
              .join(book, "passenger_id", "left"))
    seat_cls = F.lower("seat_class")
    return joined.select(
        "reservation_id", "passenger_id", "flight_id",
        F.col("check_in").cast("double").alias("label"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        F.coalesce(F.col("npass").cast("double"), F.lit(0.0)).alias("npass"),
        F.coalesce(F.col("booking_sec") / 3600.0, F.lit(-1.0)).alias("booking_hour"),
        F.coalesce(F.datediff("travel_date", F.to_date("received_at")).cast("double"),
                   F.lit(0.0)).alias("lead_days"),
        F.coalesce((seat_cls == "first").cast("double"), F.lit(0.0)).alias("seat_first"),
        F.coalesce((seat_cls == "business").cast("double"), F.lit(0.0)).alias("seat_business"),
        F.coalesce((F.col("requested") == "invalid").cast("double"), F.lit(0.0)).alias("requested_invalid"),
        F.col("passenger_id").isNull().cast("double").alias("unknown_booking"))


FEATURES = ["age", "npass", "booking_hour", "lead_days", "seat_first", "seat_business",
            "requested_invalid", "unknown_booking"]


def in_test_share(test_share: float) -> Column:
    """Whether a reservation is held out; all seats of a party are on the same side."""
    party = F.when(F.col("passenger_id").isNotNull(), F.xxhash64("passenger_id")).otherwise(
        F.xxhash64("reservation_id", F.lit(1)))
    return F.pmod(party, F.lit(1000)) < int(test_share * 1000)


def log_loss(p: Column, label: Column) -> Column:
    """Mean surprise (natural log) of labels 0 and 1 under the predicted chance ``p``."""
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return -F.avg(F.when(label == 1, F.log(p)).otherwise(F.log(1 - p)))


def checkin_propensity(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Learn the chance that a reservation checks in, and score held-out reservations.

    A logistic regression (trained by Spark ML on the executors) is fitted
    on a hash-chosen training share of the parties; every reservation is
    scored, and ``split`` tells training rows from held-out ones.
    ``test_loss`` is the log loss on the held-out rows and ``base_loss`` that
    of giving each of them the training rows' average chance; the model has
    learned something only where ``test_loss`` is smaller.
    Columns: reservation_id, passenger_id, flight_id, label, p_check_in,
    split, test_loss, base_loss.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml import Pipeline

    ensure_checkpoint_dir(spark)
    data = checkin_features(spark, data_dir).where(F.col("label").isNotNull()).withColumn(
        "split", F.when(in_test_share(test_share), "test").otherwise("train")).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = data.where(F.col("split") == "train")
    scored = pipeline.fit(train).transform(data).select(
        "reservation_id", "passenger_id", "flight_id", "label",
        vector_to_array("probability")[1].alias("p_check_in"), "split")
    usual = F.lit(train.agg(F.avg("label")).first()[0])
    test_loss, base_loss = scored.where(F.col("split") == "test").agg(
        log_loss(F.col("p_check_in"), F.col("label")), log_loss(usual, F.col("label"))).first()
    return (scored.withColumn("test_loss", F.lit(test_loss).cast("double"))
            .withColumn("base_loss", F.lit(base_loss).cast("double")))
