"""Forward-looking scores from an entity's panel history.

Both models are fitted with grouped aggregates, so they train on every
entity at once without collecting a series anywhere:

* ``inflation_forecast`` fits a first-order autoregression per entity,
  ``x[t] = a + b * x[t-1]``, by least squares on consecutive fact rows
  (``regr_slope``/``regr_intercept``), and predicts the year after the last.
  Where no line can be fitted (one pair, or a constant history) it carries the
  last value.
* ``debt_distress_outlook`` estimates, pooled over all entities, how often a
  row outside the distress class, by debt class and debt direction, is followed
  one year later by a row inside it, and scores each entity's latest row with that
  frequency (add-one smoothed). An entity already in distress cannot enter it and
  has no score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel import catalog as C
from macropanel.functions import labels as L


def inflation_forecast(fact: DataFrame) -> DataFrame:
    """Next-year inflation per entity from an AR(1) fit on its own history (``fact`` with ``row_seq``)."""
    prev = f"prev_{C.INFLATION}"
    pairs = fact.where(F.col(prev).isNotNull() & F.col(C.INFLATION).isNotNull())
    fit = pairs.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope(C.INFLATION, prev).alias("ar_slope"),
        F.regr_intercept(C.INFLATION, prev).alias("ar_intercept"),
    )
    last = fact.where(F.col(C.INFLATION).isNotNull()).groupBy("entity").agg(
        F.max(F.struct("year", "row_seq", C.INFLATION)).alias("_last")
    )
    joined = last.join(fit, "entity", "left")
    last_value = F.col(f"_last.{C.INFLATION}")
    fitted = F.col("ar_slope").isNotNull()
    forecast = F.when(fitted, F.col("ar_intercept") + F.col("ar_slope") * last_value).otherwise(last_value)
    return joined.select(
        "entity",
        F.col("_last.year").alias("last_year"),
        last_value.alias("last_inflation"),
        (F.col("_last.year") + 1).alias("forecast_year"),
        forecast.alias("forecast_inflation"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        F.when(fitted, F.lit("ar1")).otherwise(F.lit("last_value")).alias("method"),
    )


def _debt_state(debt_class, change) -> F.Column:
    direction = F.when(change > 0, "rising").when(change < 0, "falling").otherwise("flat")
    return F.concat_ws("|", debt_class, direction)


def debt_distress_outlook(fact: DataFrame) -> DataFrame:
    """Chance that each entity's debt enters the distress class next year (``fact`` with ``row_seq``).

    States are (debt class, direction of the last debt change). Transition
    frequencies into distress are counted over all rows of all entities that are
    outside it and have a row for the next year, then joined to each entity's latest state.
    """
    distress = C.DEBT_CLASSES[2]
    next_class = F.when(F.col("next_year") == F.col("year") + 1, L.debt_sustainability(f"next_{C.DEBT}"))
    rows = fact.select(
        "entity",
        "year",
        "row_seq",
        C.DEBT,
        "debt_sustainability",
        (F.col(C.DEBT) - F.col(f"prev_{C.DEBT}")).alias("debt_change"),
        next_class.alias("_next_class"),
    ).withColumn("state", _debt_state(F.col("debt_sustainability"), F.col("debt_change")))
    outside = F.col("debt_sustainability") != distress
    history = rows.where(F.col("_next_class").isNotNull() & outside).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_history"),
        F.count_if(F.col("_next_class") == distress).alias("n_distress"),
    )
    latest = rows.groupBy("entity").agg(
        F.max(F.struct("year", "row_seq", C.DEBT, "debt_sustainability", "debt_change", "state")).alias("_l")
    ).select("entity", "_l.*")
    scored = latest.join(history, "state", "left").withColumn(
        "distress_probability",
        F.when(outside, (F.coalesce("n_distress", F.lit(0)) + 1) / (F.coalesce("n_history", F.lit(0)) + 2)),
    )
    return scored.select(
        "entity",
        "year",
        C.DEBT,
        "debt_sustainability",
        "debt_change",
        "state",
        F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"),
        "distress_probability",
    )


def forecast_errors(fact: DataFrame, holdout_years: int = 1) -> DataFrame:
    """Held-out check: fit on all but each entity's last ``holdout_years`` rows, score on them.

    Returns, for every entity with a value in the held-out row, the absolute error
    of the model and of carrying the last value forward. ``years_ahead`` tells how
    far the row lies behind the last one of the history; all three are null for an
    entity without any history.
    """
    w = Window.partitionBy("entity").orderBy(F.col("row_seq").desc())
    ranked = fact.withColumn("_from_end", F.row_number().over(w))
    train = ranked.where(F.col("_from_end") > holdout_years).drop("_from_end")
    test = ranked.where(F.col("_from_end") == holdout_years).select(
        "entity", F.col("year").alias("forecast_year"), F.col(C.INFLATION).alias("actual")
    )
    predicted = inflation_forecast(train)
    joined = test.where(F.col("actual").isNotNull()).join(predicted.drop("forecast_year"), "entity", "left")
    return joined.select(
        "entity",
        "forecast_year",
        F.abs(F.col("forecast_inflation") - F.col("actual")).alias("model_error"),
        F.abs(F.col("last_inflation") - F.col("actual")).alias("naive_error"),
        (F.col("forecast_year") - F.col("last_year")).alias("years_ahead"),
    )
