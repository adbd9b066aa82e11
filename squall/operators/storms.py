"""Storm observation cleaning and descriptive reports.

The observation file arrives as a header CSV read with schema inference, so
lag and derived columns holding ``NA`` come in as text. Cleaning converts them
to numbers and drops incomplete rows, exactly as every storm model needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.numbers import text_to_double, text_to_int

# Text columns converted to int, and to double, before modelling.
INT_COLUMNS = ("InitialMax", "MaximumWind_p", "Latitude_p", "Longitude_p", "diff",
               "persistence", "product", "rapid_int")
DOUBLE_COLUMNS = ("speed", "speed_z", "speed_m")

# Columns a clean file already holds as numbers; a CSV read with schema inference
# returns them as text when they contain NA, and they are then converted the same way.
NATIVE_INT_COLUMNS = ("MaximumWind", "i", "n", "Jday")
NATIVE_DOUBLE_COLUMNS = ("Latitude", "Longitude")

OBSERVATION_COLUMNS = ("_c0", "storm_id", "name", "obs_time", "Status", "Latitude", "Longitude",
                       "MaximumWind", "i", "n", "Jday", "InitialMax", "MaximumWind_p",
                       "Latitude_p", "Longitude_p", "diff", "persistence", "product", "speed",
                       "speed_z", "speed_m", "rapid_int")

# Numeric features described by the summary reports, in report order.
NUMERIC_FEATURES = ("Latitude", "Longitude", "MaximumWind", "i", "n", "Jday", "InitialMax",
                    "MaximumWind_p", "Latitude_p", "Longitude_p", "diff", "persistence",
                    "product", "speed", "speed_z", "speed_m")


def typed_observations(raw: DataFrame) -> DataFrame:
    """Convert the text columns to int/double, keep every row, and count nulls per row.

    Works for the training file and for the scoring file (which lacks
    ``rapid_int``); columns are kept in file order. Conversions are computed
    in one projection (where common subexpressions are shared) and the result
    passes a single-row ``inline`` generator, so a later null filter cannot be
    pushed below it and each conversion runs once per value.
    """
    present = [c for c in OBSERVATION_COLUMNS if c in raw.columns]
    text = {name for name, dtype in raw.dtypes if dtype == "string"}
    cols = []
    for c in present:
        if c in INT_COLUMNS or (c in NATIVE_INT_COLUMNS and c in text):
            cols.append(text_to_int(F.col(c)).alias(c))
        elif c in DOUBLE_COLUMNS or (c in NATIVE_DOUBLE_COLUMNS and c in text):
            cols.append(text_to_double(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    converted = raw.select(*cols)
    typed = converted.select(F.inline(F.array(F.struct(*present))))
    nulls = sum((F.col(c).isNull().cast("int") for c in present), F.lit(0))
    return typed.withColumn("nulls_in_row", nulls.cast("int"))


def clean_observations(raw: DataFrame) -> DataFrame:
    """Typed observations without any null; repeated observations stay."""
    typed = typed_observations(raw)
    return typed.where(F.col("nulls_in_row") == 0).drop("nulls_in_row")


def lag_consistency(typed: DataFrame, block_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Rows whose previous-wind or wind-change column disagrees with the track.

    ``prev_wind`` is the greatest wind at the storm's latest earlier
    observation time. Repeated observations are first folded to one row per
    (storm, time). The previous time is found with a blocked scan, so even a
    storm holding a large share of all rows is spread over many tasks: a
    window over each (storm, week) gives the previous time inside the week,
    and a window over the small per-week summary gives the last time of the
    storm's earlier weeks. Rows without a storm id or time have no previous
    observation.
    """
    keyed = typed.where(F.col("storm_id").isNotNull() & F.col("obs_time").isNotNull())
    block = F.floor(F.unix_seconds(F.col("obs_time")) / F.lit(block_seconds)).alias("block")
    per_time = (keyed.groupBy("storm_id", "obs_time")
                .agg(F.max("MaximumWind").alias("wind_at_time"))
                .select("storm_id", "obs_time", block,
                        F.struct("obs_time", "wind_at_time").alias("obs")))
    in_block = per_time.withColumn(
        "prev_in_block", F.lag("obs").over(Window.partitionBy("storm_id", "block").orderBy("obs_time")))
    summary = per_time.groupBy("storm_id", "block").agg(F.max_by("obs", "obs_time").alias("last"))
    carry = summary.select("storm_id", "block", F.lag("last").over(
        Window.partitionBy("storm_id").orderBy("block")).alias("prev_block_last"))
    prev = (in_block.join(carry, ["storm_id", "block"], "left")
            .select("storm_id", "obs_time",
                    F.coalesce("prev_in_block", "prev_block_last")["wind_at_time"].alias("prev_wind")))
    joined = typed.join(prev, ["storm_id", "obs_time"], "left")
    wind_p_ok = F.col("MaximumWind_p").eqNullSafe(F.col("prev_wind"))
    diff_ok = F.coalesce(F.col("diff") == (F.col("MaximumWind") - F.col("MaximumWind_p")),
                         F.lit(True))
    return (joined.select("_c0", "storm_id", "obs_time", "prev_wind",
                          wind_p_ok.alias("wind_p_ok"), diff_ok.alias("diff_ok"))
            .where(~F.col("wind_p_ok") | ~F.col("diff_ok")))


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """(storm, time) pairs recorded more than once, and whether the copies agree.

    Copies agree when every column but ``_c0`` is equal, nulls counting as
    equal: then the least and the greatest row are the same.
    """
    others = [c for c in raw.columns if c not in ("_c0",)]
    return (raw.groupBy("storm_id", "obs_time")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_c0").alias("first_c0"),
                 F.min(F.struct(*others)).eqNullSafe(F.max(F.struct(*others))).alias("identical"))
            .where(F.col("copies") >= 2)
            .select("storm_id", "obs_time", "copies", "first_c0", "identical"))


def track_summary(raw: DataFrame) -> DataFrame:
    """Per storm: distinct observation times, time span, peak wind, declared length."""
    return (raw.groupBy("storm_id")
            .agg(F.count_distinct("obs_time").alias("observations"),
                 F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"),
                 F.max("MaximumWind").alias("peak_wind"), F.max("n").alias("declared_length")))


def strongest_storms(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` storms with the highest peak wind; ties by storm id."""
    peaks = clean.groupBy("storm_id").agg(F.max("MaximumWind").alias("peak_wind"))
    order = (F.col("peak_wind").desc(), F.col("storm_id").asc())
    top = peaks.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "storm_id", "peak_wind")


def rapid_int_rate_by_status(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("Status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("rapid_int") == 1).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("rows")))


def _unpivot_one_row(wide: DataFrame, features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn one row of ``<stat>__<feature>`` columns into one row per feature."""
    structs = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{s}__{f}").alias(s) for s in stats]) for f in features]
    return wide.select(F.inline(F.array(*structs)))


def feature_summary(clean: DataFrame,
                    features: Sequence[str] = NUMERIC_FEATURES + ("rapid_int",)) -> DataFrame:
    """Count, mean, sample stddev, min and max of each feature.

    One wide aggregation over the data (combined map-side), then the single
    result row is unpivoted, so the data itself is never expanded.
    """
    aggs = []
    for f in features:
        c = F.col(f).cast("double")
        aggs += [F.count(c).alias(f"count__{f}"), F.avg(c).alias(f"mean__{f}"),
                 F.stddev_samp(c).alias(f"stddev__{f}"), F.min(c).alias(f"min__{f}"),
                 F.max(c).alias(f"max__{f}")]
    return _unpivot_one_row(clean.agg(*aggs), features, ("count", "mean", "stddev", "min", "max"))


def feature_label_correlation(clean: DataFrame, label: str = "rapid_int",
                              features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of each feature with ``label`` (null for zero variance)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        x, y = F.col(f).cast("double"), F.col(label).cast("double")
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        aggs += [F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"correlation__{f}")]
    wide = clean.agg(*aggs)
    for f in features:
        wide = wide.withColumn(f"rows__{f}", F.col("n"))
    return _unpivot_one_row(wide, features, ("rows", "correlation"))


def feature_quantiles_approx(clean: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each feature; rank error about N / ``accuracy``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs.append(F.percentile_approx(F.col(f).cast("double"), [0.25, 0.5, 0.75], accuracy)
                    .alias(f"q__{f}"))
    wide = clean.agg(*aggs)
    cols = [F.col("n")]
    for f in features:
        cols += [F.col("n").alias(f"rows__{f}"), F.col(f"q__{f}")[0].alias(f"q25__{f}"),
                 F.col(f"q__{f}")[1].alias(f"q50__{f}"), F.col(f"q__{f}")[2].alias(f"q75__{f}")]
    return _unpivot_one_row(wide.select(*cols), features, ("rows", "q25", "q50", "q75"))


def status_frequency_drift(train: DataFrame, score: DataFrame, index: DataFrame) -> DataFrame:
    """Status frequencies of the training and scoring rows side by side, with the training index."""
    t = train.groupBy("Status").agg(F.count(F.lit(1)).alias("training_rows"))
    s = score.groupBy("Status").agg(F.count(F.lit(1)).alias("scoring_rows"))
    both = t.join(s, "Status", "full_outer").na.fill(0, ["training_rows", "scoring_rows"])
    totals = Window.partitionBy()
    both = both.select(
        "Status", "training_rows", "scoring_rows",
        F.try_divide("training_rows", F.sum("training_rows").over(totals)).alias("training_share"),
        F.try_divide("scoring_rows", F.sum("scoring_rows").over(totals)).alias("scoring_share"))
    return both.join(index.select("Status", F.col("index").alias("training_index")),
                     "Status", "left")


def unseen_status_rows(train: DataFrame, score: DataFrame) -> DataFrame:
    """Scoring rows whose Status text never occurs among the training rows."""
    seen = train.select("Status").distinct()
    return score.join(seen, "Status", "left_anti").select("_c0", "storm_id", "obs_time", "Status")


def rebuild_lags(typed: DataFrame) -> DataFrame:
    """Add ``rebuilt_<column>`` for the lag and motion columns, worked out from each track in time order.

    A track is a storm's distinct times. At each, the greatest non-null wind and
    position count, and every row of that time gets the same values. A missing part,
    or a row without storm or time, gives null.
    """
    times = (typed.where("storm_id is not null and obs_time is not null").groupBy("storm_id", "obs_time")
             .agg(F.max("MaximumWind").alias("wind"), F.max("Latitude").alias("lat"), F.max("Longitude").alias("lon")))
    track = Window.partitionBy("storm_id").orderBy("obs_time")
    wind1, wind2 = F.lag("wind").over(track), F.lag("wind", 2).over(track)
    lat1, lon1 = F.lag("lat").over(track), F.lag("lon").over(track)
    before = times.select("storm_id", "obs_time", "wind", "lat", "lon", wind1.alias("wind1"), wind2.alias("wind2"),
                          lat1.alias("lat1"), lon1.alias("lon1"))
    east, north, gain = F.col("lon") - F.col("lon1"), F.col("lat") - F.col("lat1"), F.col("wind1") - F.col("wind2")
    rebuilt = {"MaximumWind_p": F.col("wind1"), "diff": F.col("wind") - F.col("wind1"), "persistence": gain,
               "product": F.col("wind1") * gain, "Latitude_p": F.col("lat1").cast("int"), "Longitude_p": F.col("lon1").cast("int"),
               "speed_z": east, "speed_m": north, "speed": F.abs(east) + F.abs(north)}
    return typed.join(before.select("storm_id", "obs_time", *[v.alias(f"rebuilt_{k}") for k, v in rebuilt.items()]),
                      ["storm_id", "obs_time"], "left")


def lag_rebuild_report(rebuilt: DataFrame) -> DataFrame:
    """Per lag or motion column, how many rows agree with ``rebuild_lags``; speeds may differ by 0.05."""
    columns = [c.removeprefix("rebuilt_") for c in rebuilt.columns if c.startswith("rebuilt_")]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("given"),
                               F.col(f"rebuilt_{c}").cast("double").alias("made"),
                               F.lit(0.05 + 1e-9 if c.startswith("speed") else 0.0).alias("slack")) for c in columns])
    given, made = F.col("given").isNotNull(), F.col("made").isNotNull()
    near = F.abs(F.col("given") - F.col("made")) <= F.col("slack")
    return (rebuilt.select(F.inline(pairs)).groupBy("column_name")
            .agg(F.count_if(near).alias("agree"), F.count_if(~near).alias("mismatched"), F.count_if(given & ~made).alias("only_file"),
                 F.count_if(~given & made).alias("only_rebuilt"), F.count_if(~given & ~made).alias("neither")))


def with_later_wind(rows: DataFrame, observations: DataFrame, hours: int = 24) -> DataFrame:
    """Add ``later_wind``: the storm's wind when it was last observed within ``hours`` after each row.

    Of several observations at that time, the strongest counts; without any, it is
    null. ``rows`` needs a unique ``_c0``. Storms meet in pieces of ``hours``, so a track
    of any length is spread over tasks, and a row meets only observations around it.
    """
    seconds = hours * 3600
    piece = F.floor(F.unix_seconds("obs_time") / seconds)
    winds = (observations.where("storm_id is not null and obs_time is not null and MaximumWind is not null")
             .groupBy(F.col("storm_id").alias("storm"), F.col("obs_time").alias("seen"), piece.alias("piece"))
             .agg(F.max("MaximumWind").alias("wind")))
    wanted = rows.select("_c0", "storm_id", "obs_time", F.explode(F.array(piece, piece + 1)).alias("piece"))
    ahead = F.unix_micros("seen") - F.unix_micros("obs_time")
    later = (wanted.join(winds, (wanted["storm_id"] == winds["storm"]) & (wanted["piece"] == winds["piece"]))
             .where((ahead > 0) & (ahead <= seconds * 1_000_000))
             .groupBy("_c0").agg(F.max_by("wind", "seen").alias("later_wind")))
    return rows.join(later, "_c0", "left")


def with_outcomes(rows: DataFrame, observations: DataFrame, leads: Sequence[int]) -> DataFrame:
    """Each row once per lead, with ``lead_hours`` and what its storm did exactly that much later.

    ``wind_outcome``, ``latitude_outcome`` and ``longitude_outcome`` are each the greatest
    value observed at that time, or null.
    """
    later = (observations.groupBy(F.col("storm_id").alias("storm"), F.col("obs_time").alias("seen"))
             .agg(F.max("MaximumWind").alias("wind_outcome"), F.max("Latitude").alias("latitude_outcome"),
                  F.max("Longitude").alias("longitude_outcome")))
    ahead = rows.withColumn("lead_hours", F.explode(F.array(*[F.lit(h) for h in leads])))
    due = F.timestamp_add("HOUR", F.col("lead_hours"), F.col("obs_time"))
    # Both sides grow with the observations, so neither is sent to all tasks, even if its file looks small.
    return ahead.join(later.hint("merge"), (F.col("storm_id") == F.col("storm")) & (due == F.col("seen")), "left").drop("storm", "seen")
