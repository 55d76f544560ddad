"""Approximate statistics and a learned model over the song and term tables.

* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary): one pass over
  all six features, each summary bounded in size by the accuracy, not by the row count.
* Distinct artists per term use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per term, merged map-side.
* Frequent terms use grouped counts with map-side partial aggregation: the shuffle carries
  at most one row per distinct term and partition, and the counts are exact, which meets any
  error bound.
* Song hotness is learned with a random forest (Spark ML, trained on the executors).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.session import written
from tunegraph.sources.tables import NUMERIC_FEATURES, artist_terms, numeric_features, songs

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-artist sketch.
DISTINCT_RSD = 0.005
# Report terms holding at least this share of the term rows.
FREQUENT_SHARE = 0.0075

MODEL_INPUTS = ["duration", "loudness", "tempo", "artist_familiarity", "artist_hotness"]


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 1%..99% of every numeric song feature, with the exact count of values."""
    s = numeric_features(songs(spark, data_dir), NUMERIC_FEATURES, require_all=False)
    aggs = []
    for c in NUMERIC_FEATURES:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(c, QUANTILES, QUANTILE_ACCURACY).alias(f"{c}__q")]
    wide = s.agg(*aggs)
    per_feature = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__q").alias("values")) for c in NUMERIC_FEATURES])).alias("f")
    rows = wide.select(per_feature).select("f.*")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return rows.select("feature", "n", F.explode(F.arrays_zip(qs.alias("q"),
                                                             F.col("values").alias("value")))
                       .alias("z")) \
        .select("feature", F.col("z.q").alias("q"), "n", F.col("z.value").alias("value")) \
        .filter(F.col("value").isNotNull())


def approx_artists_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists per term."""
    t = artist_terms(spark, data_dir).filter(F.col("term").isNotNull())
    return t.groupBy("term").agg(
        F.approx_count_distinct("artist_id", DISTINCT_RSD).cast("long").alias("artists_estimate"))


def approx_top_terms(spark: SparkSession, data_dir: str,
                     share: float = FREQUENT_SHARE) -> DataFrame:
    """Terms holding at least ``share`` of the non-null term rows, with their row counts."""
    t = artist_terms(spark, data_dir).filter(F.col("term").isNotNull())
    counts = t.groupBy("term").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = t.count()
    return counts.filter(F.col("rows_estimate") >= F.lit(total * share))


def usable_rows(song_info: DataFrame) -> DataFrame:
    """Rows with all fields of the model, as a table of numbers.

    Training reads its rows several times, and text fields are slow to parse. Rows are dropped
    once parsed: a filter on the text would parse every field again.
    """
    fields = MODEL_INPUTS + ["song_hotness"]
    return written(numeric_features(song_info, fields, ["track_id"], require_all=False), "model-rows").dropna(subset=fields)


def _is_held_out() -> "F.Column":
    """Rows whose track_id ends in 0, 1, 2 or 3 are kept out of learning."""
    return F.coalesce(F.substring("track_id", -1, 1).isin("0", "1", "2", "3"), F.lit(False))


def held_out(df: DataFrame) -> DataFrame:
    return df.filter(_is_held_out())


def learning(df: DataFrame) -> DataFrame:
    return df.filter(~_is_held_out())


def fit_hotness_model(train: DataFrame, seed: int = 7):
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="song_hotness",
                                   numTrees=50, maxDepth=6, seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(train)


def song_hotness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of song hotness from the other numeric fields."""
    rows = usable_rows(songs(spark, data_dir))
    model = fit_hotness_model(learning(rows))
    pred = model.transform(held_out(rows))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return pred.select("track_id", "song_hotness", clipped.alias("predicted"))
