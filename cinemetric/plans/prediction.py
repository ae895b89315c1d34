"""Score prediction: learn a movie's mean score from its tags, year and vote count.

Training data are the clean catalogue rows with a positive score and a movie id; a
movie's target is the mean score of its rows and its features come from its most
voted row. The model is linear: a movie's score is the mean of its genres' effects
(genre indicators by hash, so that rare genres count too, scaled to sum to one by an L1
Normalizer) plus smooth terms in year and log votes (each with its square).
Countries and directors were tried and left out: they add noise, not accuracy, on the
catalogue. Ridge regression (Spark ML LinearRegression), its strength chosen by 3-fold
cross-validation, is fitted on the training movies only; movies whose id is a
multiple of 5 are held out and only scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.text import split_tokens, strip_unicode
from cinemetric.plans.catalogue import CATALOGUE, clean_catalog, movie_tags
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

HOLDOUT_MODULUS = 5


def _tokens(col: str) -> F.Column:
    return F.filter(
        F.transform(split_tokens(F.col(col), "/"), lambda t: F.lower(strip_unicode(t))),
        lambda t: t != "",
    )


def movie_features(raw: DataFrame) -> DataFrame:
    """One row per movie id: target (mean score), features of its most voted row, holdout flag."""
    rows = clean_catalog(raw).filter((F.col("rating_score") > 0) & F.col("movie_id").isNotNull())
    best = F.max_by(
        F.struct("genres", "year", "rating_count"),
        F.coalesce(F.col("rating_count"), F.lit(-1)),
    )
    per_movie = rows.groupBy("movie_id").agg(F.avg("rating_score").alias("target"), best.alias("f"))
    year = (F.least(F.greatest(F.col("f.year"), F.lit(1900)), F.lit(2030)) - F.lit(2000)) / F.lit(30.0)
    votes = (F.log1p(F.coalesce(F.col("f.rating_count"), F.lit(0)).cast("double")) - F.lit(6.0)) / F.lit(3.0)
    return per_movie.select(
        "movie_id",
        "target",
        _tokens("f.genres").alias("genre_tokens"),
        year.alias("year_c"),
        (year * year).alias("year_c2"),
        votes.alias("votes_c"),
        (votes * votes).alias("votes_c2"),
        (F.pmod(F.col("movie_id"), F.lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
    )


# Places for genres; two genres seldom share one, as there are far fewer of them.
GENRE_PLACES = 2048
REG_GRID = (0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3)


def prediction_pipeline(reg: float = 0.001) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="genre_tokens", outputCol="genre_hits", binary=True, numFeatures=GENRE_PLACES),
            Normalizer(inputCol="genre_hits", outputCol="genre_mix", p=1.0),
            VectorAssembler(
                inputCols=["genre_mix", "year_c", "year_c2", "votes_c", "votes_c2"],
                outputCol="features",
            ),
            LinearRegression(
                featuresCol="features", labelCol="target", predictionCol="prediction",
                regParam=reg, elasticNetParam=0.0, standardization=False,
            ),
        ]
    )


def rating_prediction(raw: DataFrame) -> DataFrame:
    """Predicted score in [0, 10] for every movie, held-out ones included."""
    movies = movie_features(raw)
    pipeline = prediction_pipeline()
    regression = pipeline.getStages()[-1]
    search = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(REG_GRID)).build(),
        evaluator=RegressionEvaluator(labelCol="target", predictionCol="prediction", metricName="rmse"),
        numFolds=3,
        parallelism=4,
        seed=11,
    )
    model = search.fit(movies.filter(~F.col("held_out"))).bestModel
    scored = model.transform(movies)
    return scored.select(
        "movie_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0)).alias("predicted_score")
    )


def holdout_report(raw: DataFrame, predictions: DataFrame) -> dict[str, float]:
    """Held-out RMSE of the predictions and of predicting the training mean."""
    movies = movie_features(raw)
    train_mean = movies.filter(~F.col("held_out")).agg(F.avg("target")).first()[0]
    held = movies.filter(F.col("held_out")).join(predictions, "movie_id")
    ev = RegressionEvaluator(labelCol="target", predictionCol="predicted_score", metricName="rmse")
    model_rmse = ev.evaluate(held)
    base_rmse = ev.evaluate(held.withColumn("predicted_score", F.lit(train_mean)))
    return {"model_rmse": model_rmse, "baseline_rmse": base_rmse}


def tag_rating_effects(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """How much each genre and country raises or lowers a movie's score, its other tags held equal.

    A ridge regression of every movie's score on its tags: it minimises the squared errors plus
    the squared effects. Tags of fewer than ``min_support`` movies are ignored. The driver holds
    one number for each of the others.
    """
    movies = save_table(movie_tags(raw, ("genre", "country")), f"{new_run_dir(raw.sparkSession, 'tag-effects')}/movies")
    schema = "tag string, effect double"
    counts = movies.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("movie_count")).where(F.col("movie_count") >= min_support)
    kinds = F.split("tag", ":", 2)
    tags = counts.count()
    effects = movies.sparkSession.createDataFrame([], schema)
    if tags:
        chosen = CountVectorizer(inputCol="tags", outputCol="features", binary=True, minDF=float(min_support), vocabSize=tags).fit(movies)
        # Spark weighs the penalty against mean squared errors of scores that it scales to a deviation of 1.
        scores = movies.agg(F.count(F.lit(1)).alias("count"), F.stddev_pop("score").alias("spread")).first()
        line = LinearRegression(labelCol="score", regParam=scores["spread"] / scores["count"], elasticNetParam=0.0, standardization=False, tol=1e-9, maxIter=1000)
        fitted = line.fit(chosen.transform(movies)).coefficients
        effects = movies.sparkSession.createDataFrame(list(zip(chosen.vocabulary, map(float, fitted))), schema)
    return counts.join(effects, "tag").select(kinds[0].alias("kind"), kinds[1].alias("tag"), "movie_count", "effect")


def run_tag_rating_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_rating_effects(read_table(spark, base_dir, CATALOGUE))


def run_rating_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_prediction(read_table(spark, base_dir, CATALOGUE))
