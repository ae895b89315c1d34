"""Score prediction is judged on held-out movies against predicting the training mean."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetric.plans import prediction
from cinemetric.plans.catalogue import movie_tags
from cinemetric.sources.tables import read_table


def test_beats_mean_baseline_on_held_out_movies(spark, sf001):
    raw = read_table(spark, sf001, "movie_catalog")
    preds = prediction.rating_prediction(raw).cache()
    movies = prediction.movie_features(raw)
    assert preds.count() == movies.count()
    assert preds.filter((F.col("predicted_score") < 0) | (F.col("predicted_score") > 10)).count() == 0
    report = prediction.holdout_report(raw, preds)
    assert report["model_rmse"] <= 0.95 * report["baseline_rmse"], report


def test_scores_of_held_out_movies_do_not_change_predictions(spark, sf0001):
    raw = read_table(spark, sf0001, "movie_catalog")
    other = raw.withColumn("rating_score", F.when(F.pmod("movie_id", F.lit(5)) == 0, F.lit(1.0)).otherwise(F.col("rating_score")))
    clean = lambda rows: rows.where("rating_score > 0 and rating_score <= 10 and not isnan(rating_score)")
    first, second = (dict(prediction.rating_prediction(clean(rows)).collect()) for rows in (raw, other))
    assert first and all(second[i] == pytest.approx(score) for i, score in first.items())


def test_tag_effects_solve_the_normal_equations(spark, sf001):
    raw = read_table(spark, sf001, "movie_catalog")
    movies = [(r.tags, r.score) for r in movie_tags(raw, ("genre", "country")).collect()]
    counts = Counter(tag for tags, _ in movies for tag in tags)
    names = sorted(tag for tag, n in counts.items() if n >= 20)
    table = np.array([[1.0, *(tag in tags for tag in names)] for tags, _ in movies])
    penalty = np.diag([0.0, *[1.0] * len(names)])
    effects = np.linalg.solve(table.T @ table + penalty, table.T @ np.array([score for _, score in movies]))[1:]
    got = {f"{r.kind}:{r.tag}": (r.movie_count, r.effect) for r in prediction.run_tag_rating_effects(spark, sf001).collect()}
    assert got == {tag: (counts[tag], pytest.approx(effect, abs=0.001)) for tag, effect in zip(names, effects)}
    assert prediction.tag_rating_effects(raw.limit(5)).count() == 0
