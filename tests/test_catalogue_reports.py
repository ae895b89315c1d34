"""Catalogue reports against their reference SQL on the sf0.01 tables."""

import pytest

from cinemetric.plans import catalogue

REPORTS = [
    "clean_catalog",
    "cleaning_audit",
    "missing_value_profile",
    "summary_statistics",
    "explode_genres",
    "genre_volume",
    "genre_ratings",
    "rare_genre_tags",
    "genre_year_trend",
    "top_movies_per_genre",
    "genre_tag_variants",
    "genre_volume_lenient",
    "country_ratings",
    "director_ratings",
    "yearly_rating_trend",
    "top_rated_movies",
    "top_rated_per_year",
    "top_movies_per_country",
    "duplicate_movie_report",
    "genre_score_histogram",
    "genre_pair_affinity",
    "genre_report_comparison",
]


def test_spellings_with_a_final_sigma_or_a_long_s_are_variants(spark):
    genres = "ΟΔΟΣ/οδοσ/οδος/ſo/SO/other"
    rows = spark.createDataFrame([(1, 2000.0, 5.0, genres)], "movie_id long, year double, rating_score double, genres string")
    for name in catalogue.CATALOGUE_COLUMNS:
        if name not in rows.columns:
            rows = rows.selectExpr("*", f"cast(null as string) as {name}")
    got = {r.normalized: r.rows for r in catalogue.genre_tag_variants(rows).collect()}
    assert got == {"οδοσ": 3, "so": 2}
