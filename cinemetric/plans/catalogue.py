"""Catalogue reports: cleaning, genre/country/director rollups, yearly trend, rankings.

Input is the raw catalogue (``movie_catalog``): movie_id, title, original_title, year,
rating_score, rating_count, collect_count, genres, countries, directors, summary.
Reports read the clean rows of :func:`clean_catalog`; genre reports read its exploded
form, :func:`explode_genres`. Every order that picks rows (top-k) is made total with
``movie_id`` ascending, nulls last, so results do not change between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.text import split_tokens, strip_unicode, trim_ascii
from cinemetric.operators.aggregates import (
    audit,
    count_and_mean,
    min_support as having_at_least,
    missing_counts,
    summarize,
)
from cinemetric.operators.cleaning import (
    UNKNOWN,
    at_least,
    clean_catalogue,
    exclude,
    keep_clean_predicate,
    require,
    within,
)
from cinemetric.operators.frequent_sets import frequent_sets
from cinemetric.operators.ranking import top, top_per_group
from cinemetric.operators.similar_sets import most_similar
from cinemetric.operators.tags import explode_tags
from cinemetric.session import new_run_dir, save_table
from cinemetric.sources.tables import read_table

CATALOGUE = "movie_catalog"
CATALOGUE_COLUMNS = (
    "movie_id", "title", "original_title", "year", "rating_score", "rating_count",
    "collect_count", "genres", "countries", "directors", "summary",
)
NUMERIC_SUMMARY_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")


def best_first() -> list[Column]:
    """Score, then votes, both descending; movie_id ascending with nulls last breaks ties."""
    return [
        F.col("rating_score").desc(),
        F.col("rating_count").desc(),
        F.col("movie_id").asc_nulls_last(),
    ]


# ---------------------------------------------------------------- cleaning and profile


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Rows with a usable year and a score in [0, 10], text defaults filled, year as int."""
    return clean_catalogue(raw.select(*CATALOGUE_COLUMNS))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows before cleaning, after it, and removed: one scan, one row."""
    return audit(raw, keep_clean_predicate())


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column in one row (null/NaN for doubles, null/blank otherwise)."""
    return missing_counts(raw)


def summary_statistics(raw: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of the numeric clean columns, one row each."""
    return summarize(clean_catalog(raw), NUMERIC_SUMMARY_COLUMNS)


def catalog_preview(raw: DataFrame, n: int = 5, width: int = 60) -> DataFrame:
    """``n`` rows with every string cut to its first ``width`` characters."""
    cut = [
        F.substring(F.col(f.name), 1, width).alias(f.name)
        if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in raw.schema.fields
    ]
    return raw.limit(n).select(*cut)


def duplicate_movie_report(raw: DataFrame) -> DataFrame:
    """Movie ids listed more than once, with their row count and number of distinct versions.

    Ids listed twice or more are found first from the id column alone; only their rows
    (a semi-join, which adaptive execution can broadcast once it has measured the id
    list) are then grouped by the full row to count distinct versions (null equals
    null, NaN equals NaN in grouping). Every step aggregates partially before its
    shuffle, so an id with a huge number of copies stays cheap, and long synopses of
    movies listed once never cross the network.
    """
    keyed = raw.filter(F.col("movie_id").isNotNull())
    repeated = keyed.groupBy("movie_id").count().filter(F.col("count") >= 2).select("movie_id")
    rows = keyed.select(*CATALOGUE_COLUMNS).join(repeated, "movie_id", "left_semi")
    versions = rows.groupBy(*CATALOGUE_COLUMNS).count()
    return versions.groupBy("movie_id").agg(
        F.sum("count").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )


# ---------------------------------------------------------------- genre reports


def explode_genres(raw: DataFrame) -> DataFrame:
    """One row per '/'-separated genre token of each clean row, trimmed of ASCII spaces."""
    clean = clean_catalog(raw).select(
        "movie_id", "title", "year", "rating_score", "rating_count", "genres"
    )
    return explode_tags(clean, "genres", "genre")


def genre_pair_affinity(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """Pairs of genres that at least ``min_support`` movies carry together, with lift and mean score.

    Lift is how many times more movies carry both than would if genres were independent.
    A movie carries the distinct genres of all its rows and has the mean score of its
    rows, so repeated rows count once. Movies with their genres are written once, since
    pairs, single genres and the total are all counted from them.
    """
    named = explode_genres(raw).filter(F.col("movie_id").isNotNull())
    carried = named.filter(~F.col("genre").isin("", UNKNOWN)).select("movie_id", "genre").distinct()
    scores = clean_catalog(raw).groupBy("movie_id").agg(F.avg("rating_score").alias("score"))
    movies = carried.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("genres")).join(scores, "movie_id")
    movies = save_table(movies, f"{new_run_dir(raw.sparkSession, 'genre-pairs')}/movies")
    pairs = (
        movies.select("score", "genres", F.posexplode("genres").alias("at", "genre_a"))
        .select("score", "genre_a", F.explode(F.expr("slice(genres, at + 2, size(genres))")).alias("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("score").alias("avg_rating"))
        .filter(F.col("movie_count") >= min_support)
    )
    single = movies.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    everything = movies.select(F.count(F.lit(1))).scalar()
    counted = pairs.join(single.toDF("genre_a", "n_a"), "genre_a").join(single.toDF("genre_b", "n_b"), "genre_b")
    lift = F.col("movie_count") * everything / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("genre_a", "genre_b", "movie_count", lift.alias("lift"), "avg_rating")


def genre_volume(raw: DataFrame) -> DataFrame:
    """Tag count and mean score for every genre, largest first."""
    return count_and_mean(explode_genres(raw), ["genre"]).orderBy(
        F.col("movie_count").desc(), F.col("genre")
    )


def genre_ratings(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """Genres with at least ``min_support`` tagged rows, best mean first."""
    return best_genres(count_and_mean(explode_genres(raw), ["genre"]), min_support)


def best_genres(volume: DataFrame, min_support: int = 20) -> DataFrame:
    """:func:`genre_ratings` from a genre volume that is already there."""
    return having_at_least(volume, "movie_count", min_support).orderBy(F.col("avg_rating").desc(), F.col("genre"))


def rare_genre_tags(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """Genres below ``min_support`` rows: the long tail and dirty variants."""
    counts = explode_genres(raw).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))
    return counts.filter(F.col("movie_count") < min_support).orderBy("movie_count", "genre")


def genre_year_trend(raw: DataFrame, lo: int = 1980, hi: int = 2025) -> DataFrame:
    """Tag count and mean score per genre and year within [lo, hi]."""
    rows = within(explode_genres(raw), "year", lo, hi)
    return count_and_mean(rows, ["genre", "year"]).orderBy("genre", "year")


def top_movies_per_genre(raw: DataFrame, min_votes: int = 5000, k: int = 5) -> DataFrame:
    """The ``k`` best rows per genre among rows with ``min_votes`` votes, unknown genre excluded.

    Filters run before ranking; the vote filter reaches the Parquet scan.
    """
    rows = exclude(at_least(explode_genres(raw), "rating_count", min_votes), "genre", UNKNOWN)
    ranked = top_per_group(rows, ["genre"], best_first(), k, "rank_in_genre")
    return ranked.select(
        "genre", "title", "year", "rating_score", "rating_count", "rank_in_genre"
    ).orderBy("genre", "rank_in_genre")


def genre_tag_variants(raw: DataFrame) -> DataFrame:
    """Genre spellings that differ only in case or surrounding Unicode whitespace."""
    # Letters with two lower-case forms, such as the sigma at a word's end, count as one.
    folded = F.translate(F.lower(strip_unicode(F.col("genre"))), "ςſ", "σs")
    rows = explode_genres(raw).withColumn("normalized", folded)
    # Distinct spellings first, so the variant list is built from one row per spelling.
    spellings = rows.groupBy("normalized", "genre").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("genre")).alias("variants"),
            F.sum("n").alias("rows"),
        )
        .filter(F.size("variants") >= 2)
        .orderBy("normalized")
    )


def genre_rating_quantiles_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact tag count and approximate median and 90th percentile of scores per genre."""
    return explode_genres(raw).groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.percentile_approx("rating_score", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rating_score", 0.9, accuracy).alias("p90"),
    )


def genre_distinct_movies_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null movie ids per genre (HyperLogLog++, relative error ``rsd``)."""
    return explode_genres(raw).groupBy("genre").agg(
        F.approx_count_distinct("movie_id", rsd).alias("movies")
    )


def genre_score_histogram(raw: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per genre and score band of ``width`` (band_start = floor(score / width) * width).

    A score of exactly 10 falls in the last band below it, so bands stay within [0, 10].
    """
    rows = explode_genres(raw)
    band = F.least(F.floor(F.col("rating_score") / F.lit(width)), F.lit(int(10 / width) - 1)) * F.lit(width)
    return (
        rows.groupBy("genre", band.cast("double").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy("genre", "band_start")
    )


def genre_volume_lenient(raw: DataFrame) -> DataFrame:
    """Genre volume under lenient rules: no score range check, Unicode-stripped tags,
    counts of non-null movie ids, mean over all rows of the tag."""
    rows = require(raw.select("movie_id", "year", "rating_score", "genres"), ["year", "rating_score"])
    rows = rows.fillna({"genres": UNKNOWN})
    tags = explode_tags(rows, "genres", "genre", clean=strip_unicode)
    return count_and_mean(tags, ["genre"], count_of="movie_id").orderBy(
        F.col("movie_count").desc(), F.col("genre")
    )


def genre_report_comparison(raw: DataFrame) -> DataFrame:
    """Why :func:`genre_volume` and :func:`genre_volume_lenient` count different numbers of movies in a genre.

    One row per genre of either report with both counts and the tag occurrences behind the
    difference: scores out of range that only the lenient report counts, rows without an id that only
    the other one counts, and tags that the two trim to different genres. ``script_count =
    cluster_count + out_of_range - no_id + moved_in - moved_out``.
    """
    rows = require(raw.select("movie_id", "year", "rating_score", "genres"), ["year", "rating_score"]).fillna({"genres": UNKNOWN})
    tokens = rows.select("movie_id", F.col("rating_score").between(0, 10).alias("in_range"), F.explode(split_tokens(F.col("genres"))).alias("token"))
    has_id, in_range = F.col("movie_id").isNotNull(), F.col("in_range")
    cluster, script = trim_ascii(F.col("token")), strip_unicode(F.col("token"))
    moved = has_id & in_range & (cluster != script)

    def part(genre: Column, present: Column, **counts: Column) -> Column:
        names = ("cluster_count", "script_count", "out_of_range", "no_id", "moved_in", "moved_out")
        return F.when(present, F.struct(genre.alias("genre"), *[counts.get(n, F.lit(False)).cast("bigint").alias(n) for n in names]))

    sides = F.array_compact(
        F.array(
            part(cluster, in_range, cluster_count=F.lit(True), no_id=~has_id, moved_out=moved),
            part(script, F.lit(True), script_count=has_id, out_of_range=has_id & ~in_range, moved_in=moved),
        )
    )
    counted = tokens.select(F.explode(sides).alias("side")).select("side.*")
    return counted.groupBy("genre").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]])


# ---------------------------------------------------------------- movies by their tags

TAG_KINDS = {"genre": "genres", "country": "countries", "director": "directors"}


def movie_tags(raw: DataFrame, kinds: tuple[str, ...] = tuple(TAG_KINDS)) -> DataFrame:
    """``(movie_id, tags, score)`` of every movie: its distinct tags, such as ``genre:X``, and the mean score of its rows.

    Tags come from all clean rows of a movie, without empty and unknown ones. Rows with the same
    tags are merged before the shuffle, so a movie listed very often costs little.
    """

    def tokens(kind: str) -> Column:
        named = F.filter(F.transform(split_tokens(F.col(TAG_KINDS[kind])), trim_ascii), lambda t: ~t.isin("", UNKNOWN))
        return F.transform(named, lambda t: F.concat(F.lit(f"{kind}:"), t))

    rows = clean_catalog(raw).where("movie_id is not null").select("movie_id", "rating_score", F.array_distinct(F.concat(*map(tokens, kinds))).alias("tags"))
    return rows.groupBy("movie_id").agg(F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"), F.avg("rating_score").alias("score"))


def similar_movies(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` movies that share the largest part of their genres, countries and directors with each movie."""
    found = most_similar(movie_tags(raw).select(F.col("movie_id").alias("id"), F.col("tags").alias("features")), k)
    return found.withColumnsRenamed({"id": "movie_id"})


def frequent_tag_sets(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """Every combination of genres, countries and directors that ``min_support`` movies share, with their mean score."""
    sets = frequent_sets(movie_tags(raw).select("tags", F.col("score").alias("value")), min_support)
    return sets.withColumnsRenamed({"row_count": "movie_count", "mean": "avg_rating"})


# ---------------------------------------------------------------- other groupings


def _split_ratings(raw: DataFrame, source: str, name: str, min_support: int) -> DataFrame:
    rows = clean_catalog(raw).select("rating_score", source)
    stats = count_and_mean(explode_tags(rows, source, name), [name])
    return having_at_least(stats, "movie_count", min_support).orderBy(
        F.col("avg_rating").desc(), F.col(name)
    )


def country_ratings(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """Row count and mean score per production country with at least ``min_support`` rows."""
    return _split_ratings(raw, "countries", "country", min_support)


def director_ratings(raw: DataFrame, min_support: int = 20) -> DataFrame:
    """Row count and mean score per director with at least ``min_support`` rows."""
    return _split_ratings(raw, "directors", "director", min_support)


def yearly_rating_trend(raw: DataFrame, lo: int = 1980, hi: int = 2025) -> DataFrame:
    """Movies and mean score per year in [lo, hi], by year; empty years are absent."""
    rows = within(clean_catalog(raw), "year", lo, hi)
    return count_and_mean(rows, ["year"]).orderBy("year")


def top_rated_movies(raw: DataFrame, min_votes: int = 10000, k: int = 10) -> DataFrame:
    """The ``k`` best clean rows with at least ``min_votes`` votes, numbered by position."""
    rows = at_least(clean_catalog(raw), "rating_count", min_votes)
    return top(rows, best_first(), k, "position").select(
        "position", "title", "year", "rating_score", "rating_count", "genres"
    )


def top_rated_per_year(raw: DataFrame, min_votes: int = 5000, k: int = 5) -> DataFrame:
    """The ``k`` best clean rows of each year among rows with ``min_votes`` votes."""
    rows = at_least(clean_catalog(raw), "rating_count", min_votes)
    ranked = top_per_group(rows, ["year"], best_first(), k, "rank_in_year")
    return ranked.select(
        "year", "rank_in_year", "movie_id", "title", "rating_score", "rating_count"
    ).orderBy("year", "rank_in_year")


def top_movies_per_country(raw: DataFrame, min_votes: int = 5000, k: int = 5) -> DataFrame:
    """The ``k`` best rows per country among rows with ``min_votes`` votes, unknown excluded."""
    rows = at_least(clean_catalog(raw), "rating_count", min_votes)
    rows = exclude(explode_tags(rows, "countries", "country"), "country", UNKNOWN)
    ranked = top_per_group(rows, ["country"], best_first(), k, "rank_in_country")
    return ranked.select(
        "country", "rank_in_country", "movie_id", "title", "rating_score", "rating_count"
    ).orderBy("country", "rank_in_country")


# ---------------------------------------------------------------- table runners


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOGUE)


def run_clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the catalogue and write the clean table below the shared folder."""
    return save_table(clean_catalog(_raw(spark, base_dir)), f"{new_run_dir(spark, 'clean-catalog')}/clean")


def run_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning_audit(_raw(spark, base_dir))


def run_missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_value_profile(_raw(spark, base_dir))


def run_summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_statistics(_raw(spark, base_dir))


def run_catalog_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_preview(_raw(spark, base_dir))


def run_duplicate_movie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_movie_report(_raw(spark, base_dir))


def run_explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_genres(_raw(spark, base_dir))


def run_genre_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_volume(_raw(spark, base_dir))


def run_genre_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_ratings(_raw(spark, base_dir))


def run_rare_genre_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return rare_genre_tags(_raw(spark, base_dir))


def run_genre_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_year_trend(_raw(spark, base_dir))


def run_top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movies_per_genre(_raw(spark, base_dir))


def run_genre_tag_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_tag_variants(_raw(spark, base_dir))


def run_genre_rating_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_rating_quantiles_approx(_raw(spark, base_dir))


def run_genre_distinct_movies_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_distinct_movies_approx(_raw(spark, base_dir))


def run_genre_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_score_histogram(_raw(spark, base_dir))


def run_genre_volume_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_volume_lenient(_raw(spark, base_dir))


def run_country_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_ratings(_raw(spark, base_dir))


def run_director_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return director_ratings(_raw(spark, base_dir))


def run_yearly_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_rating_trend(_raw(spark, base_dir))


def run_top_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_movies(_raw(spark, base_dir))


def run_top_rated_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_per_year(_raw(spark, base_dir))


def run_top_movies_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_movies_per_country(_raw(spark, base_dir))


def run_genre_pair_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_pair_affinity(read_table(spark, base_dir, CATALOGUE))


def run_similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_movies(_raw(spark, base_dir))


def run_frequent_tag_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_tag_sets(_raw(spark, base_dir))


def run_genre_report_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_report_comparison(_raw(spark, base_dir))
