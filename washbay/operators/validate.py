"""Validation of rating events: the first failing check names the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washbay.operators.lookup import flag_known

REASONS = ("missing_movie", "unknown_movie", "bad_rating", "watched_after_rating")


def valid_rating(rating: Column, lowest: float = 0.5, highest: float = 10.0, step: float = 0.5) -> Column:
    """Whether a rating is present and on the ``step`` grid within ``lowest..highest``."""
    on_grid = (rating / F.lit(step)) == F.floor(rating / F.lit(step))
    return F.coalesce(~F.isnan(rating) & rating.between(lowest, highest) & on_grid, F.lit(False))


def rating_checks(
    ratings: DataFrame,
    movies: DataFrame,
    lowest: float = 0.5,
    highest: float = 10.0,
    step: float = 0.5,
) -> DataFrame:
    """Ratings with a ``reason`` column, NULL for events that pass every check.

    Checks in order: the film is named, the film exists in the catalogue, the rating is
    present and on the ``step`` grid within ``lowest..highest``, and the film was not
    watched after the calendar date of the rating.
    """
    flagged = flag_known(ratings, movies, "movie_id", "__film_known")
    reason = (
        F.when(F.col("movie_id").isNull(), F.lit("missing_movie"))
        .when(~F.col("__film_known"), F.lit("unknown_movie"))
        .when(~valid_rating(F.col("rating"), lowest, highest, step), F.lit("bad_rating"))
        .when(F.col("watched_on") > F.to_date(F.col("rated_at")), F.lit("watched_after_rating"))
    )
    return flagged.withColumn("reason", reason).drop("__film_known")
