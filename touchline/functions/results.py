"""Expressions for interpreting full-time result codes and validating match rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes in class label order, which is also the tie-break order.
OUTCOMES = ("A", "D", "H")
WINNING_CODE = {"home": "H", "away": "A"}
PROBABILITY_COLUMN_BY_OUTCOME = {"H": "p_home", "D": "p_draw", "A": "p_away"}
PROBABILITY_COLUMNS = tuple(PROBABILITY_COLUMN_BY_OUTCOME.values())

REJECT_REASONS = ("bad_date", "no_result", "unknown_result", "bad_teams")


def points(venue: str) -> Column:
    """Return league points for the team at ``venue``: 3 for a win, 1 for a draw, 0 for any other code."""
    result = F.col("ftr")
    return F.when(result == WINNING_CODE[venue], 3).when(result == "D", 1).otherwise(0)


def home_score() -> Column:
    """Return the home team's Elo score: 1 for a win, 0.5 for a draw, 0 for a loss."""
    result = F.col("ftr")
    return F.when(result == "H", 1.0).when(result == "D", 0.5).when(result == "A", 0.0)


def is_clean() -> Column:
    """Return true if a row has a date, a valid result and two distinct teams; otherwise false or null."""
    return (
        F.col("match_date").isNotNull()
        & F.col("ftr").isin(*OUTCOMES)
        & (F.col("home_team") != F.col("away_team"))
    )


def reject_reason() -> Column:
    """Return the first of ``REJECT_REASONS`` that applies to a row, or null if the row is valid."""
    return (
        F.when(is_clean(), F.lit(None))
        .when(F.col("match_date").isNull(), "bad_date")
        .when(F.col("ftr").isNull(), "no_result")
        .when(~F.col("ftr").isin(*OUTCOMES), "unknown_result")
        .otherwise("bad_teams")
    )


def count_outcome(code: str) -> Column:
    """Count the rows in a group with the given result code."""
    return F.count_if(F.col("ftr") == code)


def class_counts() -> Column:
    """Aggregate the row count per result into a ``class_counts`` array, in class label order."""
    return F.array(*map(count_outcome, OUTCOMES)).alias("class_counts")


def argmax_outcome(away: Column, draw: Column, home: Column) -> Column:
    """Return the result code with the highest value, or null if all are null. Ties go to A, then D."""
    max_value = F.greatest(away, draw, home)
    return (
        F.when(away == max_value, "A")
        .when(draw == max_value, "D")
        .when(home == max_value, "H")
    )


def class_index() -> Column:
    """Return the result's index in ``OUTCOMES``, which the models use as the class label."""
    return (home_score() * 2).cast("int")


def predicted_outcome() -> Column:
    """Return the most probable result code for a scored row."""
    return argmax_outcome(
        *(F.col(PROBABILITY_COLUMN_BY_OUTCOME[code]) for code in OUTCOMES)
    )


def predicted_winner() -> Column:
    """Return the name of the predicted winner of a scored fixture, or ``Draw``."""
    outcome = predicted_outcome()
    return (
        F.when(outcome == "A", F.col("away_team"))
        .when(outcome == "D", "Draw")
        .when(outcome == "H", F.col("home_team"))
    )
