"""Convert bookmaker odds to implied probabilities and benchmark the outcome model against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.csv_text import parse_decimal
from touchline.functions.results import PROBABILITY_COLUMNS
from touchline.models import evaluation
from touchline.schemas import LINE_KEY
from touchline.sources import season_files

# CSV headers of the decimal odds for a home win, a draw and an away win.
ODDS_HEADERS = ("OddsH", "OddsD", "OddsA")


def compute_implied_probabilities(
    files_df: DataFrame, headers: Sequence[str] = ODDS_HEADERS
) -> DataFrame:
    """Return the ``market`` probabilities and bookmaker ``margin`` for each line whose three odds all exceed 1.

    The reciprocals of the odds sum to 1 plus the margin, which is removed by proportional normalisation.
    """
    raw_odds_df = season_files.read_columns(
        files_df, dict(zip(PROBABILITY_COLUMNS, headers, strict=True))
    )
    odds_df = raw_odds_df.select(
        *LINE_KEY,
        *(parse_decimal(F.col(name)).alias(name) for name in PROBABILITY_COLUMNS),
    )
    implied_total = sum(1 / F.col(name) for name in PROBABILITY_COLUMNS)
    market_probs = F.struct(
        *(
            F.try_divide(1 / F.col(name), implied_total).alias(name)
            for name in PROBABILITY_COLUMNS
        )
    )
    valid_df = odds_df.dropna().filter(F.least(*PROBABILITY_COLUMNS) > 1)
    return valid_df.select(
        *LINE_KEY, market_probs.alias("market"), (implied_total - 1).alias("margin")
    )


def compare_with_market(predictions_df: DataFrame, market_df: DataFrame) -> DataFrame:
    """Compare the log loss and accuracy of the model and the market per league, on matches that have odds."""
    probs_by_source = {
        "model": F.when(F.col("market").isNotNull(), F.struct(*PROBABILITY_COLUMNS)),
        "market": F.col("market"),
    }
    source_structs = [
        F.struct(F.lit(source).alias("judge"), probs.alias("view"))
        for source, probs in probs_by_source.items()
    ]
    return (
        predictions_df.join(market_df, list(LINE_KEY), "left")
        .select("league", "ftr", F.inline(F.array(*source_structs)))
        .select("league", "ftr", "judge", "view.*")
        .groupBy("league")
        .pivot("judge", list(probs_by_source))
        .agg(
            F.count("ftr").alias("n_test"),
            F.count("p_home").alias("n_priced"),
            evaluation.log_loss().alias("log_loss"),
            evaluation.accuracy().alias("accuracy"),
        )
        .select(
            "league",
            *(F.col(f"model_{name}").alias(name) for name in ("n_test", "n_priced")),
            *(
                f"{source}_{metric}"
                for metric in ("log_loss", "accuracy")
                for source in probs_by_source
            ),
        )
    )
