"""Settings for ratings, form and player models, with helpers to track which settings produced an output."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.players import TEST_SEASON, TRAIN_SEASON
from touchline.operators.elo import RULE_COLUMNS, STANDARD_RULE, EloRule
from touchline.operators.form import FORM_SPAN
from touchline.operators.players import MIN_MINUTES
from touchline.sources.store import Commit, Snapshot, TableStore


@dataclass(frozen=True)
class FeatureSettings:
    """Elo parameters and the number of matches in a team's rolling form window."""

    k_factor: int = STANDARD_RULE.k_factor
    home_advantage: int = STANDARD_RULE.home_advantage
    form_span: int = FORM_SPAN

    @property
    def rule(self) -> EloRule:
        """The Elo parameters as the ``EloRule`` that the operators expect."""
        return EloRule(self.k_factor, self.home_advantage)

    def stamp(self, league_rules: DataFrame | None = None) -> dict[str, Any]:
        """Return a comparable fingerprint of the settings, including a checksum of any per-league overrides."""
        if league_rules is None:
            return asdict(self)
        defaults = {name: getattr(self, name) for name in RULE_COLUMNS}
        rule_col = F.array(*RULE_COLUMNS).cast("array<double>")
        overrides = league_rules.fillna(defaults).filter(
            rule_col != F.lit([float(value) for value in defaults.values()])
        )
        n_leagues, checksum = overrides.agg(
            F.count("*"), F.bit_xor(F.xxhash64("league", rule_col))
        ).first()
        return asdict(self) | (
            {"leagues_with_own_rule": n_leagues, "checksum": checksum}
            if n_leagues
            else {}
        )


@dataclass(frozen=True)
class PlayerSettings:
    """Minimum minutes for a regular player, and the first season of the train and test season pairs."""

    min_minutes: int = MIN_MINUTES
    train_season: str = TRAIN_SEASON
    test_season: str = TEST_SEASON


def record_feature_settings(
    commit: Commit, output_name: str, settings_stamp: dict[str, Any]
) -> None:
    """Record the feature settings used to build a table or model, in the commit that stores it."""
    commit.note(f"{output_name} settings", settings_stamp)


def get_settings_stamp(
    store: TableStore | Snapshot, output_name: str
) -> dict[str, Any]:
    """Return the settings stamp recorded for a table or model, falling back to that of the default settings."""
    return store.noted(f"{output_name} settings") or FeatureSettings().stamp()
