"""Point-in-time snapshots of the billing data, for training and backtesting without leakage."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, to_date, zeroifnull

from subtally.functions.dates import to_utc, instant, month_start_at, plus_days
from subtally.operators.joins import union_by_name
from subtally.session import checkpoint, run_concurrently

HORIZON_DAYS = 180
BACKTEST_MONTHS = 6

# Smoothing prior for a customer's failure rate: this many pseudo-attempts at the baseline rate.
_PRIOR_ATTEMPTS = 3
_PRIOR_FAILURE_RATE = 0.15


@dataclass(frozen=True)
class Snapshots:
    """Two scoring dates (a backtest date and ``as_of``) and their training snapshots.

    Each model trains only on snapshots whose prediction horizon ended by its scoring date.
    """

    as_of: datetime

    @property
    def scoring_dates(self) -> list[datetime]:
        return [month_start_at(self.as_of, -BACKTEST_MONTHS), to_utc(self.as_of)]

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per snapshot, adding a ``snapshot`` timestamp column."""
        training_dates = [
            date - timedelta(days=HORIZON_DAYS) for date in self.scoring_dates
        ]
        snapshot_times = sorted({*training_dates, *self.scoring_dates})
        return df.withColumn("snapshot", explode(array(*map(instant, snapshot_times))))

    def score(
        self, examples: DataFrame, fit: Callable[[DataFrame], Column]
    ) -> DataFrame:
        """Fit a model for each scoring date and score that date's examples.

        Adds the ``prediction``, ``scored_on`` and ``is_backtest`` columns.
        """
        examples = checkpoint(examples)

        def score_date(date: datetime) -> DataFrame:
            prediction = fit(examples.where(horizon_end() <= instant(date)))
            return examples.where(col("snapshot") == instant(date)).withColumns(
                {
                    "prediction": prediction,
                    "scored_on": to_date("snapshot"),
                    "is_backtest": lit(date < to_utc(self.as_of)),
                }
            )

        return union_by_name(
            run_concurrently(examples.sparkSession, score_date, self.scoring_dates)
        )


def horizon_end() -> Column:
    """Return the end of a snapshot's prediction horizon."""
    return plus_days("snapshot", HORIZON_DAYS)


def smoothed_failure_rate(failures_col: str, attempts_col: str) -> Column:
    """Return the failure rate, shrunk towards the prior when there are few attempts."""
    smoothed_failures = zeroifnull(failures_col) + _PRIOR_ATTEMPTS * _PRIOR_FAILURE_RATE
    return smoothed_failures / (zeroifnull(attempts_col) + _PRIOR_ATTEMPTS)
