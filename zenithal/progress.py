"""Job progress logging and per-stage input, output and dropped counts."""

import logging
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from zenithal.sources.storage import replace_table

logger = logging.getLogger(__name__)


class StageMetrics(NamedTuple):
    """Counts of a stage's inputs, outputs, and inputs that produced no output."""

    n_in: int
    n_out: int
    n_lost: int


class ProgressLogger:
    """Logs stage progress to the library's logger without triggering Spark jobs for metrics."""

    def tell(self, message: str) -> None:
        """Log a progress message."""
        logger.info(message)

    def run[T](
        self,
        stage: str,
        stage_fn: Callable[[], T],
        metrics_fn: Callable[[T], StageMetrics],
    ) -> T:
        """Run a stage and log its progress. `metrics_fn` derives metrics from its result if needed."""
        self.tell(f"{stage}: started")
        result = stage_fn()
        self.tell(f"{stage}: {self._outcome(stage, lambda: metrics_fn(result))}")
        return result

    def quarantined(self, source: str, rejects: DataFrame) -> None:
        """Report a source's quarantined rows. No-op by default."""

    def _outcome(self, stage: str, metrics_fn: Callable[[], StageMetrics]) -> str:
        return "done"


DEFAULT_PROGRESS = ProgressLogger()


class RunLog(ProgressLogger):
    """Collects per-stage metrics, prints progress to stderr, and can write the metrics to a table."""

    def __init__(self):
        self.tallies: dict[str, StageMetrics] = {}

    def tell(self, message: str) -> None:
        """Print a line to stderr in a single write, since stages run concurrently."""
        sys.stderr.write(f"{message}\n")

    def quarantined(self, source: str, rejects: DataFrame) -> None:
        """Log a source's quarantined row count, broken down by reject reason."""
        reason_counts = dict(sorted(rejects.groupBy("reject_reason").count().collect()))
        details = "".join(
            f"; {count} {reason}" for reason, count in reason_counts.items()
        )
        self.tell(f"{source}: {sum(reason_counts.values())} quarantined{details}")

    def store(self, spark: SparkSession, destination: str) -> DataFrame:
        """Overwrite `<destination>/run_log` with one row per completed stage and return it."""
        counts = [list(metrics) for metrics in self.tallies.values()]
        counts_by_stage = map_from_arrays(lit(list(self.tallies)), lit(counts))
        stages = spark.range(0, 1, 1, 1).select(
            explode(counts_by_stage).alias("stage", "counts")
        )
        metric_exprs = (
            f"bigint(counts[{i}]) AS {name}"
            for i, name in enumerate(StageMetrics._fields)
        )
        return replace_table(
            stages.selectExpr("stage", *metric_exprs), destination, "run_log"
        )

    def _outcome(self, stage: str, metrics_fn: Callable[[], StageMetrics]) -> str:
        self.tallies[stage] = metrics = metrics_fn()
        return f"{metrics.n_in} in, {metrics.n_out} out, {metrics.n_lost} lost"
