"""Collect aggregate metrics during another action, using Spark's Observation API."""

from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation

# Observed metrics arrive via the listener bus, which may lag or drop events under load.
_TIMEOUT_SECONDS = 30


class ObservedMetrics:
    """Collect metrics during an action on ``self.rows``, so ``totals`` needs no second pass."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._unobserved = rows
        self._observation = Observation()
        self._totals = [metric.alias(name) for name, metric in metrics.items()]
        self.rows = rows.observe(self._observation, *self._totals)

    def totals(self) -> dict:
        """Return the observed metrics. Rows that Spark recomputed may be double-counted."""
        results: list[dict] = []

        def wait_for_metrics() -> None:
            # No metrics are reported if the optimizer prunes the observed rows from the plan.
            with suppress(Py4JError):
                results.append(self._observation.get)

        thread = Thread(target=wait_for_metrics, daemon=True)
        thread.start()
        thread.join(_TIMEOUT_SECONDS)
        return results[0] if results and results[0] else self.recount()

    def recount(self) -> dict:
        """Compute exact metrics in a separate pass."""
        return self._unobserved.agg(*self._totals).first().asDict()


def pass_over(rows: DataFrame) -> None:
    """Write ``rows`` to the noop sink to trigger metric collection without producing output."""
    rows.select().write.format("noop").mode("append").save()
