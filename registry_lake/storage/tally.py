"""Collect metrics during a write without an extra pass over the data."""

from collections import Counter

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class MetricsCollector:
    """Collects named metrics at any point in a query plan. Metrics with the same name are summed.

    Metrics observed after the plan's last shuffle are exact. Earlier ones are for reporting only, because Spark
    double-counts rows that it recomputes after losing an executor.
    """

    def __init__(self):
        self._watched: list[tuple[Observation, DataFrame, list[Column]]] = []

    def watch(self, rows: DataFrame, /, **metrics: Column) -> DataFrame:
        """Return the DataFrame with an observation attached for the given aggregate expressions."""
        observation = Observation()
        aggregates = [expr.alias(name) for name, expr in metrics.items()]
        self._watched.append((observation, rows, aggregates))
        return rows.observe(observation, *aggregates)

    def totals(self) -> Counter:
        """Return the metric totals after an action has run on the observed DataFrames. Empty input yields 0."""
        metric_totals = Counter()
        for observation, df, aggregates in self._watched:
            try:
                values = observation.get
            except Py4JJavaError:
                # When a shuffle is empty, Spark prunes that branch of the plan along with its observations.
                values = df.agg(*aggregates).first().asDict()
            metric_totals.update({name: value or 0 for name, value in values.items()})
        return metric_totals
