"""Persistence for models, their results and their quality metrics."""

from __future__ import annotations

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from rentmart.sinks.warehouse import WarehouseLocation, open_folder_warehouse

log = logging.getLogger(__name__)


class ModelArtifacts:
    """Writes the ``<name>_model``, ``<name>_results`` and ``<name>_quality`` warehouse folders."""

    def __init__(
        self, spark: SparkSession, warehouse: WarehouseLocation, name: str
    ) -> None:
        self._tables = open_folder_warehouse(spark, warehouse)
        self._name = name

    def keep_model(self, model: Model) -> None:
        """Save a Spark ML model, which can be reloaded with its class's ``load`` method."""
        model.write().overwrite().save(self._tables.path(f"{self._name}_model"))

    def keep_parameters(self, parameters: DataFrame) -> DataFrame:
        """Save a table of model parameters and return the stored table."""
        return self._tables.publish(f"{self._name}_model", parameters)

    def keep_results(self, results: DataFrame) -> DataFrame:
        return self._tables.publish(f"{self._name}_results", results)

    def report_quality(self, metrics: DataFrame) -> None:
        """Save and log one row of quality metrics."""
        stored_df = self._tables.publish(f"{self._name}_quality", metrics)
        if log.isEnabledFor(logging.INFO):
            log.info("quality of %s: %s", self._name, stored_df.first().asDict())
