"""Storage for materialized models, with build metadata that tracks which are complete."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.operators.reshape import union_all
from sparkmart.plans.catalog import GROUP_BY_MODEL, MODELS, covers_period
from sparkmart.sources.files import join_path, exists, read_json, write_json
from sparkmart.sources.tables import MissingTableError, overwrite_table


class Warehouse:
    """Stores each model as Parquet in ``<root>/<model>``, with a build record in ``<root>/_builds``.

    The build record is cleared before a table is written and populated afterwards, so a
    partially written table is never treated as built.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def path(self, name: str) -> str:
        """Return the directory of a stored model."""
        return join_path(self.root, name)

    def record(self, name: str) -> dict[str, Any] | None:
        """Return the ``run``, ``settings``, ``period`` and ``schema`` of a built table, or None."""
        record = read_json(self.spark, self._record_path(name))
        return record if record and exists(self.spark, self.path(name)) else None

    def read(self, name: str) -> DataFrame:
        """Read a stored model, raising ``MissingTableError`` if it is not fully built."""
        record = self.record(name)
        if record is None:
            raise MissingTableError(
                f"{name} is not built in {self.root}; build it, or the group '{GROUP_BY_MODEL[name]}'"
            )
        reader = self.spark.read.schema(StructType.fromJson(record["schema"]))
        return reader.parquet(self.path(name))

    def check_period(self, names: Iterable[str], period: str) -> None:
        """Raise if any of the given models was built for a different reporting period."""
        for name in names:
            stored_period = (self.record(name) or {}).get("period", period)
            if stored_period != period:
                raise ValueError(
                    f"{name} was built for {stored_period}, not for {period}; "
                    "use that period, or build the upstream models too"
                )

    def write(
        self,
        name: str,
        df: DataFrame,
        run_id: int,
        settings: Mapping[str, Any],
        period: str,
    ) -> None:
        """Overwrite a stored model and update its build record."""
        write_json(self.spark, self._record_path(name), {})
        overwrite_table(df, self.path(name))
        record = {
            "run": run_id,
            "settings": _stringify_settings(settings),
            "schema": df.schema.jsonValue(),
        }
        if covers_period(name):
            record["period"] = period
        write_json(self.spark, self._record_path(name), record)

    def begin_run(self, names: Sequence[str]) -> int:
        """Record the models scheduled for a new run and return its run ID."""
        run_id = self._last_run()["run"] + 1
        write_json(
            self.spark,
            self._record_path("_last_run"),
            {"run": run_id, "models": list(names)},
        )
        return run_id

    def finished(
        self, settings_by_model: Mapping[str, Mapping[str, Any]]
    ) -> dict[str, int]:
        """Return run IDs of models built with these settings and not pending from the last run."""
        last_run, run_ids = self._last_run(), {}
        for name, expected_settings in settings_by_model.items():
            record = self.record(name)
            if record is None or record["settings"] != _stringify_settings(
                expected_settings
            ):
                continue
            if name not in last_run["models"] or record["run"] == last_run["run"]:
                run_ids[name] = record["run"]
        return run_ids

    def summary(self, names: Sequence[str]) -> DataFrame:
        """Return each model's group, run ID, row count and control total from its stored table."""

        def summarize_model(name: str) -> DataFrame:
            control_total = F.expr(f"coalesce(sum(double({MODELS[name].control})), 0)")
            return self.read(name).agg(
                F.lit(GROUP_BY_MODEL[name]).alias("model_group"),
                F.lit(name).alias("model"),
                F.count("*").alias("row_count"),
                control_total.alias("control_total"),
                F.lit(self.record(name)["run"]).cast("long").alias("built_in_run"),
            )

        models_with_control = [
            name for name in dict.fromkeys(names) if MODELS[name].control
        ]
        return union_all(map(summarize_model, models_with_control))

    def _last_run(self) -> dict[str, Any]:
        return read_json(self.spark, self._record_path("_last_run")) or {
            "run": 0,
            "models": [],
        }

    def _record_path(self, name: str) -> str:
        return join_path(self.root, "_builds", f"{name}.json")


def _stringify_settings(settings: Mapping[str, Any]) -> dict[str, str]:
    return {name: str(value) for name, value in settings.items()}
