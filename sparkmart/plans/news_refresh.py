"""Ingest weekly deliveries into the raw news tables and refresh the news models."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.news.delivery import FILES, load_delivery
from sparkmart.operators.reshape import union_all
from sparkmart.params import DEFAULT_PARAMS, Params
from sparkmart.plans.catalog import get_group_model_names
from sparkmart.plans.marts import Marts
from sparkmart.session import map_concurrently
from sparkmart.sources.files import join_path, list_directory, read_json, write_json
from sparkmart.sources.tables import (
    MissingTableError,
    read_table,
    overwrite_table,
    get_table_path,
)

# Reserved name for the initial load, which holds the rows that predate the first delivery.
_FIRST_LOAD = "first_load"
# The delivery name prefixes every impression id, delimited by the first hyphen.
_VALID_NAME = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)


class NewsStore:
    """Raw news tables, one directory per delivery, and the news models built from their union.

    Each delivery is stored in ``<root>/raw/<name>`` with its quarantined lines and is never
    modified by later ones. The ``added.json`` marker commits its rows, and ``refreshed.json``
    records that the models were rebuilt, so interrupted or repeated runs create no duplicates.
    """

    def __init__(
        self, spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS
    ) -> None:
        self._spark = spark
        self._root = str(root)
        self._marts = Marts(
            spark, params=params, warehouse_dir=join_path(root, "models")
        )

    def deliveries(self) -> list[str]:
        """Return the names of the committed loads, in ingestion order."""
        names = list_directory(self._spark, join_path(self._root, "raw"))
        markers = {name: self._record(name, "added") for name in names}
        return sorted(
            filter(markers.get, names), key=lambda name: markers[name]["number"]
        )

    def marts(self) -> Marts:
        """Return the stored models, with the union of all deliveries as their raw input tables."""
        delivery_dirs = list(map(self._folder, self.deliveries()))
        raw_tables = {
            file.table: union_all(
                read_table(self._spark, path, file.table) for path in delivery_dirs
            )
            for file in FILES
        }
        return self._marts.with_inputs(**raw_tables)

    def start(self, data_dir: str) -> None:
        """Run the initial load from ``data_dir`` and build the models, skipping completed steps."""

        def copy_table(table: str) -> None:
            target = get_table_path(self._folder(_FIRST_LOAD), table)
            overwrite_table(read_table(self._spark, data_dir, table), target)

        if not self.deliveries():
            map_concurrently(self._spark, copy_table, [file.table for file in FILES])
            self._note(_FIRST_LOAD, "added", number=0, source=str(data_dir))
        self._catch_up()

    def add(self, name: str, delivery_dir: str) -> DataFrame:
        """Ingest a delivery unless its name is already committed; return reader status transitions.

        Impression ids restart in each delivery, so they are prefixed with its name and a hyphen.
        """
        if name == _FIRST_LOAD or not _VALID_NAME.fullmatch(name):
            raise ValueError(
                f"A delivery's name is letters, digits and underscores, not {name!r}"
            )
        committed = self.deliveries()
        if not committed:
            raise MissingTableError(
                f"{self._root} holds no news tables to add a delivery to"
            )
        snapshot_path = get_table_path(self._folder(name), "statuses_before")
        if name not in committed:
            self._catch_up()
            load_delivery(
                self._spark, delivery_dir, self._folder(name), id_prefix=f"{name}-"
            )
            previous_statuses = self._marts["reader_disengagement"].select(
                "user_id", "engagement_status"
            )
            overwrite_table(
                previous_statuses.toDF("user_id", "previous_status"), snapshot_path
            )
            self._note(name, "added", number=len(committed), source=str(delivery_dir))
        self._catch_up()
        return self._status_moves(self._spark.read.parquet(snapshot_path))

    def _catch_up(self) -> None:
        """Fully rebuild the models if stale: a new article or later log end can change any row."""
        latest = self.deliveries()[-1]
        if not self._record(latest, "refreshed"):
            self._note(
                latest,
                "refreshed",
                models=self.marts().build(get_group_model_names("news")),
            )

    def _status_moves(self, previous_statuses: DataFrame) -> DataFrame:
        trends = self._marts["reader_engagement_trend"].select(
            "user_id", "latest_trend"
        )
        drift_scores = (
            self._marts["topic_drift"].groupBy("user_id").agg(F.max("drift_score"))
        )
        return (
            self._marts["reader_disengagement"]
            .join(previous_statuses, "user_id", "left")
            .join(trends, "user_id", "left")
            .join(drift_scores.toDF("user_id", "drift_score"), "user_id", "left")
            .select(
                "user_id",
                "previous_status",
                "engagement_status",
                "last_impression_ts",
                "active_days",
                "impressions",
                "clicks",
                "latest_trend",
                "drift_score",
            )
        )

    def _folder(self, name: str) -> str:
        return join_path(self._root, "raw", name)

    def _record(self, name: str, kind: str) -> dict | None:
        return read_json(self._spark, join_path(self._folder(name), f"{kind}.json"))

    def _note(self, name: str, kind: str, **metadata) -> None:
        write_json(self._spark, join_path(self._folder(name), f"{kind}.json"), metadata)
