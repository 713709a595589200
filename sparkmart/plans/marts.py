"""Access models by name, computing them from input tables or building them into a warehouse."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Container, Iterable, Sequence
from copy import copy
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from sparkmart.params import DEFAULT_PARAMS, Params
from sparkmart.plans.catalog import GROUP_BY_MODEL, build_catalog, resolve_stored_models
from sparkmart.plans.warehouse import Warehouse
from sparkmart.session import run_in_dependency_order
from sparkmart.sources.scratch import materialize
from sparkmart.sources.tables import MissingTableError, read_table

log = logging.getLogger(__name__)

_Lineage = dict[str, tuple[str, ...]]


class Marts:
    """Models backed by a directory of input tables, a warehouse, or both.

    Without a warehouse, ``marts["shop_sessions"]`` computes the model from the inputs. With one,
    stored models are read from it, analyses are computed from those, and ``build`` populates it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        params: Params = DEFAULT_PARAMS,
        warehouse_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        self.warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        self._inputs: dict[str, DataFrame] = {}
        self._models = build_catalog(params, has_warehouse=self.warehouse is not None)

    def __getitem__(self, name: str) -> DataFrame:
        return self.get([name])[name]

    def with_inputs(self, **inputs: DataFrame) -> Marts:
        """Return a copy in which these DataFrames override the input tables of the same name."""
        clone = copy(self)
        clone._inputs = self._inputs | inputs
        return clone

    def get(self, names: Iterable[str], reused: bool = False) -> dict[str, DataFrame]:
        """Return the named models, computing shared dependencies only once.

        Set ``reused`` if the results will themselves be read more than once.
        """
        names = list(dict.fromkeys(names))
        if not set(names) <= self._models.keys():
            raise ValueError(
                f"Unknown models: {sorted(set(names) - self._models.keys())}"
            )
        lineage = self._lineage(names)
        dfs = self._load_inputs(names, lineage)
        if any(
            "end_date" in self._models[name].settings(self.params) for name in lineage
        ):
            self._check_period(dfs)
        shared = _find_shared_dependencies(lineage, names) | set(
            names if reused else ()
        )
        self._derive(lineage, dfs, lambda name, df: self._keep(name, df, shared))
        return {name: dfs[name] for name in names}

    def build(
        self, names: Iterable[str], with_upstream: bool = False, resume: bool = False
    ) -> list[str]:
        """Write the named models in dependency order and return the names of those written.

        Other stored models are read as is, unless ``with_upstream`` builds them too. Unknown names,
        missing tables and tables from another reporting period raise an error before anything is
        written. With ``resume``, a table is skipped if it is complete, has the same settings and is
        no older than its upstream tables.
        """
        if self.warehouse is None:
            raise ValueError("Building models needs a warehouse_dir")
        selected = resolve_stored_models(names)
        if with_upstream:
            selected = resolve_stored_models(
                GROUP_BY_MODEL.keys() & self._lineage(selected, rebuilt=GROUP_BY_MODEL)
            )
        if resume:
            selected = self._unfinished(selected)
        lineage = self._lineage(selected, rebuilt=selected)
        dfs = self._load_inputs(selected, lineage)
        self._check_period(dfs)
        run = self.warehouse.begin_run(selected)

        def write_if_selected(name: str, df: DataFrame) -> DataFrame:
            if name not in selected:
                return self._keep(name, df, _find_shared_dependencies(lineage))
            settings = self._models[name].settings(self.params)
            self.warehouse.write(name, df, run, settings, self.params.period)
            log.info("built %s", name)
            return self.warehouse.read(name)

        self._derive(lineage, dfs, write_if_selected)
        return selected

    def _lineage(self, names: Sequence[str], rebuilt: Container[str] = ()) -> _Lineage:
        """Map each model that must be computed for ``names`` to its direct dependencies."""

        def traverse(planned_models: Container[str]) -> _Lineage:
            lineage, pending = {}, list(names)
            while pending:
                name = pending.pop()
                is_stored = (
                    self.warehouse is not None
                    and name in GROUP_BY_MODEL
                    and name not in rebuilt
                )
                if name in self._models and name not in lineage and not is_stored:
                    lineage[name] = self._models[name].reads_beside(planned_models)
                    pending.extend(lineage[name])
            return lineage

        return traverse(planned_models=traverse(planned_models=()))

    def _check_period(self, loaded: Container[str]) -> None:
        if self.warehouse is not None:
            stored_names = [name for name in GROUP_BY_MODEL if name in loaded]
            self.warehouse.check_period(stored_names, self.params.period)

    def _unfinished(self, names: Sequence[str]) -> list[str]:
        settings = {name: self._models[name].settings(self.params) for name in names}
        runs = self.warehouse.finished(settings)

        def is_up_to_date(name: str) -> bool:
            sources = self._lineage([name], rebuilt=names).keys() & names
            return sources <= runs.keys() and runs[name] == max(
                runs[source] for source in sources
            )

        return [name for name in names if not is_up_to_date(name)]

    def _load_inputs(
        self, names: Iterable[str], lineage: _Lineage
    ) -> dict[str, DataFrame]:
        input_names = set(names).union(*lineage.values()) - set(lineage)
        return {name: self._load(name) for name in sorted(input_names)}

    def _load(self, name: str) -> DataFrame:
        if name in GROUP_BY_MODEL:
            return self.warehouse.read(name)
        if name in self._inputs:
            return self._inputs[name]
        if self.data_dir is None:
            raise MissingTableError(
                f"The input table {name} is needed, but no data_dir is given"
            )
        return read_table(self.spark, self.data_dir, name)

    def _derive(
        self,
        lineage: _Lineage,
        dfs: dict[str, DataFrame],
        finalize: Callable[[str, DataFrame], DataFrame],
    ) -> None:
        def compute_model(name: str) -> None:
            inputs = [dfs[upstream] for upstream in lineage[name]]
            dfs[name] = finalize(
                name, self._models[name].apply(self.spark, self.params, *inputs)
            )

        run_in_dependency_order(self.spark, compute_model, lineage)

    def _keep(self, name: str, df: DataFrame, shared: Container[str]) -> DataFrame:
        return (
            materialize(df) if name in shared and not self._models[name].inline else df
        )


def _find_shared_dependencies(
    lineage: _Lineage, outputs: Iterable[str] = ()
) -> set[str]:
    reference_counts = Counter(chain(outputs, *lineage.values()))
    return {name for name, count in reference_counts.items() if count > 1}
