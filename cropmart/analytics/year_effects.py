"""A like-for-like yield index from a two-way fixed effects model of log yield on municipality and year.

Demeaning by municipality removes its fixed effect exactly and leaves normal equations in the year effects only.
These are sums over municipalities, so Spark aggregates them, and a final step solves each crop's linear system
with one equation per year. The solution is direct, with no iteration or convergence tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, ln, struct

_EQUATIONS_SCHEMA = "crop_code int, crop_year int, other_year int, weight double, deviation double, municipalities bigint"
_YIELD_INDEX_SCHEMA = (
    "crop_code int, crop_year int, municipalities bigint, yield_index double"
)


def yield_index(fact_production: DataFrame) -> DataFrame:
    """Compute each crop's annual yield relative to its first year, controlling for which municipalities grew it.

    The index is null for years not connected to the first year through a chain of shared municipalities.
    """
    observation = struct("crop_year", ln("yield_kg_ha").alias("log_yield"))
    histories = (
        fact_production.where("yield_kg_ha > 0")
        .groupBy("crop_code", "municipality_id")
        .agg(collect_list(observation).alias("harvests"))
        .select("crop_code", "harvests.crop_year", "harvests.log_yield")
    )
    equations = (
        histories.mapInPandas(_build_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy("crop_code", "crop_year", "other_year")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("weight", "deviation", "municipalities")
            )
        )
    )
    return equations.groupBy("crop_code").applyInPandas(
        _solve_yield_index, _YIELD_INDEX_SCHEMA
    )


def _build_partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Build partial normal equations per batch and crop. The right-hand side and counts are stored on the diagonal."""
    for batch in batches:
        for crop_code, histories in batch.groupby("crop_code"):
            lengths = histories["crop_year"].map(len).to_numpy()
            municipality_idx = np.arange(len(histories)).repeat(lengths)
            years, year_idx = np.unique(
                np.concatenate(histories["crop_year"].to_numpy()), return_inverse=True
            )
            log_yields = np.concatenate(histories["log_yield"].to_numpy())
            deviations = (
                log_yields
                - (np.bincount(municipality_idx, log_yields) / lengths)[
                    municipality_idx
                ]
            )

            incidence = np.zeros((len(histories), len(years)))
            incidence[municipality_idx, year_idx] = 1
            counts = np.diag(np.bincount(year_idx))
            yield pd.DataFrame(
                {
                    "crop_code": crop_code,
                    "crop_year": years.repeat(len(years)),
                    "other_year": np.tile(years, len(years)),
                    "weight": (
                        counts - incidence.T @ (incidence / lengths[:, None])
                    ).ravel(),
                    "deviation": np.diag(np.bincount(year_idx, deviations)).ravel(),
                    "municipalities": counts.ravel(),
                }
            )


def _solve_yield_index(equations: pd.DataFrame) -> pd.DataFrame:
    diagonal = equations[equations["crop_year"] == equations["other_year"]].sort_values(
        "crop_year"
    )
    weights = (
        equations.pivot(index="crop_year", columns="other_year", values="weight")
        .fillna(0)
        .to_numpy()
    )

    connected = np.arange(len(diagonal)) == 0
    for _ in range(len(diagonal)):
        connected |= (weights[connected] != 0).any(axis=0)

    effects = np.where(connected, 0.0, np.nan)
    free_idx = np.flatnonzero(connected)[1:]
    effects[free_idx] = np.linalg.solve(
        weights[np.ix_(free_idx, free_idx)], diagonal["deviation"].to_numpy()[free_idx]
    )
    return diagonal[["crop_code", "crop_year", "municipalities"]].assign(
        yield_index=np.exp(effects)
    )
