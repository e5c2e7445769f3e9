"""Quarterly price index corrected for the mix of homes sold.

A least-squares fit explains the logarithm of the price per square metre by the quarter, the district, the
type of home and the logarithm of its area. All that the fit needs are sums per quarter, district and
type, so Spark adds these up and the fit itself runs on a table that does not grow with the sales.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions.text import quarter_of_date

#: Relative size below which a direction counts as not determined by the data.
UNDETERMINED = 1e-9


def cell_sums(sales: DataFrame) -> DataFrame:
    """Sums of log area (x) and log price (y) per quarter, district and type."""
    x, y = F.ln("surface_reelle_bati"), F.ln("prix_m2")
    return (sales.select(quarter_of_date("date_mutation").alias("quarter"), "code_arrondissement", "type_local",
                         x.alias("x"), y.alias("y")).where("quarter is not null")
            .groupBy("quarter", "code_arrondissement", "type_local")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
                 F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy")))


def quarter_effects(cells: list) -> dict[str, float | None]:
    """Effect of every quarter against the earliest one, None where the data do not determine it.

    Cells are (quarter, district, type, n, x, y, xx, xy): means, variance and covariance. A difference is
    determined when it is orthogonal to every direction in which the fit is free.
    """
    quarters = sorted({c[0] for c in cells})
    columns = {("quarter", q): i for i, q in enumerate(quarters)}
    for c in cells:
        for key in (("district", c[1]), ("type", c[2])):
            columns.setdefault(key, len(columns))
    n, x, y, xx, xy = np.array([c[3:] for c in cells], float).T
    design = np.zeros((len(cells), len(columns) + 1))
    for i, c in enumerate(cells):
        design[i, [columns["quarter", c[0]], columns["district", c[1]], columns["type", c[2]]]] = 1
    design[:, -1] = x - np.average(x, weights=n)
    normal = design.T @ (n[:, None] * design)
    right = design.T @ (n * y)
    normal[-1, -1] += (n * xx).sum()
    right[-1] += (n * xy).sum()
    scale = np.sqrt(np.maximum(np.diag(normal), UNDETERMINED))
    values, vectors = np.linalg.eigh(normal / np.outer(scale, scale))
    free = values <= UNDETERMINED * values.max()
    fitted = vectors[:, ~free] @ ((vectors[:, ~free].T @ (right / scale)) / values[~free]) / scale
    effects: dict[str, float | None] = {}
    for i, quarter in enumerate(quarters):
        difference = np.zeros(len(scale))
        difference[i] += 1 / scale[i]
        difference[0] -= 1 / scale[0]
        doubt = np.linalg.norm(vectors[:, free].T @ difference)
        effects[quarter] = float(fitted[i] - fitted[0]) if doubt <= 1e-6 * max(np.linalg.norm(difference), 1e-300) else None
    return effects


def hedonic_index(sales: DataFrame) -> DataFrame:
    """One row per quarter with clean sales: its lines and its index, 100 in the earliest quarter."""
    rows = cell_sums(sales).collect()  # at most quarters x districts x types
    effects = quarter_effects([tuple(r) for r in rows]) if rows else {}
    lines = {q: sum(r["n"] for r in rows if r["quarter"] == q) for q in effects}
    return sales.sparkSession.createDataFrame(
        [(q, lines[q], None if e is None else 100 * float(np.exp(e))) for q, e in effects.items()],
        "quarter string, lines bigint, price_index double")
