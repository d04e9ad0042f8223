"""Principal projection: covariance by one aggregate, eigenvectors of the small matrix, projection
as a literal linear combination inside generated code."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabforge.features.base import FittedEstimator, FittedModel
from tabforge.operators.fitting import collect_stats


class PCAModel(FittedModel):
    def apply(self, df, cfg, state):
        cols, means, comps = cfg["columns"], state["means"], state["components"]
        outs = []
        for j, v in enumerate(comps):
            expr = F.lit(0.0)
            for c, m, w in zip(cols, means, v):
                expr = expr + (F.col(c) - F.lit(m)) * F.lit(w)
            outs.append(expr.alias(f"{cfg['prefix']}{j + 1}"))
        return df.select(*df.columns, *outs)


class CenteredPCA(FittedEstimator):
    """Top-k eigenvectors of the population covariance of ``columns`` (centred, unlike
    ``ml.feature.PCA.transform``); each vector's largest-magnitude entry is made positive."""

    model_class = PCAModel

    def __init__(self, columns=(), k=2, prefix="pc"):
        super().__init__(columns=list(columns), k=k, prefix=prefix)

    def fit_state(self, df, cfg):
        cols = cfg["columns"]
        exprs = {f"m{i}": F.avg(c) for i, c in enumerate(cols)}
        for i, a in enumerate(cols):
            for j in range(i, len(cols)):
                exprs[f"c{i}_{j}"] = F.covar_pop(a, cols[j])
        st = collect_stats(df, exprs)
        d = len(cols)
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = st[f"c{i}_{j}"] or 0.0
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1][: cfg["k"]]
        comps = []
        for idx in order:
            v = vecs[:, idx]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            comps.append(v.tolist())
        return {"means": [st[f"m{i}"] for i in range(d)], "components": comps,
                "explained": [float(vals[i]) for i in order]}
