"""Dense feed-forward networks: stored weights, batch scoring and importance.

A registered network is a row of ``models`` (inputs, standardisation, layer
sizes, output kind) plus its parameters in ``model_weights``. Networks are
small next to the data they score, so they are collected in groups of bounded
size, broadcast, and applied to Arrow batches with NumPy inside
``mapInPandas``: one matrix product per layer per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BN_EPSILON = 1e-3
GROUP_PARAMETERS = 50_000_000


@dataclass
class Layer:
    kernel: np.ndarray
    bias: np.ndarray
    gamma: np.ndarray | None = None
    beta: np.ndarray | None = None
    moving_mean: np.ndarray | None = None
    moving_variance: np.ndarray | None = None


@dataclass
class Network:
    model_id: int
    name: str
    task: str
    feature_names: list
    feature_means: np.ndarray
    feature_scales: np.ndarray
    target_names: list
    hidden_units: list
    dropout: list
    output: str
    batchnorm: bool
    threshold: float | None
    layers: list = field(default_factory=list)

    # Inference ----------------------------------------------------------

    def standardise(self, x: np.ndarray) -> np.ndarray:
        scale = np.where(self.feature_scales == 0, 1.0, self.feature_scales)
        return (x - self.feature_means) / scale

    def hidden(self, z: np.ndarray) -> np.ndarray:
        h = z
        for layer in self.layers[:-1]:
            h = np.maximum(h @ layer.kernel + layer.bias, 0.0)
            if self.batchnorm:
                h = layer.gamma * (h - layer.moving_mean) / np.sqrt(layer.moving_variance + BN_EPSILON) + layer.beta
        return h

    def logits(self, z: np.ndarray) -> np.ndarray:
        last = self.layers[-1]
        return self.hidden(z) @ last.kernel + last.bias

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Output values (n, len(target_names)) for raw inputs ``x`` (n, d)."""
        out = self.logits(self.standardise(x))
        if self.output == "sigmoid":
            return 1.0 / (1.0 + np.exp(-out[:, :1]))
        if self.output == "softmax":
            shifted = out - out.max(axis=1, keepdims=True)
            e = np.exp(shifted)
            return (e[:, -1:] / e.sum(axis=1, keepdims=True))
        return out

    def n_parameters(self) -> int:
        return sum(sum(a.size for a in vars(layer).values() if isinstance(a, np.ndarray)) for layer in self.layers)

    # Tables -------------------------------------------------------------

    def weight_rows(self) -> list[tuple]:
        """``(model_id, layer, param, shape, weights)`` rows, kernels row-major."""
        rows = []
        for i, layer in enumerate(self.layers):
            for param, value in vars(layer).items():
                if value is not None:
                    rows.append((self.model_id, i, param, list(value.shape), value.ravel().tolist()))
        return rows

    def model_row(self) -> tuple:
        return (
            self.model_id,
            self.name,
            self.task,
            list(self.feature_names),
            list(self.target_names),
            list(self.hidden_units),
            list(self.dropout),
            self.output,
            self.batchnorm,
            self.feature_means.tolist(),
            self.feature_scales.tolist(),
            self.threshold,
        )


MODEL_SCHEMA = (
    "model_id long, name string, task string, feature_names array<string>, target_names array<string>, "
    "hidden_units array<int>, dropout array<double>, output string, batchnorm boolean, "
    "feature_means array<double>, feature_scales array<double>, threshold double"
)
WEIGHT_SCHEMA = "model_id long, layer int, param string, shape array<int>, weights array<double>"


def load_networks(models: DataFrame, weights: DataFrame, model_ids: Sequence[int] | None = None) -> list[Network]:
    """Collect registered networks, all or those of ``model_ids``."""
    if model_ids is not None:
        models = models.where(F.col("model_id").isin(list(model_ids)))
        weights = weights.where(F.col("model_id").isin(list(model_ids)))
    params: dict[int, dict[int, dict[str, np.ndarray]]] = {}
    for r in weights.dropDuplicates(["model_id", "layer", "param"]).collect():
        arr = np.asarray(r["weights"], dtype=np.float64).reshape(r["shape"])
        params.setdefault(r["model_id"], {}).setdefault(r["layer"], {})[r["param"]] = arr
    nets = []
    for m in models.orderBy("model_id").collect():
        layer_params = params.get(m["model_id"], {})
        layers = [Layer(**layer_params[i]) for i in sorted(layer_params)]
        thr = m["threshold"] if "threshold" in m.asDict() else None
        nets.append(
            Network(
                model_id=m["model_id"],
                name=m["name"],
                task=m["task"],
                feature_names=list(m["feature_names"]),
                feature_means=np.asarray(m["feature_means"], dtype=np.float64),
                feature_scales=np.asarray(m["feature_scales"], dtype=np.float64),
                target_names=list(m["target_names"]),
                hidden_units=list(m["hidden_units"]),
                dropout=list(m["dropout"]),
                output=m["output"],
                batchnorm=bool(m["batchnorm"]),
                threshold=None if thr is None or (isinstance(thr, float) and np.isnan(thr)) else thr,
                layers=layers,
            )
        )
    return nets


def networks_to_tables(spark, nets: Sequence[Network]) -> tuple[DataFrame, DataFrame]:
    models = spark.createDataFrame([n.model_row() for n in nets], MODEL_SCHEMA)
    weights = spark.createDataFrame([r for n in nets for r in n.weight_rows()], WEIGHT_SCHEMA)
    return models, weights


def score(df: DataFrame, nets: Sequence[Network], keep: Sequence[str], features_col: str | None = None) -> DataFrame:
    """Long scores ``keep..., model_id, output, value`` of every row under every network.

    Inputs are the networks' named columns, or one array column
    ``features_col`` already in model order. A value is null when any input
    is null, NaN or infinite. Networks travel to executors as one broadcast.
    """
    inputs = [features_col] if features_col else sorted({c for n in nets for c in n.feature_names})
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(list(nets))
    keep = list(keep)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    schema = f"{key_schema}, model_id long, output string, value double"

    def apply(batches):
        networks = shared.value
        for pdf in batches:
            if pdf.empty or not networks:
                continue
            parts = []
            for net in networks:
                if features_col:
                    values = pdf[features_col]
                    width = len(net.feature_names)
                    if values.isna().any():
                        values = values.map(lambda v: np.full(width, np.nan) if v is None else v)
                    x = np.vstack(values.to_numpy()).astype(np.float64) if len(values) else np.empty((0, width))
                else:
                    x = pdf[net.feature_names].to_numpy(dtype=np.float64, na_value=np.nan)
                bad = ~np.isfinite(x).all(axis=1)
                y = net.outputs(np.where(bad[:, None], 0.0, x))
                y[bad] = np.nan
                for j, name in enumerate(net.target_names):
                    part = pdf[keep].copy()
                    part["model_id"] = net.model_id
                    part["output"] = name
                    part["value"] = y[:, j]
                    parts.append(part)
            out = pd.concat(parts, ignore_index=True)
            out["value"] = out["value"].astype("float64").where(out["value"].notna(), None)
            yield out

    cols = keep + [c for c in inputs if c not in keep]
    cast = "array<double>" if features_col else "double"
    return df.select(*[F.col(c).cast(cast) if c in inputs and c not in keep else F.col(c) for c in cols]).mapInPandas(
        apply, schema
    )


def score_registered(df: DataFrame, models: DataFrame, weights: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``score`` under every registered network, loading about ``GROUP_PARAMETERS`` parameters at a time."""
    sizes = weights.groupBy("model_id").agg(F.sum(F.size("weights")).alias("n"))
    groups, room = [], 0
    for r in models.select("model_id").distinct().join(sizes, "model_id").orderBy("model_id").collect():
        if not groups or r["n"] > room:
            groups.append([])
            room = GROUP_PARAMETERS
        groups[-1].append(r["model_id"])
        room -= r["n"]
    scored = [score(df, load_networks(models, weights, ids), keep) for ids in groups]
    return reduce(DataFrame.unionByName, scored) if scored else score(df, [], keep)


def feature_importance(models: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` inputs per network by mean absolute first-layer weight, ties by name.

    Pure Spark: the layer-0 kernel is exploded into cells, averaged per input
    and ranked; the rank window runs over one network's inputs.
    """
    from pyspark.sql import Window

    kernel = weights.where((F.col("layer") == 0) & (F.col("param") == "kernel")).dropDuplicates(
        ["model_id", "layer", "param"]
    )
    units = F.element_at("shape", 2)
    cells = kernel.select("model_id", units.alias("units"), F.posexplode("weights").alias("pos", "w"))
    per_input = cells.groupBy("model_id", (F.col("pos") / F.col("units")).cast("int").alias("i")).agg(
        F.avg(F.abs("w")).alias("importance")
    )
    names = models.select("model_id", F.posexplode("feature_names").alias("i", "feature"))
    joined = per_input.join(names, ["model_id", "i"])
    w = Window.partitionBy("model_id").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = joined.select("model_id", F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
    return ranked.where(F.col("rank") <= k)
