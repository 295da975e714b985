import numpy as np
from pyspark.sql import functions as F

from learnlytics.operators import network
from learnlytics.operators.network import load_networks, score
from learnlytics.plans import networks as npl
from learnlytics.sources.tables import read_table


def _manual_forward(m, layers, x):
    scale = np.where(np.array(m["feature_scales"]) == 0, 1.0, m["feature_scales"])
    h = (x - np.array(m["feature_means"])) / scale
    n_layers = max(layers) + 1
    for i in range(n_layers):
        p = layers[i]
        h = h @ p["kernel"] + p["bias"]
        if i < n_layers - 1:
            h = np.maximum(h, 0)
            if m["batchnorm"]:
                h = p["gamma"] * (h - p["moving_mean"]) / np.sqrt(p["moving_variance"] + 1e-3) + p["beta"]
    if m["output"] == "sigmoid":
        return 1 / (1 + np.exp(-h[:, 0:1]))
    if m["output"] == "softmax":
        e = np.exp(h - h.max(axis=1, keepdims=True))
        return e[:, 1:2] / e.sum(axis=1, keepdims=True)
    return h


def test_scores_match_manual_forward(spark, sf001):
    models = read_table(spark, sf001, "models")
    weights = read_table(spark, sf001, "model_weights")
    nets = load_networks(models, weights)
    # Made-up students with random inputs, plus rows with a missing and an infinite input.
    rows = [
        (f"S{i}", *[float(v) for v in np.random.default_rng(i).integers(0, 50, 12)]) for i in range(20)
    ] + [("bad", *([None] + [1.0] * 11)), ("inf", *([float("inf")] + [1.0] * 11))]
    cols = nets[0].feature_names
    df = spark.createDataFrame(rows, "Student_ID string, " + ", ".join(f"{c} double" for c in cols))
    got = {(r["model_id"], r["Student_ID"], r["output"]): r["value"] for r in score(df, nets, ["Student_ID"]).collect()}
    x = np.array([r[1:] for r in rows[:20]], dtype=float)
    for m in models.collect():
        layers = {}
        for w in weights.where(F.col("model_id") == m["model_id"]).collect():
            layers.setdefault(w["layer"], {})[w["param"]] = np.array(w["weights"]).reshape(w["shape"])
        want = _manual_forward(m, layers, x)
        for i in range(20):
            for j, t in enumerate(m["target_names"]):
                assert np.isclose(got[(m["model_id"], f"S{i}", t)], want[i, j], rtol=1e-9, atol=1e-9)
        for t in m["target_names"]:
            assert got[(m["model_id"], "bad", t)] is None
            assert got[(m["model_id"], "inf", t)] is None


def test_feature_importance_top_ten(spark, sf001):
    fi = npl.feature_importance_job(spark, sf001).collect()
    by_model = {}
    for r in fi:
        by_model.setdefault(r["model_id"], []).append(r)
    weights = read_table(spark, sf001, "model_weights").where("layer = 0 AND param = 'kernel'").collect()
    models = {m["model_id"]: m for m in read_table(spark, sf001, "models").collect()}
    for w in weights:
        k = np.abs(np.array(w["weights"]).reshape(w["shape"])).mean(axis=1)
        names = models[w["model_id"]]["feature_names"]
        order = sorted(range(len(k)), key=lambda i: (-k[i], names[i]))[:10]
        got = sorted(by_model[w["model_id"]], key=lambda r: r["rank"])
        assert [r["feature"] for r in got] == [names[i] for i in order]


def test_stored_model_evaluations(spark, sf001):
    cls = npl.evaluate_stored_classifier_job(spark, sf001).collect()
    assert {r["model_id"] for r in cls} == {7102, 7104, 7105}
    assert all(0 <= r["accuracy"] <= 1 and r["n"] > 0 for r in cls)
    reg = npl.evaluate_stored_regressor_job(spark, sf001).collect()
    assert {(r["model_id"]) for r in reg} == {7101, 7103}
    assert all(abs(r["rmse"] ** 2 - r["mse"]) < 1e-9 for r in reg)


def test_large_registries_are_scored_in_groups(spark, sf001, monkeypatch):
    models, weights = read_table(spark, sf001, "models"), read_table(spark, sf001, "model_weights")
    df = read_table(spark, sf001, "enrolments").limit(50)
    loads = []
    load = network.load_networks
    monkeypatch.setattr(network, "load_networks", lambda m, w, ids: loads.append(ids) or load(m, w, ids))
    monkeypatch.setattr(network, "GROUP_PARAMETERS", 1)
    apart = network.score_registered(df, models, weights, ["Student_ID"])
    assert len(loads) == 5 and all(len(ids) == 1 for ids in loads)
    together = score(df, load(models, weights), ["Student_ID"])
    assert apart.exceptAll(together).isEmpty() and together.exceptAll(apart).isEmpty()


def test_scores_are_written_without_sorting_them_by_network(spark, sf001, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, scores = spark.conf.get(setting, None), npl.scores
    monkeypatch.setattr(npl, "scores", lambda *args: seen.append(int(spark.conf.get(setting))) or scores(*args))
    assert npl.score_stored_model_job(spark, sf001).select("model_id").distinct().count() == 5 <= seen[0]
    assert spark.conf.get(setting, None) == before
