"""Jobs without a SQL statement of their result, checked against brute force in NumPy or exact properties."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from signal_tables import data_dir
from sigfuse.plans import classifier as K
from sigfuse.plans import correlation as C
from sigfuse.plans import encode as ENC
from sigfuse.plans import generate as G
from sigfuse.plans import maps as M
from sigfuse.plans import vectors as VP

SCALES = ["sf0.001", "odd"]


def _points(spark, base):
    rows = C.correlatable_signals(spark, base).select("id", "t", "label", "unit").orderBy("id").collect()
    ids = np.array([r["id"] for r in rows], dtype=np.int64)
    t = np.array([r["t"] for r in rows], dtype=np.int64)
    u = np.array([r["unit"] for r in rows], dtype=np.float64).reshape(len(rows), -1)
    labels = [r["label"] for r in rows]
    return ids, t, u, labels


def _brute_links(ids, t, u, window):
    """Index pairs (i < j by id) with cosine >= 0.8 and gap <= window (scalar or per-pair matrix)."""
    cos = u @ u.T
    gap = np.abs(t[:, None] - t[None, :])
    ok = (cos >= 0.8) & (gap <= window)
    i, j = np.nonzero(np.triu(ok, k=1))
    return i, j, cos


def _components(n, pairs):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("scale", SCALES)
def test_projection_equals_numpy_pca(spark, scale):
    base = data_dir(scale)
    rows = spark.read.parquet(f"{base}/signal_vectors.parquet").filter("variant = 'base'") \
        .dropDuplicates(["id"]).collect()
    known = {r["id"] for r in spark.read.parquet(f"{base}/signals.parquet").select("id").collect()}
    vecs = {r["id"]: r["embedding"] for r in rows
            if r["id"] in known and r["embedding"] is not None and len(r["embedding"]) == 32
            and all(x is not None for x in r["embedding"])}
    order = sorted(vecs)
    x = np.array([vecs[i] for i in order], dtype=np.float64)
    xc = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    comps = vt[:2].T
    for j in range(2):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] = -comps[:, j]
    want = xc @ comps
    got = {r["id"]: (r["pc1"], r["pc2"], r["in_focus"]) for r in M.embedding_projection_2d(spark, base).collect()}
    assert sorted(got) == order
    for k, i in enumerate(order):
        assert abs(got[i][0] - want[k, 0]) < 1e-6 and abs(got[i][1] - want[k, 1]) < 1e-6
        assert got[i][2] is False


def test_projection_flags_the_focus_cluster(spark):
    base = data_dir("sf0.001")
    c = C.run_clustering(spark, base)
    key = c.membership.agg({"cluster_key": "min"}).first()[0]
    members = {r["id"] for r in c.membership.filter(f"cluster_key = {key}").collect()}
    flagged = {r["id"] for r in M.embedding_projection_2d(spark, base, focus_key=key).filter("in_focus").collect()}
    assert flagged == members


def _newton_softmax(x, y, k, c=1.0, iters=60):
    """Exact optimum of 0.5*|W|^2 + C * sum log-loss (intercepts unpenalised), by Newton steps."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros((k, d + 1))
    onehot = np.eye(k)[y]
    reg = np.ones(d + 1)
    reg[-1] = 0.0
    for _ in range(iters):
        z = xb @ w.T
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        grad = (c * (p - onehot).T @ xb + w * reg).ravel()
        h = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                s = p[:, a] * ((a == b) - p[:, b])
                h[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = c * (xb.T * s) @ xb
        h += np.diag(np.tile(reg, k)) + 1e-9 * np.eye(k * (d + 1))
        step = np.linalg.solve(h, grad)
        w -= step.reshape(k, d + 1)
        if np.abs(step).max() < 1e-10:
            break
    return w


def test_trained_classifier_reaches_optimum_accuracy(spark, tmp_path):
    base = data_dir("sf0.001")
    split = K.split_set(spark, base).collect()
    classes = sorted({r["label"] for r in split})
    idx = {lab: i for i, lab in enumerate(classes)}

    def arrays(part):
        rows = [r for r in split if r["split"] == part]
        return (np.array([r["embedding"] for r in rows], dtype=np.float64),
                np.array([idx[r["label"]] for r in rows]))

    xtr, ytr = arrays("train")
    xte, yte = arrays("test")
    w = _newton_softmax(xtr, ytr, len(classes))
    best = float(np.mean(np.argmax(np.hstack([xte, np.ones((len(xte), 1))]) @ w.T, axis=1) == yte))
    table = {r["label"]: r for r in K.train_classifier(spark, base, out_dir=str(tmp_path / "train")).collect()}
    assert sorted(table) == classes
    wt = np.array([table[lab]["coef"] + [table[lab]["intercept"]] for lab in classes])
    got = float(np.mean(np.argmax(np.hstack([xte, np.ones((len(xte), 1))]) @ wt.T, axis=1) == yte))
    assert got >= best - 0.02
    for name in ("model", "coefficients", "class_dictionary"):
        assert (tmp_path / "train" / name).exists()


def test_logged_run_records_accuracy(spark, tmp_path):
    base = data_dir("sf0.001")
    rows = {(r["kind"], r["key"]): r["value"]
            for r in K.log_training_run(spark, base, log_dir=str(tmp_path / "runs")).collect()}
    acc = {r["split"]: r["accuracy"] for r in K.classifier_accuracy(spark, base).collect()}
    assert rows[("tag", "model_variant")] == "base" and rows[("tag", "stage")] == "train"
    assert float(rows[("param", "C")]) == 1.0 and int(rows[("param", "max_iter")]) == 1000
    assert float(rows[("param", "test_size")]) == 0.2 and int(rows[("param", "random_state")]) == 42
    assert abs(float(rows[("metric", "train_accuracy")]) - acc["train"]) < 1e-9
    assert abs(float(rows[("metric", "test_accuracy")]) - acc["test"]) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_generated_signals_follow_the_templates(spark, scale):
    base = data_dir(scale)
    out = G.generate_incident_signals(spark, base).collect()
    incidents = {r["incident_group_id"]: r["label"]
                 for r in G.incidents_from_signals(spark.read.parquet(f"{base}/signals.parquet")).collect()}
    groups = {}
    for r in out:
        groups.setdefault(r["incident_group_id"], []).append(r)
    # Label quotas thin the incidents to the class shares; the largest class keeps all of its incidents.
    assert set(groups) <= set(incidents)
    assert {g for g, lab in incidents.items() if lab == "authentication_failure"} <= set(groups)
    assert len({r["id"] for r in out}) == len(out)
    for rows in groups.values():
        srcs = [r["source_type"] for r in rows]
        assert 1 <= len(rows) <= 3 and len(set(srcs)) == len(srcs) and set(srcs) <= set(G.SOURCES)
        assert len({r["label"] for r in rows}) == 1
        for r in rows:
            assert r["priority"] in ("low", "medium", "high") and r["text"]
    again = G.generate_incident_signals(spark, base).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


@pytest.mark.parametrize("scale", SCALES)
def test_encoded_texts_are_fixed_length_and_repeatable(spark, scale):
    base = data_dir(scale)
    rows = ENC.encode_texts(spark, base).collect()
    ids = {r["id"] for r in spark.read.parquet(f"{base}/signals.parquet").select("id").collect()}
    assert {r["id"] for r in rows} == ids and len(rows) == len(ids)
    assert all(len(r["embedding"]) == 32 and r["variant"] == "base" for r in rows)
    again = {r["id"]: r["embedding"] for r in ENC.encode_texts(spark, base).collect()}
    assert all(np.allclose(r["embedding"], again[r["id"]]) for r in rows)


@pytest.mark.parametrize("requested", ["nonexistent", "Finetuned"])
def test_select_variant_falls_back_to_base(spark, requested):
    base = data_dir("odd")
    got = VP.select_variant(spark, base, requested=requested).collect()
    assert got and {r["variant_used"] for r in got} == {"base"}
    usable_base = VP.select_variant(spark, base, requested="base").collect()
    assert sorted(r["id"] for r in got) == sorted(r["id"] for r in usable_base)


def test_compare_named_runs(spark):
    base = data_dir("sf0.001")
    log = spark.read.parquet(f"{base}/run_log.parquet").collect()
    runs = sorted({r["run_id"] for r in log})
    run_a, run_b = runs[0], runs[1]
    last = {}
    for r in log:
        if r["run_id"] in (run_a, run_b):
            k = (r["run_id"], r["kind"], r["key"])
            if k not in last or (r["step"], r["logged_at"]) > last[k][0]:
                last[k] = ((r["step"], r["logged_at"]), r["value"])
    keys = {(kind, key) for _, kind, key in last}
    got = {(r["kind"], r["key"]): r for r in K.compare_runs(spark, base, run_a=run_a, run_b=run_b).collect()}
    assert set(got) == keys
    for kind, key in keys:
        va = last.get((run_a, kind, key), (None, None))[1]
        vb = last.get((run_b, kind, key), (None, None))[1]
        r = got[(kind, key)]
        assert (r["value_a"], r["value_b"]) == (va, vb)
        try:
            fa, fb = float(va), float(vb)
        except (TypeError, ValueError):
            fa = fb = float("nan")
        finite = kind == "metric" and all(x == x and abs(x) != float("inf") for x in (fa, fb))
        assert (r["delta"] is None) == (not finite)
        if finite:
            assert abs(r["delta"] - (fb - fa)) < 1e-9
