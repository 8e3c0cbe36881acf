"""The ability/difficulty fit reaches the penalized maximum-likelihood optimum (checked by Newton's method)."""

import random

import numpy as np

from gradeflow.plans.irt import fit_ability_difficulty


def _newton(obs, models, tasks):
    m_index = {m: i for i, m in enumerate(models)}
    t_index = {t: len(models) + j for j, t in enumerate(tasks)}
    theta = np.zeros(len(models) + len(tasks))
    for _ in range(100):
        grad = -theta.copy()
        hess = -np.eye(len(theta))
        for m, t, y in obs:
            i, j = m_index[m], t_index[t]
            p = 1 / (1 + np.exp(-(theta[i] - theta[j])))
            g = y - p
            grad[i] += g
            grad[j] -= g
            w = p * (1 - p)
            hess[i, i] -= w
            hess[j, j] -= w
            hess[i, j] += w
            hess[j, i] += w
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return {("model", m): theta[m_index[m]] for m in models} | {
        ("task", t): theta[t_index[t]] for t in tasks}


def test_fit_matches_newton_optimum(spark):
    random.seed(2)
    # Solved/unsolved outcomes made up for this test.
    obs = [(f"m{random.randint(0, 4)}", f"t{random.randint(0, 9)}", random.random() < 0.6)
           for _ in range(600)]
    df = spark.createDataFrame(obs, "model string, task_name string, solved boolean")
    got = {(r.kind, r.name): (r.value, r.n) for r in fit_ability_difficulty(df).collect()}
    models = sorted({o[0] for o in obs})
    tasks = sorted({o[1] for o in obs})
    want = _newton([(m, t, float(y)) for m, t, y in obs], models, tasks)
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key][0] - value) <= max(0.001, 0.01 * abs(value)), (key, got[key], value)
    assert got[("model", "m0")][1] == sum(1 for o in obs if o[0] == "m0")


def test_result_does_not_read_the_observations_again(spark, scratch):
    path = f"{scratch}/observations"
    rows = [("a", "t1", True), ("a", "t2", False), ("b", "t1", True), ("b", "t1", False)]
    spark.createDataFrame(rows, "model string, task_name string, solved boolean").write.parquet(path)
    fitted = fit_ability_difficulty(spark.read.parquet(path))
    assert not [f for f in fitted.inputFiles() if path in f]
    assert {(r["kind"], r["name"]): r["n"] for r in fitted.collect()} == {
        ("model", "a"): 2, ("model", "b"): 2, ("task", "t1"): 3, ("task", "t2"): 1}
