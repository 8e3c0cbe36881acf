"""Run-log lines equal lines formatted with Python's own number formatting."""

import os

from gradeflow.plans import episodes
from gradeflow.plans.grading import grading


def test_run_log_lines_match_python_formatting(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    g = grading(spark, root)
    kept = g.kept.select("episode_id", "step_number", "query", "reward", "done",
                         "exec_error").collect()
    summary = {r.episode_id: r for r in episodes._summary(g).collect()}
    by_episode = {}
    for r in kept:
        by_episode.setdefault(r.episode_id, []).append(r)
    want = set()
    scores = []
    for eid, steps in by_episode.items():
        steps.sort(key=lambda r: r.step_number)
        s = summary[eid]
        want.add((eid, 1, f"[START] task={s.task_name} env=local model={s.model}"))
        for r in steps:
            action = str(r.query).replace("\n", " ")[:120]
            want.add((eid, r.step_number + 1,
                      f"[STEP] step={r.step_number} action={action} reward={r.reward:.2f} "
                      f"done={str(r.done).lower()} error={r.exec_error or 'null'}"))
        rewards = ",".join(f"{r.reward:.2f}" for r in steps)
        want.add((eid, len(steps) + 2, f"[END] success={str(s.success).lower()} steps={len(steps)} "
                                        f"score={s.score:.3f} rewards={rewards}"))
        scores.append(round(s.score * 1000))
    average = sum(scores) / (1000 * len(scores))
    want.add((None, 1, f"[SUMMARY] average_score={average:.3f} tasks={len(scores)}"))
    got = {tuple(r) for r in episodes.export_run_log(spark, root, os.path.join(scratch, "log")).collect()}
    assert got == want
    text = spark.read.text(os.path.join(scratch, "log", "text")).collect()
    # Errors are written unchanged, so a multi-line error spans several text lines.
    assert len(text) == sum(line.count("\n") + 1 for _, _, line in want)
    assert text[-1].value.startswith("[SUMMARY]")
