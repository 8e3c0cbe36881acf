"""Plan properties: filters reach the Parquet scan and batch jobs stay inside the JVM."""

import os
import re

import pytest

from gradeflow.plans import business, episodes, grading, primitives


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,pushed", [
    (business.monthly_revenue, "GreaterThanOrEqual(created_at,2024-01-01)"),
    (primitives.filter_equal, "EqualTo(department,Engineering)"),
    (primitives.filter_null, "IsNull(manager_id)"),
])
def test_filters_are_pushed_to_the_scan(spark, data_dir, fn, pushed):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert pushed in plan


@pytest.mark.parametrize("fn", [grading.score_attempts, grading.compare_cells, grading.render_results,
                                episodes.episode_summary])
def test_batch_grading_uses_no_python_evaluation(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_k_uses_window_group_limit(spark, data_dir):
    plan = _plan(grading.trim_episodes(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_verdicts_read_result_cells_once(spark, data_dir):
    plan = grading.match_results(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation ?\[attempt_id#\d+L?,pos#", plan)) == 1


def test_next_prompts_render_one_result_an_episode(spark, data_dir, monkeypatch):
    render, rendered = episodes.render_feedback, []
    monkeypatch.setattr(episodes, "render_feedback", lambda a, cells: rendered.append(a) or render(a, cells))
    prompts = episodes.next_step_prompts(spark, os.path.join(data_dir, "sf0.001"))
    assert 0 < rendered[0].count() <= prompts.count()


def _shown_only(spark, root, monkeypatch, report):
    """Run ``report`` and check that it renders just the results that a later step was shown."""
    render, rendered = episodes.render_feedback, []
    monkeypatch.setattr(episodes, "render_feedback", lambda a, cells: rendered.append(a) or render(a, cells))
    rows, kept = report(spark, root), grading.trim_episodes(spark, root)
    assert rendered[0].count() == kept.where("step_number > 1").count() > 0
    assert rows.count() == kept.count()


def test_prompts_render_only_shown_results(spark, data_dir, monkeypatch):
    _shown_only(spark, os.path.join(data_dir, "sf0.001"), monkeypatch, episodes.build_prompts)


def test_observations_render_only_shown_results(spark, data_dir, monkeypatch):
    _shown_only(spark, os.path.join(data_dir, "sf0.001"), monkeypatch, episodes.build_observations)
