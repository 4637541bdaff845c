"""Page scores against the exact solution of the reader's steps."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.operators.link_rank import link_scores
from tessera.plans import clicks, clicks_sql
from tests.compare import compare, duck_connection
from tests.conftest import data_root


def exact_scores(links: list[tuple[str, str, float]], follow: float = 0.85) -> dict[str, float]:
    """The stationary shares of the whole transition table, by a linear solve."""
    pages = sorted({p for a, b, _ in links for p in (a, b)})
    place = {p: i for i, p in enumerate(pages)}
    weights = np.zeros((len(pages), len(pages)))
    for a, b, w in links:
        weights[place[a], place[b]] += w
    out = weights.sum(1, keepdims=True)
    steps = np.where(out > 0, follow * weights / np.maximum(out, 1) + (1 - follow) / len(pages), 1 / len(pages))
    system = np.vstack([steps.T - np.eye(len(pages)), np.ones(len(pages))])
    return dict(zip(pages, np.linalg.lstsq(system, np.r_[np.zeros(len(pages)), 1], rcond=None)[0]))


def test_scores_are_within_a_hundredth(spark):
    cases = [
        [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("d", "a", 5)],
        [("a", "b", 1), ("b", "a", 1), *[(f"p{i}", "a", 1) for i in range(300)]],  # two pages in turn, one of them popular
        [("a", "a", 9), ("b", "a", 1), ("a", "c", 1)],
        [("a", "b", 0), ("c", "c", 0)],  # nothing to follow
        [(f"{i:03}", f"{i + 1:03}", 1) for i in range(40)],
        [("a", "b", 1), ("a", "b", 2), ("a", "c", 1), ("c", "a", 7), ("b", "c", 1)],
    ]
    links = [(f"{i}{a}", f"{i}{b}", w) for i, case in enumerate(cases) for a, b, w in case]
    got = {r["page"]: r["score"] for r in link_scores(spark.createDataFrame(links, "source string, target string, weight long")).collect()}
    exact = exact_scores(links)
    assert sorted(got) == sorted(exact) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[page] / exact[page] - 1) < 0.01 for page in exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_link_rank(spark, folder):
    tables = os.path.join(data_root(), folder)
    ranked = clicks.page_link_rank_job(spark, tables)
    con = duck_connection(tables)
    compare(ranked.select("page", "clicks_in"), con, clicks_sql.CLICKS_INTO_PAGES)
    links = con.sql("SELECT referrer, resource, click_count FROM clickstream WHERE link_category = 'link'").fetchall()
    exact = exact_scores(links)
    for row in ranked.collect():
        assert abs(row["score"] / exact[row["page"]] - 1) < 0.01


def test_no_links(spark):
    assert link_scores(spark.createDataFrame([], "source string, target string, weight long")).count() == 0
