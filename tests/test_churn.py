"""Churn scores against a constant guess, and without any influence of later exports."""

import datetime as dt
import math

import pytest

from reelhouse import jobs
from reelhouse.plans import churn, lifecycle
from reelhouse.sources.feeds import Feeds

DAY = dt.date(2022, 3, 1)


def _scores(rows):
    return {tuple(r)[:3]: r["churn_probability"] for r in rows}


def test_scores_beat_the_constant_share(spark, mid_folder):
    rows = jobs.churn_risk_scores(spark, mid_folder, day=DAY).collect()
    share = sum(r["ended"] for r in rows) / len(rows)
    loss = lambda p, ended: -math.log(p if ended else 1 - p)
    held = lambda p: min(max(p, 0.001), 0.999)
    own = sum(loss(held(r["churn_probability"]), r["ended"]) for r in rows) / len(rows)
    constant = sum(loss(held(share), r["ended"]) for r in rows) / len(rows)
    assert own < constant


@pytest.mark.parametrize("day", [DAY, dt.date(2001, 1, 1)])
def test_later_exports_change_no_score(spark, odd_folder, day):
    f = Feeds(spark, odd_folder)
    known = f"daydate <= {day:%Y%m%d}"
    history = lifecycle.entitlement_history(f.entitlements, f.entitlement_cancellations)
    every = churn.churn_risk_scores(history, f.transactions, f.playback_sessions, day).collect()
    early = churn.churn_risk_scores(history.where(known), f.transactions.where(known), f.playback_sessions.where(known), day).collect()
    assert _scores(every) == pytest.approx(_scores(early)) and all(0 <= p <= 1 for p in _scores(every).values())
