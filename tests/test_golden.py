"""Hand-worked expected outputs for the hand-made rows of ``fixtures``."""

import pytest

from hearken.operators import dimensions as dims
from hearken.operators import lessons as ls
from hearken.operators import listening as lg
from tests import fixtures


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def src(spark):
    return fixtures.sources(spark)


@pytest.fixture(scope="module")
def lookups(src):
    return dict(channels=dims.user_channels(src["users"], src["partner"], src["channel"]),
                lengths=dims.program_lengths(src["programseq"]),
                starts=dims.program_starts(src["experience"]))


@pytest.fixture(scope="module")
def enrolled(src, lookups):
    profiles = dims.user_profiles(src["users"], src["partner"], src["channel"])
    return dims.enrolments(lookups["starts"], profiles, lookups["lengths"])


@pytest.fixture(scope="module")
def fact(spark, src, enrolled):
    return lg.listening_fact(fixtures.listen_rate(spark, src["content"]), enrolled)


def test_user_channels(lookups):
    assert rows(lookups["channels"]) == [(1, 1, "direct"), (2, 2, "ngo"), (3, 2, "ngo")]


def test_program_lengths(lookups):
    assert rows(lookups["lengths"]) == [(7, 112), (8, 24)]


def test_program_starts_count(lookups):
    assert lookups["starts"].count() == 6


def test_fact_and_monthly_counts(fact):
    assert fact.count() == 13
    assert lg.monthly_listening(fact).count() == 12


def test_engagement_tiers(fact):
    got = rows(lg.engagement_tiers(lg.monthly_listening(fact)))
    want = [
        (1, 0, 37, 100, 100, 1.0, "3-High"),
        (1, 0, 38, 40, 160, 0.25, "2-Medium"),
        (1, 2, 39, 5, 100, 0.05, "1-Low"),
        (1, 3, 40, 4, 100, 0.04, "0-Very Low"),
        (1, 6, 43, 50, 100, 0.5, "3-High"),
        (2, 0, 36, 60, 100, 0.6, "3-High"),
        (2, 1, 38, 0, 0, None, "3-High"),
        (2, 3, 39, 10, None, None, "3-High"),
        (2, 3, 40, None, 100, None, "3-High"),
        (2, 13, 49, 30, 100, 0.3, "2-Medium"),
        (3, -1, 39, 90, 100, 0.9, "NA"),
        (3, 0, 40, 70, 100, 0.7, "3-High"),
    ]
    assert [r[:5] + r[6:] for r in got] == [r[:5] + r[6:] for r in want]
    for g, w in zip(got, want):
        assert (g[5] is None and w[5] is None) or g[5] == pytest.approx(w[5])


def test_tier_counts(fact):
    got = rows(lg.tier_counts(lg.engagement_tiers(lg.monthly_listening(fact))))
    assert got == [(1, "2-Medium", 1), (1, "3-High", 2), (3, "1-Low", 1), (3, "3-High", 1),
                   (6, "0-Very Low", 1), (6, "3-High", 1), (12, "2-Medium", 1),
                   (12, "3-High", 1)]


def test_fact_ignores_copies(spark, src, enrolled):
    lr = fixtures.listen_rate(spark, src["content"])
    once = rows(lg.listening_fact(lr, enrolled))
    twice = rows(lg.listening_fact(lr.unionByName(lr), enrolled))
    assert once == twice


@pytest.fixture(scope="module")
def lesson_chain(src, enrolled):
    fact = ls.completed_call_fact(src["campaign"], src["programseq"], enrolled)
    months = ls.call_fact_months(fact)
    totals = ls.program_month_totals(months)
    progress = ls.cumulative_progress(totals)
    return dict(fact=fact, months=months, totals=totals, progress=progress,
                pace=ls.pace_tiers(progress))


def test_lesson_counts(lesson_chain):
    assert lesson_chain["fact"].count() == 70
    assert lesson_chain["months"].count() == 70
    assert lesson_chain["totals"].count() == 8
    assert lesson_chain["progress"].count() == 8


def test_pace_tiers_window_tie(lesson_chain):
    assert rows(lesson_chain["pace"]) == [
        (1, 7, 1, 39, 5, 300, "M"),   # a ROWS frame would give 4 lessons and L
        (1, 7, 3, 40, 30, 1800, "M"),
        (1, 7, 6, 43, 61, 3660, "H"),
        (2, 7, 1, 38, 4, 240, "L"),
        (3, 7, 1, 40, 5, 300, "M"),
    ]


def test_lessons_sum_to_fact_rows(lesson_chain):
    total = lesson_chain["totals"].agg({"nlessons": "sum"}).first()[0]
    assert total == lesson_chain["fact"].count()


def test_all_call_fact_and_counts(src, enrolled):
    assert ls.all_call_fact(src["campaign"], enrolled).count() == 73
    assert ls.call_count(src["campaign"]).first()["n_calls"] == 74


def test_completed_calls_per_user(src):
    assert rows(ls.completed_calls_per_user(src["campaign"])) == [(1, 61), (2, 4), (3, 5),
                                                                  (4, 1)]


def test_call_count_of_empty_log(spark, src):
    assert ls.call_count(src["campaign"].limit(0)).first()["n_calls"] == 0
