"""Session features and labels on small hand-built logs with known answers."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from churnwise.operators import cleaning, labels, sessions
from churnwise.sources.schema import LOG_COLUMNS, LOG_SCHEMA

MINUTE = 60_000
BASE = 1_740_000_000_000  # an arbitrary UTC instant, made up for the test


def session_table(spark, rows):
    """rows: (user, session, start minute, length, songs, cancels)."""
    data = [
        Row(
            userId=u,
            sessionId=s,
            ts=BASE + m * MINUTE,
            registration=BASE - 86_400_000,
            length=float(length),
            numberOfSongs=songs,
            page_cancellation_confirmation=c,
        )
        for u, s, m, length, songs, c in rows
    ]
    return spark.createDataFrame(data)


HAND = [
    ("a", 1, 0, 300, 2, 0),
    ("a", 2, 60, 100, 1, 0),
    ("a", 3, 180, 0, 0, 0),
    ("a", 4, 1440, 200, 1, 0),
    ("a", 5, 2880, 400, 2, 1),
    ("a", 6, 4320, 200, 1, 0),
    ("b", 7, 0, 0, 0, 0),
    ("c", 8, 0, 50, 1, 0),
    ("c", 9, 30, 150, 1, 0),
]


@pytest.fixture(scope="module")
def features(spark):
    return sessions.session_feature_frame(session_table(spark, HAND))


def by_session(df, *cols):
    return {r["sessionId"]: tuple(r[c] for c in cols) for r in df.select("sessionId", *cols).collect()}


def test_recency_deviation_and_normalised_length(features):
    got = by_session(features, "activity_recency", "deviation_from_avg_length", "normalized_length")
    expected = {
        1: (0, 100, 1.5),
        2: (60, -100, 0.5),
        3: (120, -200, 0),
        4: (1260, 0, 1),
        5: (1440, 200, 2),
        6: (1440, 0, 1),
        7: (0, 0, 0),
        8: (0, -50, 0.5),
        9: (30, 50, 1.5),
    }
    for sid, values in expected.items():
        assert got[sid] == pytest.approx(values), sid


def test_account_statistics_and_imputed_intervals(features):
    got = by_session(
        features, "avg_session_length", "avg_songs_per_session", "avg_session_interval", "stddev_session_interval"
    )
    assert got[1] == pytest.approx((200, 7 / 6, 864, 710.689806))
    assert got[7] == pytest.approx((0, 0, 543.75, 0))
    assert got[8] == pytest.approx((100, 1, 30, 0))
    assert {r[0] for r in features.select("total_sessions").where("userId = 'a'").collect()} == {6}


def test_global_mean_keeps_first_session_zeros(features):
    t = sessions.user_timeline(sessions.add_timestamps(session_table_from(features)))
    assert sessions.global_mean_value(t) == pytest.approx(543.75)


def session_table_from(features):
    return features.select(
        "userId", "sessionId", "ts", "registration", "length", "numberOfSongs", "page_cancellation_confirmation"
    )


@pytest.mark.parametrize(
    "direction,positives",
    [("before", {2, 3, 4, 5}), ("after", {5, 6})],
)
def test_label_directions(features, direction, positives):
    labelled = labels.churn_labels(features, direction)
    got = {r["sessionId"] for r in labelled.where(F.col("churn") == 1).collect()}
    assert got == positives


def test_labels_cross_day_boundaries(spark):
    # One session per day: the label window must reach into later days.
    rows = [("d", i, i * 1440, 10, 1, 1 if i == 6 else 0) for i in range(1, 9)]
    feats = sessions.session_feature_frame(session_table(spark, rows))
    before = {r["sessionId"] for r in labels.churn_labels(feats, "before").where("churn = 1").collect()}
    after = {r["sessionId"] for r in labels.churn_labels(feats, "after").where("churn = 1").collect()}
    assert before == {3, 4, 5, 6}
    assert after == {6, 7, 8}


def test_two_confirmations_count_once_and_no_cancellation_gives_zeros(spark):
    rows = [("e", 1, 0, 10, 1, 2), ("e", 2, 10, 10, 1, 0), ("f", 3, 0, 10, 1, 0)]
    out = labels.churn_labels(sessions.session_feature_frame(session_table(spark, rows)), "before")
    assert by_session(out, "churn") == {1: (1,), 2: (0,), 3: (0,)}


def test_same_second_sessions_have_zero_recency(spark):
    rows = [("g", 1, 0, 10, 1, 0), ("g", 2, 0, 20, 1, 0)]
    feats = sessions.session_feature_frame(session_table(spark, rows))
    got = by_session(feats, "activity_recency", "avg_session_interval", "stddev_session_interval")
    assert got[1][0] == 0 and got[2][0] == 0
    # No non-zero gap: the global mean (0.0 here, all gaps are zero) fills in.
    assert got[2][1:] == (0.0, 0.0)


def log_rows(spark, rows):
    full = [{c: r.get(c) for c in LOG_COLUMNS} for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_platform_rules(spark):
    agents = ["Mozilla (Mac; Windows NT)", "mac os", None, "X11; Linux", "Windows NT 10"]
    df = log_rows(spark, [{"ts": i, "userAgent": a} for i, a in enumerate(agents)])
    got = [r["platform"] for r in cleaning.with_platform(df).orderBy("ts").collect()]
    assert got == ["Mac", "Other", "Other", "Linux", "Windows"]


def test_tenure_counts_calendar_days(spark):
    day = 86_400_000
    reg = 20_000 * day + day - 60_000  # 23:59 UTC
    act = 20_001 * day + 60_000  # 00:01 UTC the next day
    df = spark.createDataFrame([Row(ts=act, registration=reg)])
    out = sessions.add_tenure(sessions.add_timestamps(df)).first()
    assert out["tenure"] == 1


def test_timestamps_drop_sub_seconds(spark):
    df = spark.createDataFrame([Row(ts=1999, registration=None)], "ts long, registration long")
    out = sessions.add_timestamps(df).select(F.unix_seconds("activity_date").alias("s")).first()
    assert out["s"] == 1


def test_unregistered_paid_action_does_not_qualify(spark):
    rows = [
        {"ts": 1, "userId": "u", "sessionId": 1, "itemInSession": 0, "page": "Home", "level": "paid",
         "status": 200, "registration": None},
        {"ts": 2, "userId": "u", "sessionId": 1, "itemInSession": 1, "page": "Home", "level": "free",
         "status": 200, "registration": 5},
        {"ts": 3, "userId": "v", "sessionId": 1, "itemInSession": 0, "page": "Home", "level": "paid",
         "status": 200, "registration": 5},
    ]
    clean = cleaning.clean_events(log_rows(spark, rows))
    assert {r["userId"] for r in clean.collect()} == {"v"}
    sess = sessions.sessions_from_log(log_rows(spark, rows))
    assert {(r["userId"], r["sessionId"]) for r in sess.collect()} == {("v", 1)}


def test_shared_session_id_gives_two_sessions_and_earliest_tier(spark):
    rows = [
        {"ts": 10, "userId": "p", "sessionId": 7, "itemInSession": 1, "page": "Home", "level": "paid",
         "status": 200, "registration": 1},
        {"ts": 5, "userId": "p", "sessionId": 7, "itemInSession": 0, "page": "Submit Downgrade", "level": "free",
         "status": 307, "registration": 1},
        {"ts": 8, "userId": "q", "sessionId": 7, "itemInSession": 0, "page": "Home", "level": "paid",
         "status": 200, "registration": 1},
    ]
    sess = {r["userId"]: r for r in sessions.sessions_from_log(log_rows(spark, rows)).collect()}
    assert set(sess) == {"p", "q"}
    assert sess["p"]["level"] == "free" and sess["p"]["ts"] == 5
    assert sess["p"]["page_submit_downgrade"] == 1 and sess["p"]["status_307"] == 1


def test_page_vocabulary_flags_collisions(spark):
    rows = [
        {"ts": 1, "userId": "u", "sessionId": 1, "itemInSession": 0, "page": "Thumbs Up", "level": "paid",
         "status": 307, "registration": 1},
        {"ts": 2, "userId": "u", "sessionId": 1, "itemInSession": 1, "page": "thumbs_up", "level": "paid",
         "status": 307, "registration": 1},
        {"ts": 3, "userId": "u", "sessionId": 1, "itemInSession": 2, "page": "Home", "level": "paid",
         "status": 200, "registration": 1},
    ]
    vocab = {(r["kind"], r["value"]): r for r in cleaning.page_vocabulary(cleaning.clean_events(log_rows(spark, rows))).collect()}
    assert vocab[("page", "Thumbs Up")]["column_name"] == "page_thumbs_up"
    assert vocab[("page", "Thumbs Up")]["collides"] and vocab[("page", "thumbs_up")]["collides"]
    assert not vocab[("page", "Home")]["collides"]
    assert vocab[("status", "307")]["rows"] == 2


def test_only_single_session_accounts_give_zero_gaps(spark):
    rows = [("h", 1, 0, 10, 1, 0), ("i", 2, 5, 20, 2, 0)]
    feats = sessions.session_feature_frame(session_table(spark, rows))
    got = by_session(feats, "activity_recency", "avg_session_interval", "stddev_session_interval")
    assert got == {1: (0.0, 0.0, 0.0), 2: (0.0, 0.0, 0.0)}


def test_timeline_and_labels_match_brute_force_on_generated_logs(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    session = st.tuples(
        st.sampled_from(["p", "q"]),
        st.integers(0, 5 * 1440),  # start minute over five days
        st.integers(0, 1),  # cancels in this session
    )

    @settings(max_examples=6, deadline=None)
    @given(st.lists(session, min_size=1, max_size=25))
    def check(generated):
        rows = [(u, i + 1, m, 10, 1, c) for i, (u, m, c) in enumerate(generated)]
        feats = sessions.session_feature_frame(session_table(spark, rows))
        before = by_session(labels.churn_labels(feats, "before"), "churn", "_pos", "activity_recency")
        after = by_session(labels.churn_labels(feats, "after"), "churn")
        for user in {u for u, *_ in rows}:
            mine = sorted((m, s, c) for u, s, m, _, _, c in rows if u == user)
            for i, (m, s, c) in enumerate(mine):
                want_before = int(any(x[2] for x in mine[i : i + 4]))
                want_after = int(any(x[2] for x in mine[max(0, i - 3) : i + 1]))
                gap = float(m - mine[i - 1][0]) if i else 0.0
                assert before[s] == (want_before, i + 1, gap), (user, s)
                assert after[s] == (want_after,), (user, s)

    check()
