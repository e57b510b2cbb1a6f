"""Feed ingest, streams and incremental refresh: restarts and reruns add nothing."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import table_dir
from churnwise.operators import sessions
from churnwise.plans import ingest, labelled_sessions, upsert
from churnwise.sources.buckets import read_buckets
from churnwise.sources.feed import parse_feed
from churnwise.sources.log import read_table
from churnwise.sources.tables import read_batches
from churnwise.streaming import alerts, feed_stream, session_stream



def scratch():
    return tempfile.mkdtemp(prefix="churnwise-stream-")


def test_parse_feed_reasons(spark):
    # Feed lines made up for the test, including broken ones.
    lines = [
        (1, '{"ts":1,"userId":"","sessionId":2,"itemInSession":0,"page":"Home","status":200}'),
        (2, ' {"ts":"17","userId":"u","sessionId":2,"itemInSession":1,"page":"Home","status":200,"appVersion":"9"}\r'),
        (3, '{"ts":1,"sessionId":2,"itemInSession":0,"page":"Home","status":200}'),
        (4, '{"ts":1,"userId":"u","sessionId":"2","itemInSession":0,"page":"Home","status":200}'),
        (5, '{"ts":1,"userId":"u","sessionId":2,"itemInSe'),
        (6, ''),
        (7, '{"ts":1.5,"userId":"u","sessionId":2,"itemInSession":0,"page":"Home","status":200}'),
    ]
    df = spark.createDataFrame([(o, None, l) for o, l in lines], "msgOffset long, receivedAt timestamp, line string")
    got = {r["msgOffset"]: r for r in parse_feed(df).collect()}
    assert got[1]["reason"] is None and got[1]["userId"] == ""
    assert got[2]["reason"] is None and got[2]["ts"] == 17
    assert [got[i]["reason"] for i in (3, 4, 5, 6, 7)] == ["schema", "schema", "malformed", "malformed", "schema"]
    assert got[5]["ts"] is None


def test_ingest_rerun_adds_nothing(spark):
    folder = table_dir("sf0.001")
    root = scratch()
    log = read_table(spark, folder, "listen_events")
    lines = read_table(spark, folder, "event_lines")
    ingest.ingest(lines, log, f"{root}/log", f"{root}/quarantine")
    first = read_batches(spark, f"{root}/log", ingest.ACTION_SCHEMA).count()
    quarantined = read_batches(spark, f"{root}/quarantine", ingest.QUARANTINE_SCHEMA).count()
    ingest.ingest(lines, log, f"{root}/log", f"{root}/quarantine")
    assert read_batches(spark, f"{root}/log", ingest.ACTION_SCHEMA).count() == first > 0
    assert read_batches(spark, f"{root}/quarantine", ingest.QUARANTINE_SCHEMA).count() == quarantined


def split_into_files(spark, df, order, parts, target):
    """Write ``df`` as ``parts`` files in ``order`` so a stream reads it in pieces."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{target}/part{p:03d}")
    return target


def test_feed_stream_in_pieces_with_restart_equals_batch_ingest(spark):
    folder = table_dir("sf0.001")
    root = scratch()
    log = read_table(spark, folder, "listen_events")
    lines = read_table(spark, folder, "event_lines")
    feed_dir = split_into_files(spark, lines, "msgOffset", 4, f"{root}/feed")
    files = sorted(os.path.join(feed_dir, d) for d in os.listdir(feed_dir))
    checkpoint = f"{root}/checkpoint"
    # A first run over the first two files, then a restart over all four.
    staged = f"{root}/staged"
    os.makedirs(staged)
    for f in files[:2]:
        os.symlink(f, os.path.join(staged, os.path.basename(f)))
    feed_stream.feed_stream(spark, f"{staged}/*", log, f"{root}/log", f"{root}/q", checkpoint, 1).awaitTermination()
    for f in files[2:]:
        os.symlink(f, os.path.join(staged, os.path.basename(f)))
    feed_stream.feed_stream(spark, f"{staged}/*", log, f"{root}/log", f"{root}/q", checkpoint, 1).awaitTermination()
    streamed = read_batches(spark, f"{root}/log", ingest.ACTION_SCHEMA)
    batch_root = scratch()
    ingest.ingest(lines, log, f"{batch_root}/log", f"{batch_root}/q")
    batch = read_batches(spark, f"{batch_root}/log", ingest.ACTION_SCHEMA)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    q_stream = read_batches(spark, f"{root}/q", ingest.QUARANTINE_SCHEMA).select("msgOffset", "reason")
    q_batch = read_batches(spark, f"{batch_root}/q", ingest.QUARANTINE_SCHEMA).select("msgOffset", "reason")
    assert q_stream.exceptAll(q_batch).count() == 0 and q_batch.exceptAll(q_stream).count() == 0


def test_session_stream_in_pieces_with_restart_equals_rollup(spark):
    folder = table_dir("odd")
    root = scratch()
    log = read_table(spark, folder, "listen_events")
    ordered = log.withColumn("_i", F.monotonically_increasing_id())
    log_dir = split_into_files(spark, ordered, "_i", 5, f"{root}/log")
    staged = f"{root}/staged"
    os.makedirs(staged)
    files = sorted(os.path.join(log_dir, d) for d in os.listdir(log_dir))
    for f in files[:3]:
        os.symlink(f, os.path.join(staged, os.path.basename(f)))
    session_stream.session_stream(spark, f"{staged}/*", root, 1, bucket_ids=50).awaitTermination()
    for f in files[3:]:
        os.symlink(f, os.path.join(staged, os.path.basename(f)))
    session_stream.session_stream(spark, f"{staged}/*", root, 1, bucket_ids=50).awaitTermination()
    stored = read_buckets(spark, f"{root}/sessions")
    assert stored.count() == stored.select("userId", "sessionId").distinct().count()
    streamed = session_stream.current_sessions(spark, root)
    expected = sessions.sessions_from_log(log).select(*sessions.ROLLUP_COLUMNS)
    assert streamed.count() == expected.count()
    exact = [c for c in sessions.ROLLUP_COLUMNS if c != "length"]
    assert streamed.select(*exact).exceptAll(expected.select(*exact)).count() == 0
    # Play time is a float sum, whose last bits depend on the order of addition.
    joined = streamed.alias("s").join(expected.alias("e"), ["userId", "sessionId"])
    assert joined.where(F.abs(F.col("s.length") - F.col("e.length")) > 1e-6).count() == 0


def cancel_line(user, ts, level="paid", page="Cancellation Confirmation"):
    return (
        f'{{"ts":{ts},"userId":"{user}","sessionId":5,"itemInSession":3,"page":"{page}",'
        f'"auth":"Cancelled","method":"GET","status":200,"level":"{level}"}}'
    )


def test_alerts_once_per_account_across_restarts(spark):
    # Feed lines made up for the test: repeats, a late earlier line, an empty
    # account, a broken line and other pages.
    files = [
        [(1, cancel_line("a", 5000)), (2, cancel_line("b", 7000, "free")), (3, cancel_line("x", 1, page="Home"))],
        [(4, cancel_line("a", 5000)), (5, '{"ts":1,"userId":"c","page":"Cancellation Confirmation"'),
         (6, cancel_line("", 100))],
        [(7, cancel_line("b", 6500, "paid")), (8, cancel_line("c", 9000)), (9, cancel_line("c", 9000, "free"))],
    ]
    root = scratch()
    for i, rows in enumerate(files):
        df = spark.createDataFrame([(o, None, l) for o, l in rows], "msgOffset long, receivedAt timestamp, line string")
        df.coalesce(1).write.parquet(f"{root}/feed/part{i}")
    staged = f"{root}/staged"
    os.makedirs(staged)
    for i in range(3):
        os.symlink(f"{root}/feed/part{i}", f"{staged}/part{i}")
        # One run per arriving file: every run is a restart from the checkpoint.
        alerts.alert_stream(spark, f"{staged}/*", f"{root}/state", f"{root}/alerts", f"{root}/cp", 1).awaitTermination()
    alerts.alert_stream(spark, f"{staged}/*", f"{root}/state", f"{root}/alerts", f"{root}/cp", 1).awaitTermination()
    emitted = alerts.emitted_alerts(spark, f"{root}/alerts")
    assert sorted(r["userId"] for r in emitted.collect()) == ["a", "b", "c"]
    final = {r["userId"]: r for r in alerts.current_cancellations(spark, f"{root}/state").collect()}
    assert set(final) == {"a", "b", "c"}
    assert final["a"]["first_offset"] == 1
    assert final["b"]["level"] == "paid" and final["b"]["first_offset"] == 2
    assert final["b"]["cancelled_at"].timestamp() == 6.5
    assert final["c"]["level"] == "paid" and final["c"]["first_offset"] == 8


def test_upsert_twice_equals_full_rebuild(spark):
    folder = table_dir("sf0.001")
    root = scratch()
    log = read_table(spark, folder, "listen_events")
    ingest.ingest(read_table(spark, folder, "event_lines"), log, f"{root}/log", f"{root}/q")
    new = read_batches(spark, f"{root}/log", ingest.ACTION_SCHEMA).select(*log.columns)
    full = ingest.full_log(log, f"{root}/log")
    once = upsert.upsert_labelled_sessions(spark, full, new, f"{root}/table", base_log=log)
    twice = upsert.upsert_labelled_sessions(spark, full, new, f"{root}/table", base_log=log)
    rebuilt = labelled_sessions.build_labelled_sessions(full)
    cols = [c for c in rebuilt.columns if c not in ("avg_session_interval", "deviation_from_avg_length", "normalized_length")]
    for table in (once, twice):
        assert table.count() == rebuilt.count()
        assert table.select(*cols).exceptAll(rebuilt.select(*cols)).count() == 0
    diff = twice.join(rebuilt, ["userId", "sessionId"]).where(
        F.abs(twice["avg_session_interval"] - rebuilt["avg_session_interval"]) > 1e-9
    )
    assert diff.count() == 0


def test_upsert_leaves_the_files_of_other_accounts(spark):
    log = read_table(spark, table_dir("sf0.001"), "listen_events")
    table = f"{scratch()}/table"
    upsert.build_table(log, table)
    before = set(read_buckets(spark, table).inputFiles())
    one = log.where("level = 'paid' and registration is not null").select("userId").first()[0]
    new = log.where(F.col("userId") == one).limit(1).withColumn("ts", F.col("ts") + 1)
    found = upsert.upsert_labelled_sessions(spark, log.unionByName(new), new, table)
    after = set(read_buckets(spark, table).inputFiles())
    assert len(before - after) == 1 and len(after - before) == 1
    rebuilt = labelled_sessions.build_labelled_sessions(log.unionByName(new))
    assert found.select("userId", "sessionId", "itemInSession", "churn").exceptAll(
        rebuilt.select("userId", "sessionId", "itemInSession", "churn")
    ).isEmpty()
    assert found.count() == rebuilt.count()


def test_known_actions_removed_alike_with_and_without_broadcast(spark):
    folder = table_dir("odd")
    log = read_table(spark, folder, "listen_events")
    actions, _ = ingest.feed_actions(read_table(spark, folder, "event_lines"))
    small = ingest.without_known(actions, log)
    shuffled = ingest.without_known(actions, log, broadcast_rows=0)
    assert small.count() > 0
    assert small.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(small).count() == 0


def test_parse_verdicts_match_the_sql_on_generated_lines(spark):
    import json

    import duckdb
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from churnwise.sources.feed import FEED_PARSE_CTES

    value = {
        "ts": st.sampled_from([1745452807718, "1745452807718", "17x", 1.5, None, "skip"]),
        "userId": st.sampled_from(["1000054", "", 7, None, "skip"]),
        "sessionId": st.sampled_from([398, "398", None, "skip"]),
        "itemInSession": st.sampled_from([0, 72, "0", "skip"]),
        "page": st.sampled_from(["NextSong", "Home", 5, None, "skip"]),
        "status": st.sampled_from([200, 404, "200", "skip"]),
        "length": st.sampled_from([341.78391, None, "skip"]),
    }
    # Feed lines made up for the test, including broken and mistyped ones.
    line = st.builds(
        lambda fields, pad, cut: (" " * pad)
        + json.dumps({k: v for k, v in fields.items() if v != "skip"})[: None if cut == 0 else -cut]
        + ("\r" if pad else ""),
        st.fixed_dictionaries(value),
        st.integers(0, 2),
        st.sampled_from([0, 0, 0, 1, 5]),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(line, min_size=1, max_size=30))
    def check(lines):
        rows = [(i, None, text) for i, text in enumerate(lines)]
        df = spark.createDataFrame(rows, "msgOffset long, receivedAt timestamp, line string")
        got = {r["msgOffset"]: (r["reason"], r["ts"], r["userId"]) for r in parse_feed(df, partitions=2).collect()}
        con = duckdb.connect()
        con.execute("CREATE TABLE event_lines (msgOffset BIGINT, receivedAt TIMESTAMP, line VARCHAR)")
        con.executemany("INSERT INTO event_lines VALUES (?, ?, ?)", [list(r) for r in rows])
        con.execute("CREATE TABLE listen_events AS SELECT * FROM (SELECT 1) WHERE false")
        sql = FEED_PARSE_CTES + "\nSELECT c.msgOffset, c.reason, v.ts, v.userId FROM checked c LEFT JOIN valid v USING (msgOffset)"
        want = {o: (reason, ts, user) for o, reason, ts, user in con.execute(sql).fetchall()}
        assert got == want

    check()


def test_lines_with_more_than_one_valid_object_are_set_apart(spark):
    # Made-up feed lines, deliberately corrupted.
    good = (
        '{"ts": 1, "userId": "a", "sessionId": 1, "itemInSession": 0, "page": "Home", "auth": "Logged In", '
        '"method": "GET", "status": 200, "level": "free", "extra": {"a": {"b": "}{"}}}'
    )
    lines = [good, good + " trailing", good + good, good.replace('"ts": 1', '"ts": "99999999999999999999"')]
    rows = [(i, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "msgOffset long, receivedAt timestamp, line string")
    reasons = {r["msgOffset"]: r["reason"] for r in parse_feed(df).collect()}
    assert reasons == {0: None, 1: "malformed", 2: "malformed", 3: "schema"}


def test_lines_nested_deeply_and_lines_with_more_than_an_object(spark):
    # Lines made up for the test.
    action = '{"ts": 1, "userId": "a", "sessionId": 1, "itemInSession": 0, "page": "Home", "status": 200%s}'
    deep = action % (', "extra": ' + '{"x": ' * 50 + '"}}{"' + "}" * 50)
    lines = [deep, action % ', "song": "a \\"quoted\\" {brace"', action % "" + " {}", action % "" + " x", "{}{}", "[1]", "}{", ""]
    rows = [(i, None, line) for i, line in enumerate(lines)]
    parsed = parse_feed(spark.createDataFrame(rows, "msgOffset long, receivedAt timestamp, line string"))
    reasons = [r["reason"] for r in parsed.orderBy("msgOffset").collect()]
    assert reasons == [None, None] + ["malformed"] * 6
