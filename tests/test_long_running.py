"""What must hold when jobs run for long: nothing lost, storage bounded, previews seen."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tagstream.functions import tweets as tw
from tagstream.plans import topic_counts
from tagstream.plans.corpus import TransitionStore
from tagstream.sources.feed import ENVELOPE_SCHEMA, stream_feed
from tagstream.streaming.runner import ChangelogSink, SnapshotSink, run_stream
from tagstream.streaming.schedule import keep_running


def add_messages(spark, folder, texts, first_offset):
    rows = [(None, bytearray(t.encode()), "chatter", 0, first_offset + i, None, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.coalesce(1).write.mode("append").parquet(folder)
    return [os.path.join(folder, f) for f in set(os.listdir(folder)) - before if f.endswith(".parquet")]


def test_resumed_stream_reads_files_with_old_times(spark, tmp_path):
    folder, counts = str(tmp_path / "feed"), []

    def catch_up():
        messages = stream_feed(spark, folder, "chatter").select("value")
        run_stream(messages, str(tmp_path / "checkpoint"), lambda batch, _: counts.append(batch.count()), "append")

    add_messages(spark, folder, ["a", "b"], 0)
    catch_up()
    for path in add_messages(spark, folder, ["c"], 2):
        os.utime(path, (time.time() - 10 * 86400,) * 2)
    catch_up()
    assert sum(counts) == 3


def test_job_keeps_running_while_files_arrive(spark, tmp_path):
    data = str(tmp_path / "data")
    folder = f"{data}/text_feed.parquet"
    os.makedirs(data)
    add_messages(spark, folder, ["#x #x"], 0)
    job = keep_running(topic_counts.running_hashtag_counts, spark, data, str(tmp_path / "run"), every=0.1)
    assert [tuple(r) for r in job.wait_for_run().collect()] == [("#x", 2)]
    add_messages(spark, folder, ["#x #y"], 1)
    assert sorted(tuple(r) for r in job.wait_for_run().collect()) == [("#x", 3), ("#y", 1)]
    job.stop()


def test_failed_job_reports_its_error(spark):
    def broken(spark, source, run_dir):
        raise ValueError("made up for the test")

    job = keep_running(broken, spark, "", "", every=0.1)
    with pytest.raises(ValueError):
        job.wait_for_run()


def test_streams_keep_the_callers_partitions_and_storage_stays_bounded(spark, tmp_path, capsys):
    sinks = ChangelogSink(f"{tmp_path}/log", ["k"], preview=1, compact_every=3), SnapshotSink(f"{tmp_path}/all")
    for batch_id in range(20):
        rows = spark.createDataFrame([(batch_id % 4, batch_id)], "k int, v int").coalesce(1)
        for sink in sinks:
            sink(rows, batch_id)
    assert sorted(tuple(r) for r in sinks[0].current(spark).collect()) == [(0, 16), (1, 17), (2, 18), (3, 19)]
    assert sinks[1].latest(spark).first().v == 19
    assert max(len(os.listdir(f"{tmp_path}/{d}")) for d in ("log", "all", "log_compacted")) <= 10
    shown = capsys.readouterr().out
    assert "UTC, batch 19" in shown and "{'k': 3, 'v': 19}" in shown


def test_stopped_model_update_can_be_tried_again(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "line_id bigint, value string")
    store = TransitionStore(spark, str(tmp_path / "model"))
    store.fold(lines.limit(1))
    with monkeypatch.context() as patch:
        # The second write, of the line ids, never happens.
        patch.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.fold(lines)
    again = TransitionStore(spark, str(tmp_path / "model")).fold(lines)
    whole = TransitionStore(spark, str(tmp_path / "refit")).fold(lines)
    assert sorted(again.collect()) == sorted(whole.collect())


GOOD = '{"user":{"screen_name":"bob"},"entities":{"hashtags":[{"text":5}],"user_mentions":[]}}'


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (GOOD, None),
        (GOOD.replace('"bob"', "123"), "missing_field"),
        (GOOD.replace('"bob"', "true"), "missing_field"),
        (GOOD.replace('"bob"', '{"a":1}'), "missing_field"),
        (GOOD + '{"b":1}', "not_json"),
        (GOOD + " tail}", "not_json"),
        (GOOD + "," + GOOD, "not_json"),
        (GOOD[:-1] + ',"n":NaN}', "not_json"),
        ("[" + GOOD + "]", "not_json"),
    ],
)
def test_only_single_objects_with_a_text_name_are_statuses(spark, payload, reason):
    row = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary").withColumn("timestamp", F.current_timestamp())
    assert tw.parse_tweets(row, ()).select(tw.reject_reason()).first()[0] == reason
