"""Jobs that report when a waiting time is over, on small made-up feeds with rows worked out by hand."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from tagstream.plans import signed, topic_counts
from tagstream.sources.feed import ENVELOPE_SCHEMA
from tests.support import spark_rows

START = datetime(2026, 3, 2, 14, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def write_feed(spark, path, topic, rows, first_offset=0):
    """Append (minutes, payload) rows as one file."""
    data = [(None, bytearray(p.encode()), topic, 0, first_offset + i, at(m), 0) for i, (m, p) in enumerate(rows)]
    spark.createDataFrame(data, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def status(number):
    return json.dumps({"id": number})


def repost(number, of):
    return json.dumps({"id": number, "retweeted_status": {"id": of}})


@pytest.mark.parametrize("files", [1, 3])
def test_alert_for_each_silence(spark, tmp_path, files):
    # Ann pauses for exactly five minutes, then for longer; Bob's last message is recent.
    rows = [(0, "Ann:a"), (5, "ANN:b"), (11, "ann:c"), (2, " Ann:d"), (12, "bob:e"), (15.9, "bob:f"), (16, "no colon"), (15.95, "Cid:g")]
    for i in range(files):
        write_feed(spark, f"{tmp_path}/text_feed.parquet", "chatter_signed", rows[i::files], 100 * i)
    micros = lambda m: round(at(m).timestamp() * 1_000_000)
    got = sorted(spark_rows(signed.quiet_author_alerts(spark, str(tmp_path))))
    assert got == [(" ann", micros(2), micros(7)), ("ann", micros(5), micros(10))]


def test_plain_messages_close_hashtag_windows(spark, tmp_path):
    write_feed(spark, f"{tmp_path}/text_feed.parquet", "chatter", [(0, "#x #x"), (60, "plain"), (61, "words")])
    got = topic_counts.watermarked_hashtag_counts(spark, str(tmp_path)).collect()
    assert [(r["token"], r["n"]) for r in got] == [("#x", 2)]
