"""The till stream counts every entry recorded in time, in whatever order entries arrive."""

from __future__ import annotations

import datetime as dt

from shelfwise.streaming.till_stream import FEED_SCHEMA, current_totals, late_entry_count, start_till_stream


def test_entry_behind_the_newest_counts_and_resend_does_not(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day, 12)
    sale = lambda n, sold, units, recorded: (n, "a", dt.date(2024, 1, sold), units, "store", at(recorded))
    batches = [
        [sale(1, 1, 2.0, 1)],
        [sale(2, 9, 1.0, 9)],
        # in time but days behind the newest; a late resend of the first; recorded too late
        [sale(3, 4, 5.0, 5), sale(4, 1, 2.0, 1), sale(5, 1, 7.0, 9), sale(6, 1, 3.0, 2)],
    ]
    for entries in batches:
        spark.createDataFrame(entries, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        for query in start_till_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/store", f"{tmp_path}/checkpoint"):
            query.awaitTermination()
    got = {r["date"].day: (r["units"], r["entries"]) for r in current_totals(spark, f"{tmp_path}/store").collect()}
    assert got == {1: (5.0, 2), 4: (5.0, 1), 9: (1.0, 1)}
    assert late_entry_count(spark, f"{tmp_path}/store") == 1
