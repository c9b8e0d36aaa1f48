"""Stream jobs stopped and restarted between arrivals end equal to the batch jobs."""

import os
import tempfile

import pytest
from compare import duck_rows, rows_of

from staylens.operators import cleaning
from staylens.streaming import jobs
from tests_support import split_into_files


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def arrivals(spark, data_dir):
    """The odd tables delivered as several files per table, in two waves."""
    source = os.path.join(data_dir, "odd")
    folder = fresh()
    waves = {}
    for name in ("calendar", "listings", "reviews"):
        waves[name] = split_into_files(spark, os.path.join(source, f"{name}.parquet"), folder, name, parts=4)
    spark.read.parquet(os.path.join(source, "polarity_words.parquet")).write.parquet(
        os.path.join(folder, "polarity_words.parquet")
    )
    return source, folder, waves


def run_in_two_waves(job, folder, waves, name, **kw):
    """Deliver the first half of the files, run, deliver the rest, run twice."""
    files = waves[name]
    target = fresh()
    staged = fresh()
    for f in files[: len(files) // 2]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    job(target, staged)
    for f in files[len(files) // 2:]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    job(target, staged)
    return job(target, staged)


def test_calendar_ingest_survives_restart(spark, arrivals):
    source, folder, waves = arrivals

    def job(target, staged):
        return jobs.stream_calendar_ingest(spark, staged, target_dir=target, max_files_per_trigger=1,
                                           file_glob="calendar-*.parquet")

    got = run_in_two_waves(job, folder, waves, "calendar")
    want = cleaning.clean_calendar(spark.read.parquet(os.path.join(source, "calendar.parquet")))
    assert multiset(got) == multiset(want)


def test_cancelled_bookings_survive_restart(spark, arrivals):
    source, folder, waves = arrivals

    def job(target, staged):
        return jobs.stream_cancelled_bookings(spark, staged, target_dir=target, max_files_per_trigger=1,
                                              file_glob="calendar-*.parquet")

    got = run_in_two_waves(job, folder, waves, "calendar")
    assert got.count() > 0
    assert rows_of(got.collect()) == duck_rows(source, jobs.STREAM_CANCELLED_BOOKINGS_SQL)
