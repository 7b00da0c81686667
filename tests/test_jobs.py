"""Jobs started by name: each goes on where it stopped, and none uses another's state."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from shopstream.__main__ import main
from shopstream.plans import jobs
from shopstream.plans.jobs import StreamJob

SCHEMA = "user_id string, event_type string, timestamp timestamp, product_id string, category string, price double, file_name string, arrival_ts timestamp"


@pytest.fixture()
def folder(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "job-tests", uuid.uuid4().hex[:10])


def _land(spark, folder, *types):
    """One more landing file with made-up events."""
    now = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("u1", kind, now, "p1", "books", 1.0, "made_up.json", now) for kind in types]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _counts(shown):
    """Event counts in the last table printed."""
    rows = [line.split("|")[1:-1] for line in shown.splitlines() if line.startswith("|")]
    last = max(i for i, row in enumerate(rows) if row[-1].strip() == "event_count")
    return {row[-2].strip(): int(row[-1]) for row in rows[last + 1 :]}


@pytest.mark.parametrize("job", [["running-counts"], ["tumbling-counts"], ["tumbling-counts", "--mode", "complete"], ["sliding-counts", "--mode", "complete"]])
def test_second_start_reads_only_new_files(spark, folder, capsys, job):
    counts = lambda source: (main([*job, "--source", f"{folder}/{source}", "--state-partitions", "2"]), _counts(capsys.readouterr().out))[1]
    _land(spark, f"{folder}/a", "view", "view")
    _land(spark, f"{folder}/b", "cart")
    assert counts("a") == {"view": 2}
    assert counts("b") == {"cart": 1}  # another source, another state
    _land(spark, f"{folder}/a", "view", "cart")
    assert counts("a/") == {"view": 3, "cart": 1}  # the same folder, spelt another way
    assert counts("a") == {"view": 3, "cart": 1}


def test_work_folder_follows_what_is_computed(spark, folder):
    base = StreamJob("tumbling-counts", folder)
    others = [
        StreamJob("sliding-counts", folder), StreamJob("tumbling-counts", folder + "x"), StreamJob("tumbling-counts", folder, mode="append"),
        StreamJob("tumbling-counts", folder, "json"), StreamJob("rate-events", source_kind="rate"), StreamJob("rate-events", source_kind="rate", seed=7),
    ]
    assert len({job.work_dir(spark) for job in [base, *others]}) == 7
    assert StreamJob("tumbling-counts", folder, seed=7, rows_per_second=9).work_dir(spark) == base.work_dir(spark)
    assert StreamJob("running-counts", folder, mode="append").work_dir(spark) == StreamJob("running-counts", folder).work_dir(spark)


def test_every_job_runs_twice(spark, folder, capsys):
    """No job fails at its second start, and none repeats rows."""
    _land(spark, f"{folder}/a", "view", "purchase")
    for job in jobs.STREAM_JOBS:
        if job not in ("ingest-table", "first-deliveries", *jobs.WITH_SEED):
            main([job, "--source", f"{folder}/a", "--state-partitions", "2"])
            first = capsys.readouterr().out
            main([job, "--source", f"{folder}/a", "--state-partitions", "2"])
            again = capsys.readouterr().out
            assert first.split("+\n")[-2:] == again.split("+\n")[-2:], job


def test_source_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["running-counts"])


def test_processed_files_move_to_the_archive(spark, folder):
    """The landing folder keeps only the files of the latest batch; the archive has the others unchanged."""
    for kind in ("view", "cart", "purchase"):
        _land(spark, f"{folder}/landing", kind)
    landed = {f for f in os.listdir(f"{folder}/landing") if f.endswith(".parquet")}
    job = StreamJob("running-counts", f"{folder}/landing")
    job.run(spark, max_files_per_trigger=1, archive_dir=f"{folder}/archive", state_partitions=2)
    _land(spark, f"{folder}/landing", "view")
    counts = job.run(spark, max_files_per_trigger=1, archive_dir=f"{folder}/archive", state_partitions=2)
    assert {r.event_type: r.event_count for r in counts.collect()} == {"view": 2, "cart": 1, "purchase": 1}
    archived = {f for _, _, files in os.walk(f"{folder}/archive") for f in files if f.endswith(".parquet")}
    left = {f for f in os.listdir(f"{folder}/landing") if f.endswith(".parquet")}
    assert archived and archived <= landed and not archived & left
    assert len(archived | left) == 4
