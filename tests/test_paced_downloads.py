"""Paced downloads against a made-up source that counts its requests."""

import os
from collections import Counter

import pytest

from windward.operators.ingest import fetch_manifest
from windward.plans import paced_downloads
from windward.plans.paced_downloads import download_paced, next_requests, read_turns


def manifest_of(spark, hosts):
    rows = [
        (i, "R", f"D{i}", "t", f"https://{host}/x/R-D{i}_leaderboard_{{}}.xlsx", "20251102_100000", end, 4)
        for i, (host, end) in enumerate(hosts)
    ]
    names = "series_id long, race string, division string, title string, url_template string, start_key string, end_key string"
    return fetch_manifest(spark.createDataFrame(rows, names + ", step_hours int"))


def source(folder, stop_at=None):
    """Writes each request down; refuses the 14:00 snapshots at first, and may stop the job."""

    def after(refusals):
        def get(url):
            path = os.path.join(folder, f"{url.rsplit('/', 1)[-1]}-{os.urandom(4).hex()}")
            open(path, "w").close()
            if stop_at and stop_at in url:
                raise KeyboardInterrupt("made-up stop")
            return (503, None, "made-up refusal") if "_140000" in url and not refusals else (200, url.encode(), None)

        return get

    return after


@pytest.fixture
def log(spark):
    return spark.createDataFrame([], "attempt_id long, file_name string, attempted_at timestamp, http_status int")


def asked(folder):
    return Counter(name.rsplit("-", 1)[0] for name in os.listdir(folder))


def test_stop_halfway_repeats_one_request_a_host(spark, log, tmp_path):
    manifest = manifest_of(spark, [("a.test", "20251102_220000"), ("a.test", "20251102_140000"), ("B.test", "20251102_180000")])
    target, waits = str(tmp_path / "downloads"), []
    folder = tmp_path / "requests"
    folder.mkdir()
    with pytest.raises(Exception):
        download_paced(manifest, log, target, source(str(folder), stop_at="R-D0_leaderboard_20251102_180000"), wait=waits.append)
    before = asked(folder)
    turns = download_paced(manifest, log, target, source(str(folder)), wait=waits.append).collect()
    per_turn = Counter((r.run, r.host) for r in turns)
    assert set(per_turn.values()) == {1} and {r.host for r in turns} == {"a.test", "b.test"}
    assert Counter(r.file_name for r in turns if r.http_status == 200) == dict.fromkeys({r.file_name for r in turns}, 1)
    assert len({r.attempt_id for r in turns}) == len(turns) == 12  # nine snapshots, three of them refused once
    repeated = {name: n - sum(r.file_name == name for r in turns) for name, n in asked(folder).items()}
    # Spark itself may try a failed task again, so count names: at most one a host was asked in vain.
    assert sum(n > 0 for n in repeated.values()) <= 2 and sum(before.values()) >= 4
    assert len(waits) >= max(r.run for r in turns) and max(waits) <= 300


def test_refused_snapshots_go_to_the_end(spark, log, tmp_path):
    manifest = manifest_of(spark, [("a.test", "20251102_220000")])
    (tmp_path / "r").mkdir()
    turns = download_paced(manifest, log, str(tmp_path / "t"), source(str(tmp_path / "r")), wait=lambda s: None)
    order = [(r.run, r.file_name[-11:-9], r.http_status) for r in turns.orderBy("run").collect()]
    assert order == [(0, "10", 200), (1, "14", 503), (2, "18", 200), (3, "22", 200), (4, "14", 200)]
    work = turns.select("series_id", "file_ts", "url", "file_name", "host").distinct()
    assert next_requests(work, read_turns(spark, str(tmp_path / "t"))).isEmpty()


def test_log_is_not_read_again_for_every_turn(spark, log, tmp_path, monkeypatch):
    manifest, reads = manifest_of(spark, [("a.test", "20251103_180000")]), []
    (tmp_path / "r").mkdir()
    monkeypatch.setattr(paced_downloads, "next_requests", lambda *args: reads.append(1) or next_requests(*args))
    turns = download_paced(manifest, log, str(tmp_path / "t"), source(str(tmp_path / "r")), wait=lambda s: None)
    assert sorted(r.run for r in turns.collect()) == list(range(11))  # nine snapshots, two of them refused once
    assert len(reads) == 3  # for the whole queue, for what was refused, and to see that nothing is left
