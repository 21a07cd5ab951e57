"""The command line lists every job and runs one."""

from __future__ import annotations

from starloom import cli


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = [line.split(":")[0] for line in lines]
    assert "top_songs_by_level" in names and "star_hourly_refresh" in names
    assert all(line.split(":", 1)[1].strip() for line in lines)


def test_run_writes_a_result(spark, data_dir, workdir):
    out = f"{workdir}/plays_by_hour"
    assert cli.main(["run", "plays_by_hour", "--root", str(data_dir / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
