"""The command line runs loads, history and reports."""

from __future__ import annotations

from paddock.__main__ import main


def test_cli_load_history_and_report(spark, sf001, tmp_path, capsys):
    wh = str(tmp_path / "wh")
    assert main(["--local", "load", "--raw", sf001, "--warehouse", wh, "--table", "drivers"]) == 0
    assert "silver.drivers: load 1 added 30 rows" in capsys.readouterr().out
    assert main(["--local", "promote", "--warehouse", wh, "--table", "drivers"]) == 0
    assert "gold.DimDrivers: load 1 added 30 rows" in capsys.readouterr().out
    assert main(["--local", "history", "--warehouse", wh]) == 0
    assert "gold.DimDrivers" in capsys.readouterr().out
    out = str(tmp_path / "report")
    assert main(["--local", "report", "most_raced_circuit", "--raw", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["circuitId", "name", "circuitId_plays_count"]
