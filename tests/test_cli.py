"""The command line runs a whole build from Parquet input to a sorted model file."""

from __future__ import annotations

import os

from heldout import cli
from heldout.sources import stage_text
from heldout.workspace import run_folder


def test_build_from_the_command_line(spark, small_tables):
    out = run_folder(spark, "cli")
    cli.main(["build", "--lines", f"{small_tables}/gram_lines.parquet", "--out", out])
    model = stage_text.read_model_text(spark, f"{out}/model.txt")
    assert model.count() > 0
    assert stage_text.read_total_file(spark, f"{out}/total").first()["n"] > 0
    local = out.removeprefix("file:")
    if os.path.isdir(local):
        assert {"counted", "counts_text", "stats", "stats_text", "pooled_text", "quarantine"} <= set(os.listdir(local))


def test_restart_and_lookup_from_the_command_line(spark, small_tables, capsys):
    first, second = run_folder(spark, "cli"), run_folder(spark, "cli")
    cli.main(["build", "--lines", f"{small_tables}/gram_lines.parquet", "--out", first])
    cli.main(["resume", "--counts-text", f"{first}/counts_text", "--out", second])
    lines = [spark.read.text(f"{out}/model.txt").collect() for out in (first, second)]
    assert lines[0] == lines[1] and len(lines[0]) > 0

    best = stage_text.read_model_text(spark, f"{first}/model.txt").where("w1 <> '' and w2 <> ''").first()
    capsys.readouterr()
    cli.main(["lookup", "--model", f"{second}/model.txt", "--pair", f"{best['w1']} {best['w2']}", "--pair", "no such", "--k", "1"])
    printed = capsys.readouterr().out.splitlines()
    assert [p.split("\t")[:3] for p in printed] == [[best["w1"], best["w2"], best["w3"]]]
