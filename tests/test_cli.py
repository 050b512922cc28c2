"""The command-line runner lists every job and rejects incomplete calls."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run([sys.executable, "-m", "enrichkit", *args], capture_output=True, text=True,
                          env=env, timeout=120)


def test_list_names_every_job():
    out = run("--list")
    assert out.returncode == 0
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert {"enrich_impressions", "word_count_table", "generate_countries"} <= names
    assert all(len(line.split()) > 1 for line in out.stdout.splitlines() if line.strip())


def test_missing_output_is_an_error():
    out = run("word_count_table", "/nowhere")
    assert out.returncode != 0 and "--out" in out.stderr


def test_rejected_lines_need_a_load():
    out = run("top_words", "/nowhere", "--out", "/nowhere/out", "--quarantine", "/nowhere/bad")
    assert out.returncode != 0 and "load_countries" in out.stderr
    out = run("load_countries", "/nowhere", "--out", "/nowhere/out", "--taps", "/nowhere/taps")
    assert out.returncode != 0 and "taps" in out.stderr


def test_load_writes_rows_and_rejected_lines(data_root, scratch_dir):
    out = run("load_countries", f"{data_root}/sf0.001", "--master", "local[2]",
              "--out", f"{scratch_dir}/rows", "--quarantine", f"{scratch_dir}/bad")
    assert out.returncode == 0, out.stderr
    assert os.path.exists(f"{scratch_dir}/rows/_SUCCESS") and os.path.exists(f"{scratch_dir}/bad/_SUCCESS")
