"""File sources and the command line over a small folder of text files made for the test."""

from __future__ import annotations

import os
import subprocess
import sys

from rivulet.operators.wordcount import word_count


def _corpus(root):
    shard = root / "shard-000"
    (shard / "archive").mkdir(parents=True)
    (shard / "a.txt").write_text("The cat, the dog.\n")
    (shard / "b c.txt").write_text("the cat don't (and/or) *** why?")
    (shard / "C.TXT").write_text("ignored")
    (shard / "d.txt.bak").write_text("ignored")
    (shard / "_hidden.txt").write_text("ignored")
    (shard / ".dot.txt").write_text("ignored")
    (shard / "empty.txt").write_text("")
    (shard / "archive" / "old.txt").write_text("ignored")
    return shard


def test_command_line_word_count(tmp_path):
    shard = _corpus(tmp_path)
    out = tmp_path / "out"
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    done = subprocess.run([sys.executable, "-m", "rivulet", "simple-word-count", "--text-dir", str(shard),
                           "--output", str(out)], capture_output=True, text=True, env=env, timeout=600,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert done.returncode == 0, done.stderr[-2000:]
    run = done.stdout.strip().splitlines()[-1]
    lines = []
    for name in os.listdir(os.path.join(run, "text")):
        if name.startswith("part-"):
            lines += open(os.path.join(run, "text", name)).read().splitlines()
    assert sorted(lines) == sorted(["cat\t2", "the\t2", "The\t1", "dog\t1", "dont\t1", "andor\t1", "why?\t1"])
