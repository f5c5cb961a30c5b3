"""The loan register takes files in any order and goes on after a stop.  All records are
made up for the test."""

import os

import pytest

from skein.operators.keyed_log import KeyedLog
from skein.streaming import jobs, register


class Landing:
    def __init__(self, spark, root):
        self.spark, self.root, self.clock = spark, str(root), 1_750_000_000
        for kind in ("loans", "members"):
            os.makedirs(f"{self.root}/{kind}")

    def put(self, kind, name, lines, age=0):
        """A new file, ``age`` seconds older than the last one."""
        self.clock += 10
        path = f"{self.root}/{kind}/{name}"
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (self.clock - age, self.clock - age))

    def run(self, **options):
        rows = register.loan_register_stream(
            self.spark, f"{self.root}/loans", f"{self.root}/members", f"{self.root}/checkpoint",
            f"{self.root}/out", **options).collect()
        return {r.loan_id: tuple(r)[1:] for r in rows}


def test_either_side_updates_what_the_other_wrote(spark, tmp_path):
    land = Landing(spark, tmp_path)
    land.put("loans", "a", ["1,01.01.2025,7,Emma 2,02.01.2025,8,Ulysses", "3,x,7,Lalka", "bad,row"])
    assert land.run() == {"1": ("01.01.2025", "7", "Emma", None, None, None),
                          "2": ("02.01.2025", "8", "Ulysses", None, None, None),
                          "3": ("x", "7", "Lalka", None, None, None)}
    land.put("members", "a", ["7,Ada,Old,30,math", "7,Ada,New,31,math"])
    got = land.run()
    assert got["1"][3:] == got["3"][3:] == ("Ada", "New", "math") and got["2"][3] is None
    land.put("members", "older", ["7,Ada,Older,29,art", "8,Bo,Bly,40,law"], age=1000)
    land.put("loans", "older", ["1,09.09.2024,8,Emma", "4,09.09.2024,8,Faust"], age=1000)
    got = land.run()
    assert got["1"] == ("01.01.2025", "7", "Emma", "Ada", "New", "math")
    assert got["4"][3:] == got["2"][3:] == ("Bo", "Bly", "law")
    land.put("loans", "moved", ["1,05.05.2025,8,Emma"])
    land.put("members", "changed", ["7,Ada,Newest,31,math"])
    got = land.run()
    assert got["1"] == ("05.05.2025", "8", "Emma", "Bo", "Bly", "law")
    assert got["3"][3:] == ("Ada", "Newest", "math") and len(got) == 4


def test_a_stopped_run_goes_on_without_losing_or_repeating(spark, tmp_path, monkeypatch):
    land = Landing(spark, tmp_path)
    for i in range(6):
        land.put("loans", f"l{i}", [f"{i},01.01.2025,{i % 3},T{i}"])
        land.put("members", f"m{i}", [f"{i % 3},N{i},L,30,math"])
    add, steps = register.KeyedLog.add, []

    def stops_once(self, step, rows):
        steps.append(step)
        if len(steps) == 6:
            raise RuntimeError("stopped")
        add(self, step, rows)

    monkeypatch.setattr(register.KeyedLog, "add", stops_once)
    with pytest.raises(Exception, match="stopped"):
        land.run(max_files_per_trigger=1)
    got = land.run(max_files_per_trigger=1, fold_every=2)
    assert got == {str(i): ("01.01.2025", str(i % 3), f"T{i}", f"N{3 + i % 3}", "L", "math")
                   for i in range(6)}


def test_words_of_arriving_text_files(spark, tmp_path):
    land = Landing(spark, tmp_path)
    args = (f"{tmp_path}/loans", f"{tmp_path}/ck", f"{tmp_path}/counts")
    land.put("loans", "a", ["x y", "x"])
    jobs.word_count_stream(spark, *args, text=True)
    land.put("loans", "b", ["x z"])
    got = jobs.word_count_stream(spark, *args, text=True)
    assert dict(map(tuple, got.collect())) == {"x": 3, "y": 1, "z": 1}


def test_loans_alone_do_not_read_the_register(spark, tmp_path, monkeypatch):
    land = Landing(spark, tmp_path)
    land.put("members", "a", ["7,Ada,Old,30,math"])
    land.put("loans", "a", ["1,01.01.2025,7,Emma"])
    land.run()
    land.put("loans", "b", ["2,02.01.2025,7,Lalka"])
    read, rows = [], KeyedLog.rows

    def noted(log, before=None, *more):
        read.append((os.path.basename(log.root), before))
        return rows(log, before, *more)

    monkeypatch.setattr(KeyedLog, "rows", noted)
    assert {k: v[3:] for k, v in land.run().items()} == dict.fromkeys("12", ("Ada", "Old", "math"))
    # Step 0 asks for the columns only, no step for the result.
    assert {before for name, before in read if name == "register"} == {0, None}


def test_rows_of_some_keys_are_chosen_before_they_are_folded(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path / "log"), "k STRING, v INT", "k",
                   lambda rows: rows.groupBy("k").max("v"))
    log.add(0, spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int"))
    found = log.rows(keys=spark.createDataFrame([("a",), ("a",)], "k string"))
    assert [tuple(r) for r in found.collect()] == [("a", 3)]
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Aggregate") < text.index("LeftSemi")
