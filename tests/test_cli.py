"""The command line lists jobs and runs one into a key/value folder."""

from skein.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    for name in ("word_count", "loan_borrower_join", "compact_small_files", "tf_idf_scores"):
        assert name in listed
    assert "word_count" in jobs()


def test_run_a_job_into_kv_files(spark, tables, tmp_path):
    out = str(tmp_path / "wc")
    assert main(["word_count", tables["sf0.001"], "--out", out, "--format", "kv"]) == 0
    lines = spark.read.text(out).collect()
    assert lines and all("\t" in r.value for r in lines)


def test_text_folders_are_counted_merged_and_profiled(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("x y\nx\n")
    (folder / "b.txt").write_text("z\n")
    assert main(["text_files_word_count", str(folder), "--out", str(tmp_path / "counts")]) == 0
    counts = dict(map(tuple, spark.read.parquet(str(tmp_path / "counts")).collect()))
    assert counts == {"x": 2, "y": 1, "z": 1}
    assert main(["merge_text_files", str(folder), "--out", str(tmp_path / "merged")]) == 0
    assert [r.value for r in spark.read.text(str(tmp_path / "merged")).collect()] == [
        "x y", "x", "z"]
    assert main(["text_files_profile", str(folder)]) == 0
