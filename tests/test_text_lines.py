"""Text files as line tables, against the bytes of the files.  All files are made up."""

import os
import random
import re

import pytest

from skein.sources.text_lines import read_text_table

MARK = b"\xef\xbb\xbf"


def expected_lines(data: bytes) -> list[tuple[int, str]]:
    marked = data.startswith(MARK)
    out, at = [], 3 if marked else 0
    for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|$)", data[at:]):
        if m.group():
            out.append((at + m.start(), m[1].decode()))
    if marked and out:
        out[0] = (0, out[0][1])
    return out


def write_files(root) -> dict[str, bytes]:
    rng = random.Random(5)
    files = {
        "a b/ół+%41&é.txt": "zażółć\r\n\r\n gęślą \n".encode(), "a b/deep/er/cr": b"x\ry\r\r\nz\r",
        "mark.txt": MARK + "ą\nb\n".encode(), "mark-open": MARK + b"one", "open.txt": b"a\n\nlast",
        "blank": b"\n", "crs": b"\r\r\r", "mark-in-text": b"a\n" + MARK + b"b\n", "empty": b"",
        "x=1/y=é/part": b"folder names are no columns\n"}
    for ends in (["\n"], ["\r\n"], ["\r", "\n", "\r\n"]):
        files[f"large{len(files)}"] = MARK * (len(files) % 2) + "".join(
            "w" * rng.choice([0, 3, 70, 9000]) + "é" + rng.choice(ends) for _ in range(120)).encode()
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return {os.path.join(root, name): data for name, data in files.items()}


@pytest.mark.parametrize("split_bytes", [None, 20_000, 4_000])
def test_offsets_hold_over_any_splits(spark, tmp_path, split_bytes):
    files = write_files(str(tmp_path))
    setting = "spark.sql.files.maxPartitionBytes"
    if split_bytes:
        spark.conf.set(setting, split_bytes)
    try:
        rows = read_text_table(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset(setting)
    got = {}
    for r in sorted(rows, key=lambda r: r.line_offset):
        got.setdefault(re.sub("^file:/+", "/", r.file_path), []).append(r)
    assert {p: [(r.line_offset, r.line) for r in own] for p, own in got.items()} == {
        p: expected_lines(data) for p, data in files.items() if data}
    for own in got.values():
        assert [r.line_index for r in own] == list(range(len(own)))
        assert all(r.file_mtime for r in own)


def test_written_lines_come_back_as_they_were(spark, tmp_path):
    (tmp_path / "day=2025-01-02").mkdir()
    (tmp_path / "day=2025-01-02/a").write_bytes(MARK + MARK + b"x\r\r\ny\n")
    (tmp_path / "day=2025-01-02/b").write_bytes(b"z\rz\n")
    rows = read_text_table(spark, str(tmp_path), as_written=True, partition_schema="day DATE")
    assert sorted((str(r.day), r.line_offset, r.line) for r in rows.collect()) == [
        ("2025-01-02", 0, "z\rz"), ("2025-01-02", 0, "\ufeff\ufeffx\r\r"), ("2025-01-02", 10, "y")]
