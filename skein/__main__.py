"""Command line: run one job over a folder of tables and write its result.

    python -m skein list
    python -m skein word_count /data/tables --out /data/out/word_count [--format parquet]
    python -m skein word_count --text corpus_lines=/data/texts --out /data/out/word_count
    python -m skein stopword_filtered_word_count \\
        --text corpus_lines=/data/texts --text stop_lines=/data/stop-lists
    python -m skein text_files_word_count /data/texts --out /data/out/word_count
    python -m skein merge_text_files /data/texts --out /data/out/merged

``--format kv`` writes the first two columns as ``key<TAB>value`` text files; the
default writes Parquet.  With ``--text TABLE=FOLDER`` any job reads that table from a folder
of plain text files; all its tables then come from such options.  ``text_files_...`` jobs take
a folder of text files themselves and ``merge_text_files`` writes text.  The session comes from ``spark-submit`` settings when run
there, so cluster settings such as ``spark.checkpoint.dir`` are respected.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skein.plans import (
    analytics,
    catalog,
    corpus,
    files,
    incremental,
    library,
    library_tables,
    records,
    usercode,
    vocabulary,
)
from skein.plans.ingest import ingest_text_folder
from skein.session import build_session, new_work_path
from skein.sources.textfiles import write_kv

MODULES = (corpus, vocabulary, records, library, library_tables, catalog, files, analytics,
           usercode, incremental)


def jobs() -> dict:
    """Every public job: functions of ``(spark, tables_dir, ...)`` in the plan modules, and
    of ``(spark, paths, ...)`` over plain text files."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "paths"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skein")
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--text", action="append", default=[], metavar="TABLE=FOLDER")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=["parquet", "kv"], default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or bool(args.folder) == bool(args.text):
        parser.error("name a job (see: python -m skein list) and either a folder or --text")
    spark = build_session(f"skein-{args.job}")
    if args.text:
        args.folder = new_work_path(spark, "text-tables")
        for option in args.text:
            table, _, texts = option.partition("=")
            ingest_text_folder(spark, texts, args.folder, table)
    if args.job == "merge_text_files":
        if args.out is None:
            parser.error("merge_text_files needs --out")
        available[args.job](spark, args.folder, args.out)
        return 0
    result = available[args.job](spark, args.folder)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "kv":
        cols = result.columns
        write_kv(result, args.out, cols[0], cols[1], args.mode)
    else:
        result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
