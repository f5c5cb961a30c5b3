"""Word-count reducer: reads ``word<TAB>count`` lines sorted by word on stdin and writes
``word<TAB>total`` once per word.

A line whose count is not an integer is skipped; a line without a tab is an error.
Empty input gives empty output.  Input and output are UTF-8.
"""

import io
import itertools
import operator
import re
import sys


INTEGER = re.compile(r"[+-]?[0-9]+")


def pairs(lines):
    for line in lines:
        word, count = line.rstrip("\n").split("\t", 1)
        if INTEGER.fullmatch(count):
            yield word, int(count)


def main() -> None:
    stdin = io.TextIOWrapper(sys.stdin.buffer, encoding="utf-8", newline="\n")
    out = io.TextIOWrapper(sys.stdout.buffer, encoding="utf-8", newline="\n")
    for word, group in itertools.groupby(pairs(stdin), key=operator.itemgetter(0)):
        out.write(f"{word}\t{sum(count for _, count in group)}\n")
    out.flush()


if __name__ == "__main__":
    main()
