"""Anagram reducer: reads ``letters<TAB>word`` lines sorted by letters on stdin, writes
``letters<TAB>words`` for letters of several distinct words, which are sorted and
separated by spaces.  Input and output are UTF-8."""

import io
import itertools
import sys


def main() -> None:
    stdin = io.TextIOWrapper(sys.stdin.buffer, encoding="utf-8", newline="\n")
    out = io.TextIOWrapper(sys.stdout.buffer, encoding="utf-8", newline="\n")
    pairs = (line.rstrip("\n").split("\t", 1) for line in stdin)
    for letters, group in itertools.groupby(pairs, key=lambda pair: pair[0]):
        words = sorted({word for _, word in group})
        if len(words) > 1:
            out.write(f"{letters}\t{' '.join(words)}\n")
    out.flush()


if __name__ == "__main__":
    main()
