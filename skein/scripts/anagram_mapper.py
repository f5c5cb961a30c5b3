"""Anagram mapper: reads text lines on stdin, writes ``letters<TAB>word`` per token, where
the letters are the word's characters in ascending order.  Input and output are UTF-8."""

import io
import re
import sys

SEPARATORS = re.compile(r"[ \t\n\r\f\v]+")


def main() -> None:
    stdin = io.TextIOWrapper(sys.stdin.buffer, encoding="utf-8", newline="\n")
    out = io.TextIOWrapper(sys.stdout.buffer, encoding="utf-8", newline="\n")
    for line in stdin:
        for word in filter(None, SEPARATORS.split(line)):
            out.write(f"{''.join(sorted(word))}\t{word}\n")
    out.flush()


if __name__ == "__main__":
    main()
