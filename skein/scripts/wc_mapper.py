"""Word-count mapper: reads text lines on stdin, writes ``word<TAB>1`` per token.

Tokens are separated by runs of ASCII whitespace: space, tab, LF, CR, form feed and
vertical tab.  Input and output are UTF-8.
"""

import io
import re
import sys

SEPARATORS = re.compile(r"[ \t\n\r\f\v]+")


def main() -> None:
    stdin = io.TextIOWrapper(sys.stdin.buffer, encoding="utf-8", newline="\n")
    out = io.TextIOWrapper(sys.stdout.buffer, encoding="utf-8", newline="\n")
    for line in stdin:
        for word in SEPARATORS.split(line):
            if word:
                out.write(f"{word}\t1\n")
    out.flush()


if __name__ == "__main__":
    main()
