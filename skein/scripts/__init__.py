"""Stand-alone mapper and reducer programs for :func:`skein.operators.custom.pipe_rows`."""

from pathlib import Path

SCRIPTS_DIR = Path(__file__).resolve().parent


def script_path(name: str) -> str:
    return str(SCRIPTS_DIR / name)
