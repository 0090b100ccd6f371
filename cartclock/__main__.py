"""CLI entry point for ``python -m cartclock`` and ``spark-submit``."""

from cartclock.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
