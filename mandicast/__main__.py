"""CLI entry point for ``python -m mandicast`` and ``spark-submit``."""

from mandicast.cli import main

main()
