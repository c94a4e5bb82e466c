"""CLI entry point for ``python -m campustally`` and ``spark-submit``."""

from campustally.cli import main

main()
