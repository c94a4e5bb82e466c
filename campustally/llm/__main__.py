"""CLI entry point for the corpus commands: ``python -m campustally.llm``."""

from campustally.cli import main
from campustally.llm.commands import COMMANDS

if __name__ == "__main__":
    main(jobs=COMMANDS)
