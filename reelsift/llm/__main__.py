"""CLI entry point for the corpus jobs: ``python -m reelsift.llm JOB --input DIR --output DIR``."""

from reelsift.cli import main
from reelsift.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
