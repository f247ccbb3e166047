"""Command-line entry point for the corpus jobs: ``python -m corvane.llm --help``."""

from corvane.cli import main
from corvane.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
