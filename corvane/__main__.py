"""Entry point for ``python -m corvane`` and for ``spark-submit``."""

from corvane.cli import main

if __name__ == "__main__":
    main()
