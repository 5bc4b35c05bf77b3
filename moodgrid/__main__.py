"""CLI entry point for ``python -m moodgrid`` and ``spark-submit``."""

from moodgrid.cli import main

if __name__ == "__main__":
    main()
