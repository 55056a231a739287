"""CLI entry point for ``python -m stewardry`` and ``spark-submit``."""

from stewardry.cli import main

if __name__ == "__main__":
    main()
