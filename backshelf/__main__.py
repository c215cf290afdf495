"""CLI entry point for ``python -m backshelf`` and ``spark-submit``."""

from backshelf.cli import main

if __name__ == "__main__":
    main()
