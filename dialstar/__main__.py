"""CLI entry point for ``python -m dialstar`` and ``spark-submit``."""

from dialstar.cli import main

if __name__ == "__main__":
    main()
