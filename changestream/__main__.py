"""CLI entry point for ``python -m changestream`` and ``spark-submit``."""

from changestream.cli import main

if __name__ == "__main__":
    main()
