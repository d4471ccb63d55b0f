"""CLI entry point for ``python -m flatworth`` and ``spark-submit``."""

from flatworth.cli import main

if __name__ == "__main__":
    main()
