"""CLI entry point for ``python -m flatworth.llm`` and ``spark-submit``."""

from flatworth.llm.cli import main

if __name__ == "__main__":
    main()
