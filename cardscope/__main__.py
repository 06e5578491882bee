"""CLI entry point for ``python -m cardscope`` and ``spark-submit``."""

from cardscope.cli import main

if __name__ == "__main__":
    main()
