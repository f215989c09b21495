"""CLI entry point for `python -m airloom` and spark-submit."""

from airloom.cli import main

if __name__ == "__main__":
    main()
