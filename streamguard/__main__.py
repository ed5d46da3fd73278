"""CLI entry point for `python -m streamguard` and spark-submit."""

from streamguard.cli import main

if __name__ == "__main__":
    main()
