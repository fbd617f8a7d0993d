"""Entry point for running the CLI with ``python -m barcast`` or spark-submit."""

from barcast.cli import main

if __name__ == "__main__":
    main()
