"""CLI entry point for `python -m zenithal` and spark-submit."""

from zenithal.cli import main

if __name__ == "__main__":
    main()
