"""CLI entry point for ``python -m leafmill``."""

from leafmill.cli import main

main()
