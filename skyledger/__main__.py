"""CLI entry point: ``python -m skyledger --help``."""

from skyledger.cli import main

main()
