"""CLI entry point: `python -m graphweft --help`."""

from graphweft.cli import main

main()
