"""CLI entry point: ``python -m tillflow`` or ``spark-submit tillflow/__main__.py``."""

from tillflow.cli import main

main()
