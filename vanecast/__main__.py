"""Entry point for `python -m vanecast` and spark-submit."""

from vanecast.cli import main

main()
