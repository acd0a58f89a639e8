"""Entry point for `python -m vanecast.llm` and spark-submit."""

from vanecast.llm.cli import main

if __name__ == "__main__":
    main()
