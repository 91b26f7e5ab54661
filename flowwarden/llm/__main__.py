"""Corpus CLI entry point for ``python -m flowwarden.llm`` and ``spark-submit``."""

from flowwarden.llm.cli import main

if __name__ == "__main__":
    main()
