"""CLI entry point. Run it with ``python -m botsieve``, or pass this file to ``spark-submit``."""

from botsieve.cli import main

if __name__ == "__main__":
    main()
