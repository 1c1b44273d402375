"""CLI entry point for ``python -m playfactor`` and ``spark-submit``."""

from playfactor.cli import main

if __name__ == "__main__":
    main()
