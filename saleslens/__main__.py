"""Entry point for ``python -m saleslens`` and for ``spark-submit``."""

from saleslens.cli import main

if __name__ == "__main__":
    main()
