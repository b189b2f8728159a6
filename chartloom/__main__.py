"""Entry point for ``python -m chartloom`` and ``spark-submit``."""

from chartloom.cli import main

if __name__ == "__main__":
    main()
