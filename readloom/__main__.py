"""Entry point for ``python -m readloom`` and ``spark-submit``."""

from readloom.cli import main

if __name__ == "__main__":
    main()
