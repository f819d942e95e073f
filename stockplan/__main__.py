"""Entry point for ``python -m stockplan`` and ``spark-submit``."""

from stockplan.cli import main

if __name__ == "__main__":
    main()
