"""Entry point for ``python -m showtally`` and ``spark-submit``."""

from showtally.cli import main

if __name__ == "__main__":
    main()
