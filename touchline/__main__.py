"""CLI entry point for ``python -m touchline`` and ``spark-submit``."""

from touchline.cli import main

if __name__ == "__main__":
    main()
