"""Entry point for ``python -m fillgauge`` and for ``spark-submit``."""

from fillgauge.cli import main

if __name__ == "__main__":
    main()
