"""Entry point for ``python -m reelsift`` and for ``spark-submit``."""

from reelsift.cli import main

if __name__ == "__main__":
    main()
