"""Entry point for ``python -m reelindex`` and ``spark-submit``."""

from reelindex.cli import main

if __name__ == "__main__":
    main()
