"""Entry point for ``python -m tickengine`` and ``spark-submit``."""

from tickengine.cli import main

if __name__ == "__main__":
    main()
