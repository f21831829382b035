"""CLI entry point for ``python -m ridespan`` and ``spark-submit``."""

from ridespan.cli import main

if __name__ == "__main__":
    main()
