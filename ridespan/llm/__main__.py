"""Entry point for running the corpus CLI with ``python -m ridespan.llm`` or ``spark-submit``."""

from ridespan.llm.cli import main

if __name__ == "__main__":
    main()
