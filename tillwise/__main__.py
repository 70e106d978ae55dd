"""Entry point for running a job with ``python -m tillwise`` or ``spark-submit``."""

from tillwise.cli import main

if __name__ == "__main__":
    main()
