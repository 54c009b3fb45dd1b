"""Run a job with ``python -m cropmart`` or ``spark-submit``."""

from cropmart.cli import main

if __name__ == "__main__":
    main()
