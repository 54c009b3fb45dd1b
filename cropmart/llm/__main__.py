"""Run a corpus job with ``python -m cropmart.llm``."""

from cropmart.cli import main
from cropmart.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], program="cropmart.llm")
