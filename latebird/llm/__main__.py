"""Run ``python -m latebird.llm --help`` for the corpus jobs."""

from latebird.llm.cli import main

if __name__ == "__main__":
    main()
