"""Entry point for ``python -m latebird`` and for ``spark-submit``."""

from latebird.cli import main

if __name__ == "__main__":
    main()
