"""Entry point for ``python -m linkframe`` and for ``spark-submit``."""

from linkframe.cli import main

if __name__ == "__main__":
    main()
