"""Entry point for ``python -m barcast`` and for ``spark-submit``."""

from barcast.cli import main

if __name__ == "__main__":
    main()
