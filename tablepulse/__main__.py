"""Entry point for ``python -m tablepulse`` and ``spark-submit``."""

from tablepulse.cli import main

if __name__ == "__main__":
    main()
