"""Entry point for ``python -m airledger`` and ``spark-submit``."""

from airledger.cli import main

if __name__ == "__main__":
    main()
