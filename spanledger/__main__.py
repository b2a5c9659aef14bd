"""Entry point for ``python -m spanledger`` and ``spark-submit``."""

from spanledger.cli import main

if __name__ == "__main__":
    main()
