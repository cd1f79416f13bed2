"""Entry point for ``python -m wiresift`` and ``spark-submit``."""

from wiresift.cli.main import main

if __name__ == "__main__":
    main()
