"""Entry point for ``python -m civicprep`` and ``spark-submit``."""

from civicprep.cli import main

if __name__ == "__main__":
    main()
