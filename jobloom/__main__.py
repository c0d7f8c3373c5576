"""CLI entry point. Run ``python -m jobloom`` or pass this file to ``spark-submit``."""

from jobloom.cli import main

if __name__ == "__main__":
    main()
