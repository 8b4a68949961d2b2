"""CLI entry point for ``python -m topicloom`` and ``spark-submit``."""

from topicloom.cli import main

if __name__ == "__main__":
    main()
