"""CLI entry point for ``python -m slicemeter`` and ``spark-submit``."""

from slicemeter.cli import main

if __name__ == "__main__":
    main()
