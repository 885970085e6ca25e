"""Entry point: run ``python -m tapemart``, or pass this file to ``spark-submit``."""

from tapemart.cli import main

if __name__ == "__main__":
    main()
