"""Entry point for ``python -m emberline`` and for ``spark-submit``."""

import sys

from emberline.cli import main

if __name__ == "__main__":
    sys.exit(main())
