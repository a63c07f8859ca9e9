"""The entry point for ``python -m patronlake`` and for ``spark-submit``."""

from patronlake.cli import main

if __name__ == "__main__":
    main()
