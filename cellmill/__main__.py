"""Entry point for ``python -m cellmill`` and ``spark-submit``."""

from cellmill.cli import main

if __name__ == "__main__":
    main()
